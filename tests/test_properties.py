"""Properties over randomly generated small panels (fixed seeds): fills keep observed values,
features never read the row's own price, forecasts stay in the band, merges ignore order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import fill, recent, revisions
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.plans.forecasting import naive_forecasts

MON = dt.date(2024, 1, 1)


def random_series(rng, regions=6, weeks=30, missing=0.4):
    rows = []
    for r in range(regions):
        for w in range(weeks):
            value = None if rng.random() < missing else round(rng.uniform(20, 80), 2)
            if r == 0:
                value = None  # one region with no observation at all
            rows.append((f"R{r}", MON + dt.timedelta(days=7 * w), value))
    return rows


@pytest.mark.parametrize("seed", [11, 12])
def test_gap_filling_keeps_observed_values(spark, seed):
    rows = random_series(random.Random(seed))
    df = spark.createDataFrame(rows, "county string, week_start date, aux_price double")
    out = {(r.county, r.week_start): r.aux_price for r in fill.fill_gaps(df).collect()}
    for county, week, value in rows:
        if value is not None:
            assert out[(county, week)] == value
        elif county != "R0":
            assert out[(county, week)] is not None
        else:
            assert out[(county, week)] is None


@pytest.mark.parametrize("seed", [21, 22])
def test_features_never_read_the_current_price(spark, seed):
    rng = random.Random(seed)
    rows = [(c, w, v) for c, w, v in random_series(rng, missing=0.1) if c != "R0"]
    target = rows[rng.randrange(len(rows))]
    changed = [(c, w, (v or 0.0) + 1000.0) if (c, w) == target[:2] else (c, w, v) for c, w, v in rows]
    schema = "county string, week_start date, price double"

    def features_at(data):
        df = feat.add_lagged_mean(feat.add_lags(spark.createDataFrame(data, schema)))
        return df.where((F.col("county") == target[0]) & (F.col("week_start") == target[1])).select(
            "lag_1", "lag_2", "trend", "roll_mean_3"
        ).first()

    assert features_at(rows) == features_at(changed)


@pytest.mark.parametrize("seed", [31, 32])
def test_naive_forecasts_stay_in_the_band(spark, seed):
    rng = random.Random(seed)
    rows = [(c, w, v) for c, w, v in random_series(rng, regions=12, weeks=6, missing=0.2)]
    panel = spark.createDataFrame(rows, "county string, week_start date, price double").where(
        F.col("county") != "R0"
    )
    counties = spark.createDataFrame([(f"R{i}", i) for i in range(13)], "county string, list_order bigint")
    out = naive_forecasts(recent.history_summary(panel), fc.region_dates(counties, spark.createDataFrame([(dt.date(2025, 1, 6),)], "forecast_date date"))).collect()
    for r in out:
        if r.n_rows < 2:
            assert r.forecast == 40.0
        elif r.forecast is not None:
            assert 0.9 * r.last - 1e-9 <= r.forecast <= 1.1 * r.last + 1e-9


def test_merge_ignores_delivery_order_and_replays(spark):
    rng = random.Random(41)
    rows = [
        (d, f"R{rng.randrange(4)}", MON + dt.timedelta(days=7 * rng.randrange(5)), rng.choice([None, 10.0, 20.0, 30.0]))
        for d in range(0, 5)
        for _ in range(12)
    ]
    # one row per (delivery, county, week), as the per-delivery weekly means are
    unique = {(d, c, w): v for d, c, w, v in rows}
    data = [(d, c, w, v) for (d, c, w), v in unique.items()]
    schema = "delivery int, county string, week_start date, price double"
    a = revisions.merge_panels(spark.createDataFrame(data, schema))
    shuffled = data[:]
    rng.shuffle(shuffled)
    b = revisions.merge_panels(spark.createDataFrame(shuffled, schema).repartition(3))
    c = revisions.merge_panels(spark.createDataFrame(shuffled, schema), a)
    expect = {}
    for (d, cty, w), v in unique.items():
        if (cty, w) not in expect or d > expect[(cty, w)][1]:
            expect[(cty, w)] = (v, d)
    for frame in (a, b, c):
        assert {(r.county, r.week_start): (r.price, r.source) for r in frame.collect()} == expect
