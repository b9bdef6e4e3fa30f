import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from panelcast.config import ForecastConfig
from panelcast.operators import fill, geo, grid, metrics, prepare, recent, revisions
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.plans.forecasting import backtest_rows, naive_forecasts

MON = dt.date(2024, 1, 1)


def week(i: int) -> dt.date:
    return MON + dt.timedelta(days=7 * i)


def counties_df(spark, names):
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "county string, list_order bigint")


def raw_feed(spark, rows):
    return spark.createDataFrame(rows, "county string, obs_date date, wholesale string, commodity_class string")


def test_weekly_mean_skips_null_prices_and_keeps_all_null_weeks(spark):
    rows = [
        (" A", week(0), "10", "Dry_White_Maize"),
        ("A\t", week(0) + dt.timedelta(days=3), "junk", "Dry_White_Maize"),
        ("A", week(0) + dt.timedelta(days=6), "20", "White_Maize"),
        ("A", week(1), "N/A", "Dry_White_Maize"),
        ("A", week(2), "30", "dry_white_maize"),  # other label: dropped
        ("B", week(0), "99", "Dry_White_Maize"),  # unlisted: dropped
        ("A", None, "50", "Dry_White_Maize"),  # no date: dropped
        ("A", week(0), "10", "Dry_White_Maize"),  # repeated row counts again
    ]
    out = {(r.county, r.week_start): r.price for r in prepare.weekly_panel(raw_feed(spark, rows), counties_df(spark, ["A"])).collect()}
    assert out == {("A", week(0)): pytest.approx(40 / 3), ("A", week(1)): None}


def test_weekly_mean_ignores_row_order_and_partitioning(spark):
    prices = ["46.666666666666664", "43.1", "44", "46.67", "43.11", "45.555555555555557"]
    rows = [("A", week(0), p, "Dry_White_Maize") for p in prices]
    counties = counties_df(spark, ["A"])
    a = prepare.weekly_panel(raw_feed(spark, rows), counties).first().price
    b = prepare.weekly_panel(raw_feed(spark, list(reversed(rows))).repartition(5), counties).first().price
    assert a == b


def test_merge_latest_delivery_wins_even_with_null(spark):
    base = spark.createDataFrame([("A", week(0), 10.0), ("A", week(1), 12.0)], "county string, week_start date, price double")
    d = spark.createDataFrame(
        [(1, "A", week(0), 11.0), (2, "A", week(0), None), (1, "A", week(2), 13.0)],
        "delivery int, county string, week_start date, price double",
    )
    incoming = revisions.as_delivery(base).unionByName(d)
    merged = {(r.week_start): (r.price, r.source) for r in revisions.merge_panels(incoming).collect()}
    assert merged == {week(0): (None, 2), week(1): (12.0, 0), week(2): (13.0, 1)}
    again = revisions.merge_panels(incoming, revisions.merge_panels(incoming))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, revisions.merge_panels(incoming).collect()))
    reordered = revisions.merge_panels(d.unionByName(revisions.as_delivery(base)))
    assert sorted(map(tuple, reordered.collect())) == sorted(map(tuple, revisions.merge_panels(incoming).collect()))


def test_week_grid_has_265_mondays(spark):
    g = grid.week_grid(counties_df(spark, ["A", "Empty"]))
    stats = g.groupBy("county").agg(F.count("*"), F.min("week_start"), F.max("week_start"), F.max("week_index")).collect()
    for r in stats:
        assert tuple(r)[1:] == (265, dt.date(2021, 1, 4), dt.date(2026, 1, 26), 264)


def dense_df(spark, series):
    rows = [(c, week(i), v) for c, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "county string, week_start date, aux_price double")


def test_coverage_threshold_is_strictly_more_than_30_percent(spark):
    cfg = ForecastConfig()
    d = dense_df(spark, {"ok": [1.0] * 7 + [None] * 3, "sparse": [1.0] * 6 + [None] * 4})
    out = {r.county: (r.missing, r.sparse) for r in grid.coverage(d, cfg).collect()}
    assert out == {"ok": (3, False), "sparse": (4, True)}


def test_price_ratios_take_more_tasks_for_more_regions(spark, monkeypatch):
    monkeypatch.setattr(geo, "_RATIO_ROWS", 1000)
    for regions, tasks in ((10, 3), (100, 27)):
        near = spark.range(regions).selectExpr("cast(id as string) as county", "cast(id + 1 as string) as neighbor")
        dense = spark.createDataFrame([("1", dt.date(2022, 1, 3), 2.0)], "county string, week_start date, aux_price double")
        plan = geo.neighbor_ratio(dense, near, approximate=True)._jdf.queryExecution().optimizedPlan().toString()
        # Both sides of both joins, and the medians.
        assert len(re.findall(rf"RepartitionByExpression .*, {tasks}\b", plan)) == 5


def test_neighbor_ratio_needs_eleven_shared_weeks(spark):
    nn = spark.createDataFrame([("A", "B"), ("C", "D")], "county string, neighbor string")
    own = [2.0 * (i + 1) for i in range(11)]
    d = dense_df(
        spark,
        {"A": own[:10], "B": [float(i + 1) for i in range(10)], "C": own, "D": [float(i + 1) for i in range(10)] + [0.0, 5.0]},
    )
    out = {r.county: (r.pairs, r.ratio) for r in geo.neighbor_ratio(d, nn).collect()}
    # D's 0.0 week is left out, so C shares 10 usable weeks with it.
    assert out == {"A": (10, 1.0), "C": (10, 1.0)}
    d2 = dense_df(spark, {"A": own, "B": [float(i + 1) for i in range(11)]})
    out2 = {r.county: (r.pairs, r.ratio) for r in geo.neighbor_ratio(d2, nn.where("county = 'A'")).collect()}
    assert out2 == {"A": (11, 2.0)}


def test_neighbor_fill_never_chains(spark):
    d = dense_df(spark, {"A": [None, 1.0], "B": [None, 1.0], "C": [7.0, 1.0]})
    cover = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "county string, sparse boolean")
    ratios = spark.createDataFrame([("A", "B", 1.0), ("B", "C", 2.0)], "county string, neighbor string, ratio double")
    out = {(r.county, r.week_start): (r.aux_price, r.filled) for r in geo.neighbor_fill(d, cover, ratios).collect()}
    assert out[("B", week(0))] == (14.0, True)
    assert out[("A", week(0))] == (None, False)
    assert out[("C", week(0))] == (7.0, False)


def test_interpolation_edge_fill_and_smoothing_example(spark):
    d = dense_df(spark, {"A": [None, 10.0, None, None, 16.0, None, None], "E": [None, None]})
    inter = {(r.county, r.week_start): r.aux_price for r in fill.interpolate_time(d).collect()}
    assert [inter[("A", week(i))] for i in range(7)] == [None, 10.0, 12.0, 14.0, 16.0, None, None]
    filled = fill.fill_gaps(d)
    out = {(r.county, r.week_start): r.aux_price for r in filled.collect()}
    assert [out[("A", week(i))] for i in range(7)] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0, 16.0]
    assert [out[("E", week(i))] for i in range(2)] == [None, None]
    smooth = {r.week_start: r.aux_smooth for r in fill.trailing_mean(filled).where("county = 'A'").collect()}
    expected = [10, 10, 32 / 3, 12, 14, 46 / 3, 16]
    assert [smooth[week(i)] for i in range(7)] == pytest.approx(expected)


def test_lags_count_rows_not_weeks(spark):
    p = spark.createDataFrame(
        [("A", week(0), 10.0), ("A", week(1), 20.0), ("A", week(8), 30.0), ("A", week(9), 40.0)],
        "county string, week_start date, price double",
    )
    out = feat.add_lagged_mean(feat.add_lags(p)).orderBy("week_start").collect()
    assert [r.lag_1 for r in out] == [None, 10.0, 20.0, 30.0]
    assert [r.roll_mean_3 for r in out] == [None, 10.0, 15.0, 20.0]
    assert [r.trend for r in out] == [None, None, 10.0, 10.0]


def panel_df(spark, series):
    rows = [(c, week(i), v) for c, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "county string, week_start date, price double")


def test_momentum_naive_and_fallback(spark):
    p = panel_df(spark, {"A": [10.0, 20.0, 40.0], "B": [10.0, 20.0], "C": [99.0], "N": [10.0, None, 30.0]})
    s = recent.history_summary(p)
    mom = {r.county: (r.n_rows, r.momentum) for r in recent.recent_momentum(s).collect()}
    assert mom == {"A": (3, 30.0), "B": (2, 0.0), "C": (1, 0.0), "N": (3, 20.0)}
    dates = fc.region_dates(counties_df(spark, ["A", "B", "C", "D"]), spark.createDataFrame([(dt.date(2024, 12, 30),)], "forecast_date date"))
    out = {r.county: r.forecast for r in naive_forecasts(s, dates).collect()}
    assert out == {"A": 44.0, "B": 20.0, "C": 40.0, "D": 40.0}
    state = {r.county: tuple(r)[1:] for r in recent.latest_state(s).collect()}
    assert state["N"] == (3, 30.0, None, None, None)
    assert recent.recent_mean(s).where("county = 'N'").first().recent_mean is None


def test_hybrid_forecast_example(spark):
    df = spark.createDataFrame([(40.0, 5.0, 42.0, 1.0), (40.0, 5.0, 50.0, 0.0)], "last double, m double, model double, bias double")
    last = F.col("last")
    out = df.select(fc.hybrid(F.col("model"), fc.naive(last, F.col("m")), F.col("bias"), last).alias("f")).collect()
    assert [r.f for r in out] == [pytest.approx(42.5), 44.0]


def test_median_residual_and_score(spark):
    rows = spark.createDataFrame([("A", r) for r in [1.0, 2.0, 3.0, 10.0]], "county string, r double")
    assert metrics.median_residual(rows, F.col("r")).first().bias == 2.5
    e = spark.createDataFrame([(3.0,), (-4.0,)], "e double").agg(*metrics.score_columns(F.col("e"))).first()
    assert (e.n, e.mae) == (2, 3.5)
    assert e.rmse == pytest.approx(3.5355, abs=1e-4)
    assert e.score == pytest.approx(3.5178, abs=1e-4)


def brute_nearest(points):
    best = {}
    for a, la, oa in points:
        cands = []
        for b, lb, ob in points:
            if a == b:
                continue
            p1, p2 = math.radians(la), math.radians(lb)
            hp, hl = (p2 - p1) / 2, (math.radians(ob) - math.radians(oa)) / 2
            h = min(math.sin(hp) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(hl) ** 2, 1.0)
            cands.append((2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h)), b))
        if cands:
            best[a] = min(cands)
    return best


@pytest.mark.parametrize("seed,cluster", [(1, 0), (7, 0), (3, 80)])
def test_grid_nearest_neighbor_equals_brute_force(spark, seed, cluster):
    rng = random.Random(seed)
    # A dense cluster (a city holding many regions) sits beside the spread points.
    pts = [(f"c{i:03d}", -1.29 + rng.uniform(0, 0.01), 36.82 + rng.uniform(0, 0.01)) for i in range(cluster)]
    for i in range(60):
        if i % 10 == 0 and pts:
            lat, lon = pts[rng.randrange(len(pts))][1:]  # shared coordinates: a distance-0 tie
        elif i % 7 == 0:
            lat, lon = rng.uniform(-80, 80), rng.uniform(-180, 180)  # far-off point
        else:
            lat, lon = rng.uniform(-5, 5), rng.uniform(30, 40)
        pts.append((f"r{i:03d}", lat, lon))
    df = spark.createDataFrame(pts, "county string, lat double, lon double")
    got = {r.county: (r.distance_km, r.neighbor) for r in geo.nearest_neighbor(df).collect()}
    want = brute_nearest(pts)
    assert set(got) == set(want)
    for k, (d, n) in want.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(d, abs=1e-6)


def test_nearest_neighbor_tie_and_single_point(spark):
    df = spark.createDataFrame([("M", 0.0, 0.0), ("A", 0.0, 1.0), ("B", 0.0, -1.0)], "county string, lat double, lon double")
    got = {r.county: r.neighbor for r in geo.nearest_neighbor(df).collect()}
    assert got["M"] == "A"
    assert geo.nearest_neighbor(df.where("county = 'M'")).count() == 0


def test_backtest_replays_each_week_as_the_last_known(spark):
    p = spark.createDataFrame(
        [("A", week(0), 10.0), ("A", week(1), 20.0), ("A", week(2), 40.0), ("A", week(4), 50.0)],
        "county string, week_start date, price double",
    )
    rows = sorted(tuple(r) for r in backtest_rows(p).collect())
    # Week 0 has one row of history (default price); week 1 has two (no momentum);
    # week 2's next row is two weeks later, so it has no one-week-ahead actual.
    assert rows == [("A", week(1), 40.0, 10.0, 20.0), ("A", week(2), 20.0, 20.0, 40.0)]


def test_forward_and_backward_fill(spark):
    d = dense_df(spark, {"A": [None, 10.0, None, 16.0, None], "E": [None, None]})
    fwd = {(r.county, r.week_start): r.aux_price for r in fill.forward_fill(d).collect()}
    bwd = {(r.county, r.week_start): r.aux_price for r in fill.backward_fill(d).collect()}
    assert [fwd[("A", week(i))] for i in range(5)] == [None, 10.0, 10.0, 16.0, 16.0]
    assert [bwd[("A", week(i))] for i in range(5)] == [10.0, 10.0, 16.0, 16.0, None]
    assert fwd[("E", week(1))] is None and bwd[("E", week(0))] is None
