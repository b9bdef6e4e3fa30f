"""Replays of the forecast, tuning, panel history and lead-lag against runs and sums made in a plainer way."""

import dataclasses
import datetime as dt

import pytest

from panelcast.config import ForecastConfig
from panelcast.operators.lead_lag import lag_correlations, paired_changes
from panelcast.operators.revisions import price_history
from panelcast.plans.forecasting import hybrid_forecasts
from panelcast.plans.modeling import ModelRun, tuned_models
from panelcast.plans.run import PanelRun

FEW_TREES = dataclasses.replace(ForecastConfig(), trees=6, learning_rate=0.3)
AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def base(spark, small_dir):
    return PanelRun.open(spark, small_dir, FEW_TREES)


def whole_forecasts(run):
    grid = run.forecast_grid.join(run.forecast_predictions.select("county", "forecast_date", "prediction"), ["county", "forecast_date"], "left")
    return {(r.county, r.forecast_date): (r.prediction, r.forecast) for r in hybrid_forecasts(run, "prediction", run.bias, grid).collect()}


def close(pair):
    return tuple(x if x is None else pytest.approx(x, abs=1e-6) for x in pair)


def test_tuned_models_contain_each_other(spark, small_dir, base):
    run = ModelRun.open(spark, small_dir, FEW_TREES)
    rows = {(r.learning_rate, r.max_depth, r.trees): r for r in tuned_models(run, (2, 6)).collect()}
    errors = [abs(r.price - r.prediction) for r in run.validation.collect()]
    assert (rows[0.3, 3, 6].n, rows[0.3, 3, 6].mae) == (len(errors), pytest.approx(sum(errors) / len(errors)))
    assert all(rows[rate, depth, 6].train_rmse <= rows[rate, depth, 2].train_rmse for rate, depth, _ in rows)
    assert sum(r.best for r in rows.values()) == 1


def test_every_past_panel_can_be_rebuilt(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    # Delivery 2 arrives late, after 3 and together with 4.
    arrivals = {1: day(1), 2: day(9), 3: day(5), 4: day(9)}
    week = dt.date(2024, 12, 30)
    prices = {0: {"A": 1.0, "B": 2.0}, 1: {"A": None, "C": 3.0}, 2: {"A": 9.0, "B": 5.0, "D": 1.0}, 3: {"A": 1.0}, 4: {"B": 5.0}}
    base = spark.createDataFrame([(c, week, p) for c, p in prices[0].items()], "county string, week_start date, price double")
    means = spark.createDataFrame([(d, c, week, p) for d in arrivals for c, p in prices[d].items()], "delivery int, county string, week_start date, price double")
    known = spark.createDataFrame(list(arrivals.items()), "delivery int, arrived_at timestamp_ntz")
    rows = price_history(base, means, known).collect()
    for now in map(day, range(1, 12)):
        state = {c: (0, p) for c, p in prices[0].items()}
        for d in sorted(d for d, t in arrivals.items() if t <= now):
            state |= {c: (d, p) for c, p in prices[d].items()}
        held = [r for r in rows if (r.valid_from is None or r.valid_from <= now) and (r.valid_to is None or r.valid_to > now)]
        assert len(held) == len(state) and {r.county: (r.source, r.price) for r in held} == state


def test_prices_that_follow_two_weeks_later_correlate_at_lag_two(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(30)]
    price = lambda k: float(30 + (k * k * 7) % 11)
    aux = [("A", w, price(k)) for k, w in enumerate(weeks) if k != 12] + [("B", w, 5.0) for w in weeks]
    target = [("A", w, 3 * price(k - 2)) for k, w in enumerate(weeks)] + [("B", w, price(k)) for k, w in enumerate(weeks)]
    schema = "county string, week_start date, price double"
    pairs = paired_changes(spark.createDataFrame(target, schema), spark.createDataFrame(aux, schema))
    found = {(r.county, r.lag): r for r in lag_correlations(pairs, spark.createDataFrame([("A",), ("B",), ("C",)], "county string")).collect()}
    assert len(found) == 36
    # 27 of the 29 changes of A touch no missing week, and two lie before the target's first week with a pair.
    assert found["A", 2].correlation == pytest.approx(1.0) and found["A", 2].n == 25
    assert found["A", 0].correlation < 0.99
    assert (found["B", 0].n, found["B", 0].correlation, found["C", 3].n, found["C", 3].correlation) == (29, None, 0, None)
    assert found[None, 0].n == found["A", 0].n + 29
