"""The boosted-tree model: splits, weights, missing features, storage, and the jobs built on it."""

import csv
import dataclasses
import glob
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.config import ForecastConfig
from panelcast.plans import modeling

ONE_SPLIT = dataclasses.replace(ForecastConfig(), trees=1, max_depth=1, learning_rate=1.0, l2=0.0, min_rows_per_leaf=5)


def table(spark, rows):
    return spark.createDataFrame(rows, "county string, x double, price double, weight double")


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return modeling.ModelRun.open(spark, small_dir)


def test_submission_follows_from_the_model(spark, small_dir, run, tmp_path):
    """Blend, bias, band, fallback, rounding and file order, worked out here from the model's predictions."""
    submission = modeling.forecast_job(spark, small_dir, f"{tmp_path}/out").collect()
    errors = {}
    for r in run.validation.collect():
        errors.setdefault(r.county, []).append(r.price - r.prediction)
    predicted = {(r.county, r.forecast_date): r.prediction for r in run.forecast_predictions.collect()}
    momentum = {r.county: r.momentum for r in run.momentum_by_region().collect()}
    expected = []
    for r in sorted(run.forecast_grid.collect(), key=lambda r: (r.forecast_date, r.list_order)):
        value = 40.0
        if r.n_rows >= 2:
            bias = median(errors.get(r.county, [0.0]))
            raw = 0.6 * predicted[r.county, r.forecast_date] + 0.4 * (r.lag_1 + 0.3 * momentum[r.county]) + 0.7 * bias
            value = round(min(max(raw, 0.9 * r.lag_1), 1.1 * r.lag_1) * 100) / 100
        expected.append((f"{r.county}_Week_{r.forecast_date.isocalendar().week}", value))
    assert [(r.ID, r.Target_RMSE) for r in submission] == [(i, pytest.approx(v, abs=0.011)) for i, v in expected]
    assert all(r.Target_RMSE == r.Target_MAE for r in submission)
    [path] = glob.glob(f"{tmp_path}/out/*.csv")
    with open(path, newline="") as file:
        header, *lines = csv.reader(file)
    assert header == ["ID", "Target_RMSE", "Target_MAE"]
    assert [line[0] for line in lines] == [i for i, _ in expected]


def test_model_beats_the_mean_and_its_scores_add_up(spark, small_dir, run):
    rows = run.validation.collect()
    assert len(rows) == run.split_rows("valid").count() > 0
    mean = run.split_rows("train").agg(F.avg("price")).first()[0]
    errors = [r.price - r.prediction for r in rows]
    mae = sum(map(abs, errors)) / len(errors)
    assert mae < 0.5 * sum(abs(r.price - mean) for r in rows) / len(rows)
    overall = modeling.holdout_score(spark, small_dir).where("county is null").first()
    assert (overall.n, overall.mae) == (len(rows), pytest.approx(mae))
    assert overall.rmse == pytest.approx((sum(e * e for e in errors) / len(errors)) ** 0.5)


def test_importances_are_shares_of_split_gain(spark, small_dir, run):
    gains = {}
    for split in (s for tree in run.model.trees for s in tree.splits.values()):
        name = f"county={split.region}" if split.region else split.feature
        gains[name] = gains.get(name, 0.0) + split.gain
    found = {r.feature: r.importance for r in modeling.model_training_job(spark, small_dir).collect()}
    assert found == {name: pytest.approx(gain / sum(gains.values())) for name, gain in gains.items()}
