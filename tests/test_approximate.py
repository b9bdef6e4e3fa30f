"""The approximate medians stay within the allowed rank distance of the exact median."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.plans import auxiliary, forecasting
from panelcast.plans.run import PanelRun


def within_rank(value, values, tol=1e-9):
    values = sorted(values)
    n = len(values)
    mid = (values[(n - 1) // 2] + values[n // 2]) / 2
    if abs(value - mid) <= tol * max(1.0, abs(mid)):
        return True
    allowed = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) <= tol * max(1.0, abs(v))]
    return any(abs(r - (n + 1) / 2) <= allowed for r in ranks)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_residual_bias(spark, request, which):
    data_dir = request.getfixturevalue(which)
    run = PanelRun.open(spark, data_dir)
    residuals = {}
    for r in run.split_rows("valid").select("county", (F.col("price") - F.col("roll_mean_3")).alias("e")).collect():
        residuals.setdefault(r.county, []).append(r.e)
    out = forecasting.approx_residual_bias(spark, data_dir).collect()
    assert len(out) == run.counties.count()
    for r in out:
        values = residuals.get(r.county, [])
        assert r.valid_rows == len(values)
        if not values:
            assert r.bias == 0.0
        else:
            assert within_rank(r.bias, values)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_neighbor_ratio(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r.county: r for r in auxiliary.neighbor_ratio(spark, data_dir).collect()}
    run = PanelRun.open(spark, data_dir)
    own = {(r.county, r.week_start): r.aux_price for r in run.dense.collect()}
    out = auxiliary.approx_neighbor_ratio(spark, data_dir).collect()
    assert {r.county for r in out} == set(exact)
    for r in out:
        e = exact[r.county]
        assert (r.neighbor, r.pairs) == (e.neighbor, e.pairs)
        if r.pairs <= 10:
            assert r.ratio == 1.0
            continue
        ratios = [
            v / own[(r.neighbor, w)]
            for (c, w), v in own.items()
            if c == r.county and v is not None and own.get((r.neighbor, w)) not in (None, 0.0)
        ]
        assert len(ratios) == r.pairs
        assert within_rank(r.ratio, ratios)
