"""Panels kept up in part, forecasts of new regions and forecast ranges, against plain Python."""

import datetime as dt
import math
import random
import statistics

import pytest

from panelcast.operators.medians import medians_of_others
from panelcast.operators.revisions import as_delivery, merge_panels
from panelcast.plans.new_regions import new_region_forecast
from panelcast.plans.run import PanelRun
from panelcast.plans.upkeep import delivery_withdrawal_job, stored_panel, take_in, withdraw
from panelcast.sources import TableStore

WEEKLY = "delivery int, county string, week_start date, price double"


def state(panel):
    return {(r.county, r.week_start): (r.source, r.price) for r in panel.read().collect()}


def test_withdrawal_restores_earlier_prices_and_rewrites_only_their_quarters(spark):
    first, second, third = dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)
    rows = [(0, "A", first, 1.0), (0, "A", second, 2.0), (0, "A", third, 3.0), (1, "A", second, None), (2, "A", second, 5.0), (2, "B", second, 6.0), (3, "A", third, 7.0), (2, "A", third, 8.0)]
    deliveries = spark.createDataFrame(rows, WEEKLY)
    panel = stored_panel(TableStore.for_run(spark))
    assert state(panel) == {}
    panel.replace(merge_panels(deliveries))
    before, folders = state(panel), panel.folders()
    changes = {(r.county, r.week_start): tuple(r)[2:] for r in withdraw(panel, deliveries, [2]).collect()}
    assert changes == {("A", second): (2, 5.0, 1, None), ("B", second): (2, 6.0, None, None)}
    assert state(panel) == {("A", first): (0, 1.0), ("A", second): (1, None), ("A", third): (3, 7.0)}
    assert {part for part, folder in panel.folders().items() if folders[part] != folder} == {"2024-04"}
    after = panel.folders()
    assert withdraw(panel, deliveries, [2]).count() == 0 and panel.folders() == after
    for _ in range(2):
        take_in(panel, deliveries.where("delivery = 2"))
        assert state(panel) == before
    assert panel.folders()["2024-01"] == folders["2024-01"]


def test_a_quarter_can_become_empty(spark):
    deliveries = spark.createDataFrame([(1, "A", dt.date(2024, 1, 1), 1.0)], WEEKLY)
    panel = stored_panel(TableStore.for_run(spark))
    take_in(panel, deliveries)
    withdraw(panel, deliveries, [1])
    assert state(panel) == {} and panel.folders() == {}
    take_in(panel, deliveries)
    assert len(state(panel)) == 1


def test_withdrawal_equals_a_merge_without_the_deliveries(spark, small_dir):
    changes = {(r.county, r.week_start): r for r in delivery_withdrawal_job(spark, small_dir, [2, 4]).collect()}
    run = PanelRun.open(spark, small_dir)
    every = as_delivery(run.target_panel).unionByName(run.delivery_means.drop("rows"))
    merged = lambda rows: {(r.county, r.week_start): (r.source, r.price) for r in merge_panels(rows).collect()}
    before, after = merged(every), merged(every.where("delivery not in (2, 4)"))
    assert changes and changes.keys() == {key for key, (source, _) in before.items() if source in (2, 4)}
    for key, r in changes.items():
        assert (r.old_source, r.old_price) == before.pop(key)
        assert (r.new_source, r.new_price) == after.pop(key, (None, None))
    assert before == after


def test_medians_of_others_equal_a_plain_median(spark):
    draw = random.Random(5)
    rows = [(draw.choice("AAAAABCD"), float(draw.randrange(30))) for _ in range(301)] + [("B", None)]
    names = [(c,) for c in "ABCDE"]
    found = medians_of_others(spark.createDataFrame(rows, "county string, value double"), spark.createDataFrame(names, "county string"), TableStore.for_run(spark)).collect()
    assert {r.county: r.median for r in found} == {c: statistics.median(v for other, v in rows if other != c and v is not None) for (c,) in names}
    alone = medians_of_others(spark.createDataFrame([("A", 2.0)], "county string, value double"), spark.createDataFrame(names[:2], "county string"), TableStore.for_run(spark)).collect()
    assert {r.county: r.median for r in alone} == {"A": None, "B": 2.0}


def test_new_regions_are_estimated_from_the_others(spark, small_dir):
    found = new_region_forecast(spark, small_dir).collect()
    run = PanelRun.open(spark, small_dir)
    rows = [(r.county, r.price / r.aux_smooth) for r in run.features.collect() if r.price is not None and r.aux_smooth]
    assert len(found) == run.region_dates.count()
    for r in found:
        assert r.ratio == pytest.approx(statistics.median(q for c, q in rows if c != r.county))
        assert r.estimate == pytest.approx(40.0 if r.aux_smooth is None else r.ratio * r.aux_smooth)
        assert (r.abs_error is None) == (r.actual is None)
