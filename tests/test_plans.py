"""Plan checks: scans read only the needed columns with filters pushed down, no Python runs
in the data path, and no window or exchange collapses the data onto one partition."""

import pytest

from panelcast.operators import revisions
from panelcast.plans import auxiliary, features, forecasting, target


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_is_pruned_and_filtered(spark, small_dir):
    p = plan(target.clean_observations(spark, small_dir))
    scan = next(line for line in p.splitlines() if "market_prices" in line and "FileScan" in line)
    assert "IsNotNull(obs_date)" in scan
    assert "year_week" not in scan and "week_of_year" not in scan


@pytest.mark.parametrize(
    "query",
    [target.revision_merge_job, auxiliary.aux_imputation_job, features.feature_table_job, forecasting.naive_forecast_job,
     forecasting.baseline_hybrid_forecast],
)
def test_no_python_and_no_single_partition(spark, small_dir, query):
    p = plan(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "SinglePartition"):
        assert bad not in p, bad


def test_merge_is_a_hash_aggregate(spark, small_dir):
    p = plan(target.revision_merge_job(spark, small_dir))
    merge_plan = plan(
        revisions.merge_panels(
            spark.createDataFrame([(1, "A", None, 1.0)], "delivery int, county string, week_start date, price double")
        )
    )
    assert "SortAggregate" not in merge_plan and "HashAggregate" in merge_plan
    assert "BatchEvalPython" not in p


def test_aux_weekly_mean_aggregates_before_the_shuffle(spark, small_dir):
    from panelcast.operators import prepare
    from panelcast.sources import PanelInputs

    inputs = PanelInputs.from_dir(spark, small_dir)
    df = prepare.weekly_mean(prepare.clean_feed(inputs.ministry, inputs.counties))
    df.collect()
    p = plan(df)
    scan = next(line for line in p.splitlines() if "ministry_prices" in line and "FileScan" in line)
    assert "IsNotNull(obs_date)" in scan and "reported_at" not in scan and "market" not in scan.split("ReadSchema")[-1]
    assert "partial_" in p


def test_label_filter_reaches_the_scan(spark, small_dir):
    from panelcast.operators import prepare
    from panelcast.sources import PanelInputs

    inputs = PanelInputs.from_dir(spark, small_dir)
    plan = prepare.clean_feed(inputs.market, inputs.counties)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(commodity_class" in plan


def test_target_panel_needs_only_its_own_tables(spark, small_dir, tmp_path):
    from panelcast.plans import target

    for name in ("market_prices", "target_counties"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert target.target_panel_job(spark, str(tmp_path)).count() == target.target_panel_job(spark, small_dir).count()


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    """A stored panel whose file is far below the size that the planner broadcasts."""
    path = str(tmp_path_factory.mktemp("panel") / "panel")
    weeks = spark.range(40_000).selectExpr("concat('r', id % 400) as county", "date_add(date'2024-01-01', cast(7 * (id div 400) as int)) as week_start", "1.0D as price")
    weeks.write.parquet(path)
    return spark.read.parquet(path)


def test_panels_of_small_files_are_not_sent_whole_to_the_driver(spark, panel):
    from panelcast.config import DEFAULT_CONFIG
    from panelcast.operators import features as feat
    from panelcast.operators import impute, recent

    neighbors = spark.range(400).selectExpr("concat('r', id) as county", "concat('r', (id + 1) % 400) as neighbor")
    dense = impute.impute_aux(panel, panel.select("county", "week_start"), neighbors).result
    for df in (feat.feature_table(panel, dense), recent.history_summary(panel, DEFAULT_CONFIG)):
        assert "SortMergeJoin" in plan(df) and "Broadcast" not in plan(df)


def test_many_forecast_dates(spark):
    from panelcast.operators import forecast

    counties = spark.createDataFrame([("A", 1), ("B", 2)], "county string, list_order bigint")
    dates = spark.range(1001).selectExpr("date_add(date'2025-01-06', cast(7 * id as int)) as forecast_date")
    assert forecast.region_dates(counties, dates.union(dates)).count() == 2002
