"""CSV ingest and streaming jobs equal the batch jobs, across a stop and a restart.

The tests build their own input files from the small tables: the target feed
and deliveries as headed CSV, and deliveries or auxiliary rows as parquet
files arriving in chunks.
"""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelcast.plans import auxiliary, forecasting, target
from panelcast.sources import TableStore
from panelcast.streaming import aux_weekly_mean_stream, forecast_refresh_stream, revision_upsert_stream

HEADER = [("Year_Week", "year_week"), ("County", "county"), ("WholeSale", "wholesale"),
          ("Commodity_Classification", "commodity_class"), ("Date", "obs_date"), ("WeekofYear", "week_of_year")]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def write_csv(df, path):
    df.select(*[F.col(c).cast("string").alias(h) for h, c in HEADER]).write.option("header", True).option(
        "quoteAll", True
    ).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def test_csv_ingest_binds_by_header_and_skips_absent_files(spark, small_dir, tmp_path):
    root = str(tmp_path / "csv")
    write_csv(spark.read.parquet(f"{small_dir}/market_prices.parquet"), f"{root}/base")
    revs = spark.read.parquet(f"{small_dir}/price_revisions.parquet")
    paths = []
    for d in (4, 1, 2, 3):
        write_csv(revs.where(F.col("delivery") == d), f"{root}/d{d}")
        paths.append((d, f"{root}/d{d}"))
        if d == 2:
            paths.append((5, f"{root}/never_arrived"))
    got = target.csv_merged_panel(spark, small_dir, f"{root}/base", paths, TableStore(spark, f"{root}/store"))
    want = target.revision_merge_job(spark, small_dir)
    assert rows_of(got.select("county", "week_start", "price", "source")) == rows_of(want)


def stage(df, source, where):
    df.where(where).write.mode("append").parquet(source)


def test_revision_stream_survives_restart_and_replay(spark, small_dir, tmp_path):
    revs = spark.read.parquet(f"{small_dir}/price_revisions.parquet")
    root = str(tmp_path / f"rev-{uuid.uuid4().hex[:6]}")
    store, source = TableStore(spark, f"{root}/store"), f"{root}/source"
    half = F.pmod(F.xxhash64(*revs.columns), F.lit(2))
    for d, h in [(3, 0), (1, 0), (4, 0)]:
        stage(revs, source, (F.col("delivery") == d) & (half == h))
    revision_upsert_stream(spark, small_dir, source, store, revs.schema)
    for d, h in [(2, 0), (4, 1), (1, 1), (2, 1), (3, 1)]:
        stage(revs, source, (F.col("delivery") == d) & (half == h))
    got = revision_upsert_stream(spark, small_dir, source, store, revs.schema)
    want = target.revision_merge_job(spark, small_dir)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    # A rerun with nothing new leaves the stored panel as it is.
    again = revision_upsert_stream(spark, small_dir, source, store, revs.schema)
    assert rows_of(again.select(*want.columns)) == rows_of(want)


def test_forecast_stream_equals_naive_forecast(spark, small_dir, tmp_path):
    revs = spark.read.parquet(f"{small_dir}/price_revisions.parquet")
    root = str(tmp_path / "fc")
    store, source = TableStore(spark, f"{root}/store"), f"{root}/source"
    for d in (4, 2):
        stage(revs, source, F.col("delivery") == d)
    forecast_refresh_stream(spark, small_dir, source, store, revs.schema)
    for d in (1, 3):
        stage(revs, source, F.col("delivery") == d)
    got = forecast_refresh_stream(spark, small_dir, source, store, revs.schema)
    want = forecasting.naive_forecast_job(spark, small_dir)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_aux_stream_counts_late_rows(spark, small_dir, tmp_path):
    ministry = spark.read.parquet(f"{small_dir}/ministry_prices.parquet")
    root = str(tmp_path / "aux")
    store, source = TableStore(spark, f"{root}/store"), f"{root}/source"
    year = F.year("reported_at")
    stage(ministry, source, year <= 2023)
    aux_weekly_mean_stream(spark, small_dir, source, store, ministry.schema)
    stage(ministry, source, year > 2023)
    got = aux_weekly_mean_stream(spark, small_dir, source, store, ministry.schema)
    want = auxiliary.aux_panel_job(spark, small_dir)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_naive_submission_csv_has_header_and_order(spark, small_dir):
    from panelcast.plans.forecasting import naive_forecast_job
    from panelcast.plans.run import PanelRun

    captured = {}
    original = PanelRun.open.__func__

    def keep(cls, *args, **kwargs):
        run = original(cls, *args, **kwargs)
        captured["run"] = run
        return run

    PanelRun.open = classmethod(keep)
    try:
        rows = naive_forecast_job(spark, small_dir).collect()
    finally:
        PanelRun.open = classmethod(original)
    run = captured["run"]
    folder = Path(run.store.root.removeprefix("file:")) / "naive_submission"
    written = []
    for part in sorted(folder.glob("part-*.csv")):
        lines = part.read_text().splitlines()
        assert lines[0] == "ID,Target_RMSE,Target_MAE"
        written += [line.split(",")[0] for line in lines[1:]]
    order = run.counties.collect()
    rank = {r.county: r.list_order for r in order}
    by_id = {r.ID: (r.forecast_date, rank[r.county]) for r in rows}
    assert sorted(written) == sorted(by_id)
    assert written == sorted(written, key=lambda i: by_id[i])


@pytest.mark.parametrize("job, table", [(aux_weekly_mean_stream, "ministry_prices"), (forecast_refresh_stream, "price_revisions")])
def test_no_table_works_out_a_batch_twice(spark, small_dir, tmp_path, job, table):
    uses = []

    class Watched(TableStore):
        def write(self, df, *args, **options):
            uses.append(df._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD"))
            return super().write(df, *args, **options)

    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/source")
    job(spark, small_dir, f"{tmp_path}/source", Watched(spark, f"{tmp_path}/store"), rows.schema)
    assert max(uses) == 1
