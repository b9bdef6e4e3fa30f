"""Streaming upkeep of the weekly panels and of the model-free forecast.

A feed folder is read as a file stream. Cleaned rows go through Spark's
stateful streaming aggregation, keyed by region and week (and delivery for
revisions), with no watermark: late readings of any age still count, and the
state holds one running mean per key, so it grows with the panel, not with
the raw rows. Each micro-batch emits the keys it changed (update mode), and a
``foreachBatch`` step upserts them into a stored table.

Every batch opens and saves all partitions of the state, however few keys it changes. So
``state_partitions`` should follow the size of the state; by default it is the session's
number of shuffle partitions.

Restart safety: the checkpoint folder keeps source offsets and aggregation
state. A replayed batch carries the same means as before. The merged panel takes
them in without effect; the other tables are written as the version numbered after
the batch, from the version before it. So nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators import forecast as fc
from panelcast.operators import recent, revisions
from panelcast.operators.prepare import clean_feed, mean_price
from panelcast.plans.forecasting import naive_forecasts
from panelcast.plans.upkeep import stored_panel, take_in
from panelcast.sources import PanelInputs, TableStore


def _version_before(store: TableStore, name: str, batch_id: int) -> DataFrame:
    """The stored table as it was before ``batch_id`` (version ``batch_id``; version 0 is the seed)."""
    versions = [v for v in store.versions(name) if v <= batch_id]
    return store.read(name, versions[-1])


def _run(changed: DataFrame, upsert, checkpoint: str, state_partitions: int | None) -> None:
    """Take in all files that have arrived; a checkpoint keeps the number of partitions that it began with."""
    conf, name = changed.sparkSession.conf, "spark.sql.shuffle.partitions"
    writer = changed.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    before = conf.get(name)
    conf.set(name, state_partitions or before)
    try:
        query = writer.trigger(availableNow=True).start()  # works on its own copy of the settings
    finally:
        conf.set(name, before)
    query.awaitTermination()


def aux_weekly_mean_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    store: TableStore,
    schema,
    max_files_per_trigger: int = 1,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the auxiliary weekly mean panel from ministry feed files; returns the stored panel."""
    inputs = PanelInputs.from_dir(spark, data_dir)
    name = "aux_stream_panel"
    if not store.exists(name):
        store.write(spark.createDataFrame([], "county string, week_start date, price double"), name, version=0)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    weekly = clean_feed(stream, inputs.counties, cfg).groupBy("county", "week_start").agg(mean_price().alias("price"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        before = _version_before(store, name, batch_id)
        # Stored first: each further use of a batch would update the running means again.
        changed = store.write(batch.select("county", "week_start", "price"), f"{name}_batch", version=batch_id)
        kept = before.join(changed.select("county", "week_start"), ["county", "week_start"], "left_anti")
        store.write(kept.unionByName(changed), name, version=batch_id + 1)

    _run(weekly, upsert, f"{store.root}/_checkpoints/{name}", state_partitions)
    return store.read(name)


def _seed_merged(store: TableStore, inputs: PanelInputs, cfg: ForecastConfig, name: str) -> None:
    if not store.exists(name):
        base = revisions.as_delivery(
            clean_feed(inputs.market, inputs.counties, cfg).groupBy("county", "week_start").agg(mean_price().alias("price"))
        )
        store.write(revisions.merge_panels(base), name, version=0)


def _delivery_stream(spark: SparkSession, inputs: PanelInputs, source_dir: str, schema, max_files: int, cfg: ForecastConfig) -> DataFrame:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    clean = clean_feed(stream, inputs.counties, cfg, keep=("delivery",))
    return clean.groupBy("delivery", "county", "week_start").agg(mean_price().alias("price"))


def revision_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    store: TableStore,
    schema,
    max_files_per_trigger: int = 1,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert revision deliveries into the stored merged panel as their files arrive; returns the panel.

    The stored panel starts as the base weekly panel of the target feed
    (source 0). A delivery's weekly mean spans all its rows seen so far, in
    any number of batches; per region and week the highest delivery number wins.
    Each batch rewrites only the quarters of the panel that it touches.
    """
    inputs = PanelInputs.from_dir(spark, data_dir)
    panel = stored_panel(store, "merged_stream_panel")
    if not panel.exists():
        weekly_means = clean_feed(inputs.market, inputs.counties, cfg).groupBy("county", "week_start").agg(mean_price().alias("price"))
        panel.replace(revisions.merge_panels(revisions.as_delivery(weekly_means)))
    weekly = _delivery_stream(spark, inputs, source_dir, schema, max_files_per_trigger, cfg)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice, for the quarters it touches and for its rows; a replayed one changes nothing.
        take_in(panel, store.write(batch, "merged_stream_batch", version=batch_id))

    _run(weekly, upsert, f"{store.root}/_checkpoints/{panel.name}", state_partitions)
    return panel.read()


def forecast_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    store: TableStore,
    schema,
    max_files_per_trigger: int = 1,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    state_partitions: int | None = None,
) -> DataFrame:
    """Keep the model-free forecast table current while deliveries arrive; returns the stored forecasts.

    After each batch the merged panel is upserted as in ``revision_upsert_stream``
    and forecasts are recomputed only for the regions the batch touched; the
    other regions' rows are carried over unchanged.
    """
    inputs = PanelInputs.from_dir(spark, data_dir)
    panel_name, fc_name = "forecast_stream_panel", "forecast_stream"
    counties = inputs.counties.select("county", "list_order")

    def forecasts_for(panel: DataFrame, regions: DataFrame) -> DataFrame:
        summary = recent.history_summary(panel.join(regions, "county", "left_semi"), cfg)
        out = naive_forecasts(summary, fc.region_dates(regions, inputs.dates), cfg)
        return out.select(*fc.submission_columns(out, cfg=cfg))

    _seed_merged(store, inputs, cfg, panel_name)
    if not store.exists(fc_name):
        store.write(forecasts_for(store.read(panel_name, 0), counties), fc_name, version=0)
    weekly = _delivery_stream(spark, inputs, source_dir, schema, max_files_per_trigger, cfg)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = store.write(batch, f"{panel_name}_batch", version=batch_id)
        before = _version_before(store, panel_name, batch_id)
        panel = store.write(revisions.merge_panels(batch, before), panel_name, version=batch_id + 1)
        touched = counties.join(batch.select("county").distinct(), "county", "left_semi")
        previous = _version_before(store, fc_name, batch_id)
        kept = previous.join(touched.select("county"), "county", "left_anti")
        store.write(kept.unionByName(forecasts_for(panel, touched)), fc_name, version=batch_id + 1)

    _run(weekly, refresh, f"{store.root}/_checkpoints/{fc_name}", state_partitions)
    return store.read(fc_name)
