"""Target-feed queries: cleaning, base weekly panel, deliveries and their merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.prepare import clean_feed
from panelcast.operators.revisions import price_history
from panelcast.plans.run import PanelRun
from panelcast.sources import CsvInputs, TableStore


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per used target-feed row: trimmed listed county, Monday week start, raw and parsed price."""
    run = PanelRun.open(spark, data_dir)
    return run.clean_target().select("county", "obs_date", "week_start", "raw_price", "price")


def target_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base weekly panel of the target feed: one mean price per listed region and week, stored as a table."""
    return PanelRun.open(spark, data_dir).target_panel.select("county", "week_start", "price")


def delivery_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revision delivery cleaned and averaged on its own to one price per listed region and week."""
    return PanelRun.open(spark, data_dir).delivery_means


def revision_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries upserted over the base panel: per region and week the latest delivery wins, even with null."""
    return PanelRun.open(spark, data_dir).merged.select("county", "week_start", "price", "source")


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: rows, used rows, regions, region-weeks, unusable weekly prices and week range."""
    run = PanelRun.open(spark, data_dir)
    raw = run.inputs.revisions.groupBy("delivery").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("rows")
    )
    used = (
        clean_feed(run.inputs.revisions, run.counties, run.cfg, keep=("delivery",))
        .groupBy("delivery")
        .agg(
            F.count(F.lit(1)).alias("used_rows"),
            F.count_distinct("county").alias("counties"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
        )
    )
    pairs = run.delivery_means.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("price").isNull()).alias("null_pairs")
    )
    zero = F.lit(0).cast("bigint")
    return raw.join(used, "delivery", "left").join(pairs, "delivery", "left").select(
        "delivery",
        "delivered_at",
        "rows",
        F.coalesce("used_rows", zero).alias("used_rows"),
        F.coalesce("counties", zero).alias("counties"),
        F.coalesce("pairs", zero).alias("pairs"),
        F.coalesce("null_pairs", zero).alias("null_pairs"),
        "first_week",
        "last_week",
    )


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region-week won by a delivery, with the base price it replaced and whether the value changed."""
    run = PanelRun.open(spark, data_dir)
    base = run.target_panel.select("county", "week_start", F.col("price").alias("base_price"), F.lit(True).alias("in_base"))
    won = run.merged.where(F.col("source") != 0)
    j = won.join(base, ["county", "week_start"], "left")
    in_base = F.coalesce(F.col("in_base"), F.lit(False))
    same = in_base & F.col("base_price").eqNullSafe(F.col("price"))
    return j.select(
        "county",
        "week_start",
        in_base.alias("in_base"),
        "base_price",
        F.col("price").alias("final_price"),
        "source",
        (~same).alias("changed"),
    )


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price held for each region and week from when to when, stored as a table, so that any earlier panel can be rebuilt."""
    run = PanelRun.open(spark, data_dir)
    arrivals = run.inputs.revisions.groupBy("delivery").agg(F.max("delivered_at").alias("arrived_at"))
    return run.store.write(price_history(run.target_panel, run.delivery_means, arrivals), "panel_history")


def fallback_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed regions with fewer than two merged rows; they get the fixed default price."""
    run = PanelRun.open(spark, data_dir)
    counts = run.merged.groupBy("county").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        run.counties.join(counts, "county", "left")
        .where(n < run.cfg.min_history)
        .select("county", n.alias("n_rows"), F.lit(run.cfg.fallback_price).alias("forecast"))
    )


def csv_merged_panel(
    spark: SparkSession, data_dir: str, base_csv: str | list[str], delivery_csvs: list[tuple[int, str]], store: TableStore | None = None
) -> DataFrame:
    """The merged target panel built from headed CSV files instead of tables, stored as a table.

    ``delivery_csvs`` holds (delivery number, path) pairs; higher numbers win, wherever they stand
    in the list, and paths that do not exist are skipped. The rules are those of the table-based merge.
    """
    return PanelRun(spark, CsvInputs(spark, data_dir, base_csv, delivery_csvs), store=store).merged
