"""Feature queries over the merged target panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.plans.run import PanelRun


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-row and second-previous-row prices of each merged row and their difference."""
    merged = PanelRun.open(spark, data_dir).merged
    return feat.add_lags(merged.select("county", "week_start", "price")).select(
        "county", "week_start", "price", "lag_1", "lag_2", "trend"
    )


def lagged_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the three previous merged prices, current row excluded."""
    run = PanelRun.open(spark, data_dir)
    return feat.add_lagged_mean(run.merged.select("county", "week_start", "price"), run.cfg.lag_mean_rows).select(
        "county", "week_start", "roll_mean_3"
    )


def aux_for_target_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged target row with the smoothed auxiliary price of the same region and week."""
    run = PanelRun.open(spark, data_dir)
    return feat.attach_aux(run.merged.select("county", "week_start", "price"), run.aux_dense).select(
        "county", "week_start", "price", "aux_smooth"
    )


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table, stored: aux price, lags, trend, lagged mean, split and weight."""
    return PanelRun.open(spark, data_dir).features


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows of the feature table with their recency weight."""
    f = PanelRun.open(spark, data_dir).features
    return f.where(F.col("split") != "none").select("county", "week_start", "split", "weight")


def key_indicator_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each region's indicator feature: merged-panel regions in ascending name order."""
    regions = PanelRun.open(spark, data_dir).merged.select("county", F.substring("county", 1, 3).alias("start")).distinct()
    # Names are ranked among those with the same start, after all names with an earlier start.
    starts = regions.groupBy("start").agg(F.count("*").alias("names"))
    earlier = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("start", F.coalesce(F.sum("names").over(earlier), F.lit(0)).alias("offset"), F.sum("names").over(Window.partitionBy()).alias("n"))
    rank = F.row_number().over(Window.partitionBy("start").orderBy("county"))
    return regions.join(offsets, "start").select(
        "county", (F.col("offset") + rank - 1).cast("int").alias("position"), F.col("n").cast("int").alias("n_counties")
    )
