"""Validation metrics: per-region median residual and the competition score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def median_residual(rows: DataFrame, residual: Column, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """(county, valid_rows, bias): median residual per region (mean of the middle pair for even counts).

    Groups are one region's validation weeks, bounded by the calendar, so the
    exact median's per-group buffer stays small; ``approximate`` switches to
    ``percentile_approx`` for very many regions.
    """
    middle = F.percentile_approx(residual, 0.5, accuracy) if approximate else F.median(residual)
    return rows.groupBy("county").agg(F.count(F.lit(1)).alias("valid_rows"), middle.cast("double").alias("bias"))


def bias_per_region(counties: DataFrame, medians: DataFrame) -> DataFrame:
    """One row per listed region; 0 validation rows give bias 0.0."""
    return counties.select("county").join(medians, "county", "left").select(
        "county",
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce(F.col("bias"), F.lit(0.0)).alias("bias"),
    )


def score_columns(error: Column) -> list[Column]:
    """n, mae, rmse and score = 0.5·mae + 0.5·rmse over non-null errors."""
    mae = F.avg(F.abs(error))
    rmse = F.sqrt(F.avg(error * error))
    return [
        F.count(error).alias("n"),
        mae.alias("mae"),
        rmse.alias("rmse"),
        (mae * 0.5 + rmse * 0.5).alias("score"),
    ]
