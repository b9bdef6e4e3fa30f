"""Gap filling along each region's weekly grid: time interpolation, edge fill, trailing mean.

All three are window functions partitioned by region and ordered by week, so
they share one exchange. The previous and next observed points are running
``last(..., ignorenulls)`` frames over the ascending and the descending order;
a frame ending at ``unboundedFollowing`` would be re-evaluated for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _neighbours(df: DataFrame, value: str, key: str, order: str) -> DataFrame:
    point = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("t"), F.col(value).alias("v")))
    running = (Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy(key).orderBy(F.col(order).asc()).rowsBetween(*running)
    down = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(*running)
    return df.withColumn("_prev", F.last(point, ignorenulls=True).over(up)).withColumn(
        "_next", F.last(point, ignorenulls=True).over(down)
    )


def _interpolated(value: str, order: str):
    t0, v0 = F.col("_prev.t"), F.col("_prev.v")
    t1, v1 = F.col("_next.t"), F.col("_next.v")
    elapsed = F.datediff(F.col(order), t0).cast("double")
    span = F.datediff(t1, t0).cast("double")
    return F.when(span > 0, v0 + (v1 - v0) * elapsed / span)


def interpolate_time(df: DataFrame, value: str = "aux_price", key: str = "county", order: str = "week_start") -> DataFrame:
    """Fill interior nulls linearly in days between the nearest observed weeks; edges stay null."""
    out = _neighbours(df, value, key, order)
    out = out.withColumn(value, F.coalesce(F.col(value), _interpolated(value, order)))
    return out.drop("_prev", "_next")


def fill_gaps(df: DataFrame, value: str = "aux_price", key: str = "county", order: str = "week_start") -> DataFrame:
    """Interpolate interior gaps, then carry the last value forward and the first value backward.

    One pass: an interior null has both neighbours, a trailing null only the
    previous one and a leading null only the next one. An all-null region stays null.
    """
    out = _neighbours(df, value, key, order)
    filled = F.coalesce(F.col(value), _interpolated(value, order), F.col("_prev.v"), F.col("_next.v"))
    return out.withColumn(value, filled).drop("_prev", "_next")


def forward_fill(df: DataFrame, value: str = "aux_price", key: str = "county", order: str = "week_start") -> DataFrame:
    """Carry the last non-null value forward into later nulls."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def backward_fill(df: DataFrame, value: str = "aux_price", key: str = "county", order: str = "week_start") -> DataFrame:
    """Carry the first non-null value backward into earlier nulls; an all-null series stays null."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def edge_fill(df: DataFrame, value: str = "aux_price", key: str = "county", order: str = "week_start") -> DataFrame:
    """Carry the last non-null value into trailing nulls and the first into leading nulls."""
    out = _neighbours(df, value, key, order)
    return out.withColumn(value, F.coalesce(F.col(value), F.col("_prev.v"), F.col("_next.v"))).drop("_prev", "_next")


def trailing_mean(
    df: DataFrame, value: str = "aux_price", out: str = "aux_smooth", weeks: int = 3, key: str = "county", order: str = "week_start"
) -> DataFrame:
    """Mean of the non-null values of this row and the ``weeks - 1`` rows before it."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(weeks - 1), Window.currentRow)
    return df.withColumn(out, F.avg(value).over(w))
