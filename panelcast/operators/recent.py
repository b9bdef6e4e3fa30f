"""Latest rows of each region's merged history and the statistics built on them.

The latest rows come from ``row_number`` over a descending week order filtered
to the first few ranks, which Spark plans as a per-group limit applied before
the shuffle. Row counts come from a separate grouped count, so the limit is
not defeated by a whole-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators.joins import shuffled


def last_rows(panel: DataFrame, n: int) -> DataFrame:
    """(county, week_start, price, rank): the latest ``n`` rows per region, rank 1 = latest."""
    w = Window.partitionBy("county").orderBy(F.col("week_start").desc())
    return (
        panel.select("county", "week_start", "price")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def _price_at(rank: int):
    return F.max(F.when(F.col("rank") == rank, F.col("price")))


def _mean_of_latest(k: int):
    """Mean of the latest ``k`` prices (fewer if the region has fewer rows); null if any is null."""
    top = F.col("rank") <= k
    total = F.count(F.when(top, F.lit(1)))
    present = F.count(F.when(top, F.col("price")))
    return F.when(present == total, F.avg(F.when(top, F.col("price"))))


def history_summary(panel: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region of the merged panel: n_rows, the latest three prices and recent means.

    Columns: county, n_rows, last, second, third, mean_last_3, mean_last_6.
    """
    depth = max(cfg.momentum_rows, cfg.recent_mean_rows, cfg.lag_mean_rows)
    top = last_rows(panel, depth).groupBy("county").agg(
        _price_at(1).alias("last"),
        _price_at(2).alias("second"),
        _price_at(cfg.momentum_rows).alias("third"),
        _mean_of_latest(cfg.lag_mean_rows).alias("mean_last_3"),
        _mean_of_latest(cfg.recent_mean_rows).alias("mean_last_6"),
    )
    counts = panel.groupBy("county").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(shuffled(top), "county")


def momentum(summary: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG):
    """Latest price minus the price ``momentum_rows`` rows back; 0.0 with fewer rows."""
    return F.when(F.col("n_rows") >= cfg.momentum_rows, F.col("last") - F.col("third")).otherwise(F.lit(0.0))


def recent_momentum(summary: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(county, n_rows, momentum)."""
    return summary.select("county", "n_rows", momentum(summary, cfg).alias("momentum"))


def recent_mean(summary: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(county, recent_mean) for regions with at least ``momentum_rows`` rows."""
    return summary.where(F.col("n_rows") >= cfg.momentum_rows).select("county", F.col("mean_last_6").alias("recent_mean"))


def latest_state(summary: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(county, n_rows, lag_1, lag_2, trend, roll_mean_3) for regions with at least two rows."""
    return summary.where(F.col("n_rows") >= cfg.min_history).select(
        "county",
        "n_rows",
        F.col("last").alias("lag_1"),
        F.col("second").alias("lag_2"),
        (F.col("last") - F.col("second")).alias("trend"),
        F.col("mean_last_3").alias("roll_mean_3"),
    )
