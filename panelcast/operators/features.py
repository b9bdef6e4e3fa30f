"""Model features of the merged target panel.

Lags count rows, not calendar weeks: a row after a year-long gap still sees
the last row before the gap. No feature reads the row's own price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators.joins import shuffled


def _by_week(key: str = "county", order: str = "week_start"):
    return Window.partitionBy(key).orderBy(order)


def add_lags(panel: DataFrame, value: str = "price") -> DataFrame:
    """lag_1, lag_2: price of the previous and second-previous row; trend = lag_1 − lag_2."""
    w = _by_week()
    return (
        panel.withColumn("lag_1", F.lag(value, 1).over(w))
        .withColumn("lag_2", F.lag(value, 2).over(w))
        .withColumn("trend", F.col("lag_1") - F.col("lag_2"))
    )


def add_lagged_mean(panel: DataFrame, rows: int = 3, value: str = "price", out: str = "roll_mean_3") -> DataFrame:
    """Mean of the non-null prices among the ``rows`` previous rows, current row excluded."""
    w = _by_week().rowsBetween(-rows, -1)
    return panel.withColumn(out, F.avg(value).over(w))


def attach_aux(panel: DataFrame, aux: DataFrame) -> DataFrame:
    """Same-week smoothed auxiliary price (exact week match; null when absent)."""
    return panel.join(shuffled(aux.select("county", "week_start", "aux_smooth")), ["county", "week_start"], "left")


def split_label(cfg: ForecastConfig = DEFAULT_CONFIG, train_end: Column | None = None, valid_end: Column | None = None):
    """'train' up to the training cut-off, 'valid' up to the validation end, else 'none'.

    Rows with a null price or null lag_1 are 'none'. Both ends may differ by row.
    """
    week = F.col("week_start")
    usable = F.col("price").isNotNull() & F.col("lag_1").isNotNull()
    return (
        F.when(~usable, F.lit("none"))
        .when(week <= (F.lit(cfg.train_end) if train_end is None else train_end), F.lit("train"))
        .when(week <= (F.lit(cfg.valid_end) if valid_end is None else valid_end), F.lit("valid"))
        .otherwise(F.lit("none"))
    )


def recency_weight(cfg: ForecastConfig = DEFAULT_CONFIG):
    """Weight of a row: ``recent_weight`` from ``recent_from_year`` on, else 1.0."""
    return F.when(F.year("week_start") >= cfg.recent_from_year, F.lit(cfg.recent_weight)).otherwise(F.lit(1.0))


FEATURE_COLUMNS = ("aux_smooth", "lag_1", "lag_2", "trend", "roll_mean_3")


def feature_table(merged: DataFrame, aux: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per merged panel row with aux_smooth, lags, trend, lagged mean, split and weight."""
    df = attach_aux(merged.select("county", "week_start", "price"), aux)
    df = add_lagged_mean(add_lags(df), cfg.lag_mean_rows)
    return df.select(
        "county",
        "week_start",
        "price",
        *FEATURE_COLUMNS,
        split_label(cfg).alias("split"),
        recency_weight(cfg).alias("weight"),
    )
