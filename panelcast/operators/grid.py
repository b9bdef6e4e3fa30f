"""The fixed weekly grid of the auxiliary series and its coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators.joins import shuffled


def grid_mondays(cfg: ForecastConfig = DEFAULT_CONFIG) -> tuple[dt.date, dt.date, int]:
    """First and last Monday of the closed grid range, and the number of grid weeks."""
    first = cfg.grid_start + dt.timedelta(days=(7 - cfg.grid_start.weekday()) % 7)
    last = cfg.grid_end - dt.timedelta(days=cfg.grid_end.weekday())
    weeks = (last - first).days // 7 + 1 if last >= first else 0
    return first, last, weeks


def week_grid(counties: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(county, week_start, week_index): every listed region × every grid Monday.

    Built by exploding a date sequence per region row, a narrow operation: no
    join and no shuffle.
    """
    first, last, _ = grid_mondays(cfg)
    mondays = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    return counties.select("county", F.posexplode(mondays).alias("week_index", "week_start")).select(
        "county", "week_start", F.col("week_index").cast("int")
    )


def densify(grid: DataFrame, panel: DataFrame, value: str = "aux_price") -> DataFrame:
    """Left-join the weekly panel onto the grid: off-grid weeks vanish, missing weeks are null."""
    prices = panel.select("county", "week_start", F.col("price").alias(value))
    return grid.join(shuffled(prices), ["county", "week_start"], "left").select("county", "week_start", value)


def coverage(dense: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG, value: str = "aux_price") -> DataFrame:
    """(county, grid_weeks, missing, sparse): sparse when missing weeks exceed the allowed share."""
    agg = dense.groupBy("county").agg(
        F.count(F.lit(1)).alias("grid_weeks"), F.count_if(F.col(value).isNull()).alias("missing")
    )
    return sparse_regions(agg, cfg)


def sparse_regions(counts: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """``counts`` (county, grid_weeks, missing) with ``sparse``: whether missing weeks exceed the allowed share."""
    return counts.withColumn("sparse", F.col("missing") > F.col("grid_weeks") * F.lit(cfg.max_missing_share))
