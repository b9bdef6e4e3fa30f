"""Auxiliary-feed queries: weekly panel, grid, coverage, neighbours and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import fill, lead_lag, prepare
from panelcast.plans.run import PanelRun


def aux_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auxiliary ministry feed cleaned and reduced to one mean price per listed region and week, stored."""
    return PanelRun.open(spark, data_dir).aux_panel.select("county", "week_start", "price")


def aux_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed region × every Monday of the fixed grid, with the week's index."""
    return PanelRun.open(spark, data_dir).grid


def aux_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auxiliary weekly means on the grid; missing weeks are null."""
    return PanelRun.open(spark, data_dir).dense


def aux_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions whose auxiliary series misses too many grid weeks to stand on its own."""
    return PanelRun.open(spark, data_dir).coverage.select(
        "county", F.col("grid_weeks").cast("bigint"), F.col("missing").cast("bigint"), "sparse"
    )


def nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located listed region's nearest other located listed region by great-circle distance."""
    return PanelRun.open(spark, data_dir).neighbors


def neighbor_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median own ÷ neighbour auxiliary price over weeks both observe (1.0 below the overlap minimum)."""
    return PanelRun.open(spark, data_dir).ratios()


def approx_neighbor_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour ratio with an approximate median, for very many regions."""
    return PanelRun.open(spark, data_dir).ratios(approximate=True)


def neighbor_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse regions' missing weeks borrowed from the neighbour's observed price × ratio."""
    return PanelRun.open(spark, data_dir).neighbor_filled


def time_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps of the neighbour-filled series interpolated linearly in days."""
    filled = PanelRun.open(spark, data_dir).neighbor_filled.select("county", "week_start", "aux_price")
    return fill.interpolate_time(filled)


def edge_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated series carried outward to both ends of the grid."""
    filled = PanelRun.open(spark, data_dir).neighbor_filled.select("county", "week_start", "aux_price")
    return fill.fill_gaps(filled)


def aux_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-week trailing mean of the gap-filled auxiliary series."""
    return PanelRun.open(spark, data_dir).aux_dense.select("county", "week_start", "aux_smooth")


def aux_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, gap-free weekly auxiliary series per listed region with its trailing mean, stored."""
    return PanelRun.open(spark, data_dir).aux_dense


def aux_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-weeks whose auxiliary mean includes readings reported after the week closed.

    A reading is late when ``reported_at`` is on or after the Monday that ends
    its week. Per listed region and week with at least one late used reading:
    used rows, late rows, the weekly mean of all readings (the panel's price),
    the mean of the readings on time, and how far the late ones moved it.
    """
    run = PanelRun.open(spark, data_dir)
    clean = prepare.clean_feed(run.inputs.ministry, run.counties, run.cfg, keep=("reported_at",))
    closes = F.date_add("week_start", 7).cast("timestamp_ntz")
    late = F.col("reported_at") >= closes
    weekly = clean.withColumn("_late", late).groupBy("county", "week_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_late").alias("late_rows"),
        prepare.mean_price().alias("price"),
        prepare.mean_price(F.when(~F.col("_late"), F.col("price")), F.when(~F.col("_late"), F.col("price_dec"))).alias(
            "on_time_price"
        ),
    )
    return weekly.where(F.col("late_rows") > 0).withColumn("shift", F.col("price") - F.col("on_time_price"))


def aux_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely weekly changes of the target price follow those of the auxiliary price 0 to 8 weeks earlier, per region and overall."""
    run = PanelRun.open(spark, data_dir)
    pairs = run.store.write(lead_lag.paired_changes(run.merged, run.aux_panel), "lead_lag_pairs")
    return lead_lag.lag_correlations(pairs, run.counties)
