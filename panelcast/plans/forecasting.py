"""Model-free forecasting queries: latest rows, momentum, naive and hybrid baselines, scores, as-of replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.functions import clamp_to_band, forecast_id
from panelcast.operators import forecast as fc
from panelcast.operators import metrics, recent
from panelcast.operators.joins import shuffled
from panelcast.plans.run import PanelRun
from panelcast.sources import write_submission


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest three merged rows of every region, rank 1 = latest."""
    run = PanelRun.open(spark, data_dir)
    return recent.last_rows(run.merged, run.cfg.momentum_rows).select(
        "county", "week_start", "price", F.col("rank").cast("int")
    )


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest two prices, their difference and the mean of the last three, per region with two or more rows."""
    run = PanelRun.open(spark, data_dir)
    return recent.latest_state(run.summary, run.cfg)


def recent_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's two-step price change (0.0 with fewer than three rows)."""
    run = PanelRun.open(spark, data_dir)
    return run.momentum_by_region()


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the latest six merged prices, for regions with at least three rows."""
    run = PanelRun.open(spark, data_dir)
    return recent.recent_mean(run.summary, run.cfg)


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per listed region and forecast date, with its ID and that week's aux value."""
    g = PanelRun.open(spark, data_dir).forecast_grid
    return g.select(
        forecast_id("county", "forecast_date").alias("ID"),
        "county", "forecast_date", "aux_present", "aux_feature", "lag_1", "lag_2", "trend", "roll_mean_3",
    )


def naive_forecasts(summary: DataFrame, region_dates: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(county, list_order, forecast_date, n_rows, last, forecast): last + damped momentum in the band; default for short histories."""
    per_region = summary.select("county", "n_rows", "last", recent.momentum(summary, cfg).alias("momentum"))
    g = region_dates.join(shuffled(per_region), "county", "left")
    value = clamp_to_band(fc.naive(F.col("last"), F.col("momentum"), cfg), F.col("last"), cfg.band)
    return g.select(
        "county", "list_order", "forecast_date",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "last",
        fc.with_fallback(F.col("n_rows"), value, cfg).alias("forecast"),
    )


def naive_forecast_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Model-free next-week forecast per listed region and date, written as a headed CSV in date and list order.

    The CSV goes to ``output``, or into the run's own folder when no path is given.
    """
    run = PanelRun.open(spark, data_dir)
    out = naive_forecasts(run.summary, run.region_dates, run.cfg)
    submission = run.store.write(out.select(*fc.submission_columns(out, cfg=run.cfg), "list_order"), "naive_rows")
    write_submission(
        submission.orderBy("forecast_date", "list_order").select("ID", "Target_RMSE", "Target_MAE"),
        output or f"{run.store.root}/naive_submission",
    )
    return submission.drop("list_order")


def _valid_rows(run: PanelRun) -> DataFrame:
    return run.split_rows("valid")


def _baseline_bias(run: PanelRun, approximate: bool) -> DataFrame:
    rows = _valid_rows(run)
    med = metrics.median_residual(rows, F.col("price") - F.col("roll_mean_3"), approximate=approximate)
    return metrics.bias_per_region(run.counties, med)


def baseline_residual_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region median validation error of the three-row mean predictor."""
    return _baseline_bias(PanelRun.open(spark, data_dir), approximate=False)


def approx_residual_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline bias with an approximate median, for very many regions."""
    return _baseline_bias(PanelRun.open(spark, data_dir), approximate=True)


def hybrid_forecasts(run: PanelRun, model_value: str, bias: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Blend ``model_value`` of the forecast grid with the naive forecast, correct, clamp, fall back."""
    grid = run.forecast_grid if grid is None else grid
    g = grid.join(shuffled(run.momentum_by_region().select("county", "momentum")), "county", "left").join(
        shuffled(bias.select("county", "bias")), "county", "left"
    )
    last = F.col("lag_1")
    value = fc.hybrid(F.col(model_value), fc.naive(last, F.col("momentum"), run.cfg), F.coalesce("bias", F.lit(0.0)), last, run.cfg)
    return g.withColumn("forecast", fc.with_fallback(F.col("n_rows"), value, run.cfg))


def baseline_hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hybrid inference layer with the three-row mean standing in for the model."""
    run = PanelRun.open(spark, data_dir)
    out = hybrid_forecasts(run, "roll_mean_3", _baseline_bias(run, approximate=False))
    return out.select(*fc.submission_columns(out, cfg=run.cfg))


def baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition metric of the previous-price and three-row-mean predictors on validation rows."""
    rows = _valid_rows(PanelRun.open(spark, data_dir))
    predictions = F.explode(
        F.array(
            F.struct(F.lit("lag_1").alias("predictor"), F.col("lag_1").alias("p")),
            F.struct(F.lit("roll_mean_3").alias("predictor"), F.col("roll_mean_3").alias("p")),
        )
    )
    long = rows.select("county", "price", predictions.alias("x")).select(
        "county", "x.predictor", (F.col("price") - F.col("x.p")).alias("e")
    ).where(F.col("e").isNotNull())
    return long.groupingSets([["predictor", "county"], ["predictor"]], "predictor", "county").agg(
        *metrics.score_columns(F.col("e"))
    ).select("predictor", "county", "n", "mae", "rmse", "score")


def forecast_as_of_date(
    run: PanelRun, as_of: dt.date, horizons_days: tuple[int, ...] = (7, 14)
) -> DataFrame:
    """Naive forecast from history up to ``as_of`` only, beside the price later observed."""
    history = run.merged.where(F.col("week_start") <= F.lit(as_of))
    dates = run.spark.createDataFrame([(as_of + dt.timedelta(days=d),) for d in horizons_days], "forecast_date date")
    out = naive_forecasts(recent.history_summary(history, run.cfg), fc.region_dates(run.counties, dates), run.cfg)
    actual = run.merged.select("county", F.col("week_start").alias("forecast_date"), F.col("price").alias("actual"))
    j = out.join(actual, ["county", "forecast_date"], "left")
    return j.select("county", "forecast_date", "forecast", "actual", F.abs(F.col("forecast") - F.col("actual")).alias("abs_error"))


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-free forecast replayed as of 2025-06-30 for the two following weeks, against later prices."""
    return forecast_as_of_date(PanelRun.open(spark, data_dir), dt.date(2025, 6, 30))


def backtest_rows(merged: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-week-ahead replay of the naive forecast from every row of each region's merged history.

    Each row is taken as the last one known: its row number is the history
    length, its price the last price and the price two rows back the
    third-latest, exactly as the naive job would see them on that date. The
    actual is the next row's price when that row is the following Monday.
    One window pass per region; no loop over replay dates.
    """
    w = Window.partitionBy("county").orderBy("week_start")
    p = merged.select(
        "county",
        "week_start",
        "price",
        F.row_number().over(w).alias("n"),
        F.lag("price", cfg.momentum_rows - 1).over(w).alias("third"),
        F.lead("week_start").over(w).alias("next_week"),
        F.lead("price").over(w).alias("next_price"),
    )
    mom = F.when(F.col("n") >= cfg.momentum_rows, F.col("price") - F.col("third")).otherwise(F.lit(0.0))
    value = clamp_to_band(fc.naive(F.col("price"), mom, cfg), F.col("price"), cfg.band)
    actual = F.when(F.col("next_week") == F.date_add("week_start", 7), F.col("next_price"))
    return p.select(
        "county",
        F.date_add("week_start", 7).alias("target_week"),
        fc.with_fallback(F.col("n"), value, cfg).alias("forecast"),
        F.col("price").alias("last"),
        actual.alias("actual"),
    ).where(F.col("actual").isNotNull())


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the naive momentum forecast, replayed one week ahead from every week, beside the last-price forecast.

    One row per region with at least one scored week and one overall row (county null).
    """
    rows = backtest_rows(PanelRun.open(spark, data_dir).merged)
    e = F.col("forecast") - F.col("actual")
    e_last = F.col("last") - F.col("actual")
    mae, rmse = F.avg(F.abs(e)), F.sqrt(F.avg(e * e))
    return rows.groupingSets([["county"], []], "county").agg(
        F.count(F.lit(1)).alias("n"),
        mae.alias("naive_mae"),
        (mae * 0.5 + rmse * 0.5).alias("naive_score"),
        F.avg(F.abs(e_last)).alias("last_price_mae"),
    )
