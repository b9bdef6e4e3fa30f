"""Forecast arithmetic: naive momentum forecast, blend, bias correction, band, fallback, ID and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.functions import clamp_to_band, forecast_id, round_half_even


def naive(last: Column, mom: Column, cfg: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """last + damping·momentum."""
    return last + mom * cfg.momentum_damping


def hybrid(model: Column, naive_value: Column, bias: Column, last: Column, cfg: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """Blend model and naive forecast, add the bias share, clamp to the band around ``last``."""
    blended = model * cfg.model_share + naive_value * (1.0 - cfg.model_share)
    corrected = blended + bias * cfg.bias_share
    return clamp_to_band(corrected, last, cfg.band)


def with_fallback(n_rows: Column, value: Column, cfg: ForecastConfig = DEFAULT_CONFIG) -> Column:
    """The fixed default price for regions with fewer than ``min_history`` rows."""
    return F.when(F.coalesce(n_rows, F.lit(0)) < cfg.min_history, F.lit(cfg.fallback_price)).otherwise(value)


def region_dates(counties: DataFrame, dates: DataFrame) -> DataFrame:
    """(county, list_order, forecast_date): every listed region on every forecast date.

    The product of the two small tables is the set of forecasts asked for, so its size is
    that of the result. Null dates are left out.
    """
    wanted = dates.select("forecast_date").where("forecast_date is not null").distinct()
    return counties.select("county", "list_order").crossJoin(wanted)


def submission_columns(df: DataFrame, value: str = "forecast", cfg: ForecastConfig = DEFAULT_CONFIG) -> list[Column]:
    rounded = round_half_even(F.col(value), cfg.digits)
    return [
        forecast_id("county", "forecast_date").alias("ID"),
        "county",
        "forecast_date",
        rounded.alias("Target_RMSE"),
        rounded.alias("Target_MAE"),
    ]
