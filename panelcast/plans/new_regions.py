"""Forecasts of regions without a price history, from their auxiliary price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.medians import medians_of_others
from panelcast.plans.run import PanelRun


def new_region_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region's price as other regions' usual ratio of target to auxiliary price would estimate it.

    Regions with too short a history (``fallback``) need the estimate; the errors on the others, beside
    those of the fixed default price, say how good it is.
    """
    run = PanelRun.open(spark, data_dir)
    quotients = run.features.where("aux_smooth != 0").select("county", (F.col("price") / F.col("aux_smooth")).alias("value"))
    ratios = medians_of_others(quotients, run.counties, run.store).withColumnRenamed("median", "ratio")
    rows = run.merged.groupBy("county").agg(F.count("*").alias("n"))
    aux = run.aux_dense.select("county", F.col("week_start").alias("forecast_date"), "aux_smooth")
    later = run.merged.select("county", F.col("week_start").alias("forecast_date"), F.col("price").alias("actual"))
    dates = run.region_dates.join(ratios, "county").join(rows, "county", "left")
    found = dates.join(aux, ["county", "forecast_date"], "left").join(later, ["county", "forecast_date"], "left")
    default = F.lit(run.cfg.fallback_price)
    estimate = F.coalesce(F.col("ratio") * F.col("aux_smooth"), default)
    return found.select(
        "county",
        "forecast_date",
        (F.coalesce("n", F.lit(0)) < run.cfg.min_history).alias("fallback"),
        "ratio",
        "aux_smooth",
        estimate.alias("estimate"),
        "actual",
        F.abs(estimate - F.col("actual")).alias("abs_error"),
        F.abs(default - F.col("actual")).alias("default_error"),
    )
