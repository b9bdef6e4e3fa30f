"""How far price changes of one feed run ahead of those of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LAG_WEEKS = 8


def weekly_changes(panel: DataFrame, out: str) -> DataFrame:
    """(county, week_start, out): price minus that of exactly 7 days earlier, where both are known."""
    w = Window.partitionBy("county").orderBy("week_start")
    change = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.col("price") - F.lag("price").over(w))
    return panel.select("county", "week_start", change.alias(out)).where(F.col(out).isNotNull())


def steady_correlation(x: Column, y: Column) -> Column:
    """Pearson correlation; null with fewer than three pairs or where one side never varies."""
    varies = (F.max(x) - F.min(x) > 1e-9) & (F.max(y) - F.min(y) > 1e-9)
    # Spark's own corr divides by zero where one side never varies.
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.count(x) >= 3) & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def _lags(weeks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("lag")


def paired_changes(target: DataFrame, aux: DataFrame, weeks: int = MAX_LAG_WEEKS) -> DataFrame:
    """(county, lag, target, aux): each change of the target price with that of the auxiliary price ``lag`` weeks earlier.

    Both panels have (county, week_start, price); gaps are not filled.
    """
    earlier = weekly_changes(aux, "aux").select("county", "week_start", "aux", _lags(weeks))
    earlier = earlier.select("county", "lag", F.date_add("week_start", 7 * F.col("lag")).alias("week_start"), "aux")
    return weekly_changes(target, "target").join(earlier, ["county", "week_start"]).select("county", "lag", "target", "aux")


def lag_correlations(pairs: DataFrame, counties: DataFrame, weeks: int = MAX_LAG_WEEKS) -> DataFrame:
    """(county, lag, n, correlation) for every listed region and lag, and over all regions with a null county."""
    scores = [F.count("*").alias("n"), steady_correlation(F.col("aux"), F.col("target")).alias("correlation")]
    asked = counties.select("county", _lags(weeks)).join(pairs.groupBy("county", "lag").agg(*scores), ["county", "lag"], "left")
    overall = pairs.sparkSession.range(1).select(_lags(weeks)).join(pairs.groupBy("lag").agg(*scores), "lag", "left")
    overall = overall.select(F.lit(None).cast("string").alias("county"), "lag", "n", "correlation")
    return asked.unionByName(overall).withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
