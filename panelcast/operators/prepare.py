"""Feed cleaning and weekly averaging.

A raw feed row is used when its product label contains the configured text,
its date is present and its trimmed region name is listed for forecasting.
Used rows are floored to the Monday of their week and averaged per region and
week. The average is taken over exact decimals, so it does not depend on row
order or partitioning; prices out of the decimal range fall back to a DOUBLE
mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.functions import contains_class, finite, strip_space, week_start
from panelcast.functions.columns import PLAIN_DECIMAL, PRICE_DECIMAL


def listed(df: DataFrame, counties: DataFrame, key: str = "county") -> DataFrame:
    """Keep rows whose key is a listed region (a semi join; the planner broadcasts a small region table)."""
    return df.join(counties.select(F.col("county").alias(key)), key, "left_semi")


def clean_feed(raw: DataFrame, counties: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-level cleaning: one output row per used input row (repeats kept).

    Output: county (trimmed), obs_date DATE, week_start DATE, raw_price, price DOUBLE,
    price_dec DECIMAL, plus any ``keep`` columns.
    """
    used = raw.where(F.col("commodity_class").contains(cfg.class_text) & F.col("obs_date").isNotNull())
    # Trim each text once; the parsed forms below reuse the trimmed column
    # (an expensive expression used twice is not inlined back by the optimizer).
    staged = used.select(
        *[F.col(c) for c in keep],
        strip_space("county").alias("county"),
        F.to_date("obs_date").alias("obs_date"),
        F.col("wholesale").alias("raw_price"),
        strip_space("wholesale").alias("_text"),
    )
    matched = staged.withColumn("_plain", F.col("_text").rlike(PLAIN_DECIMAL))
    parsed = matched.select(
        *[F.col(c) for c in keep],
        "county",
        "obs_date",
        week_start("obs_date").alias("week_start"),
        "raw_price",
        F.when(F.col("_plain"), F.col("_text").try_cast("double")).alias("_value"),
        F.when(F.col("_plain"), F.col("_text").try_cast(PRICE_DECIMAL)).alias("price_dec"),
    )
    cleaned = parsed.select(
        *[F.col(c) for c in keep],
        "county", "obs_date", "week_start", "raw_price",
        finite(F.col("_value")).alias("price"),
        "price_dec",
    )
    return listed(cleaned, counties)


def mean_price(price: Column | str = "price", price_dec: Column | str = "price_dec") -> Column:
    """Mean of non-null prices, exact when every price fits DECIMAL(38, 18)."""
    price = F.col(price) if isinstance(price, str) else price
    price_dec = F.col(price_dec) if isinstance(price_dec, str) else price_dec
    exact = F.when(F.count(price_dec) == F.count(price), F.try_avg(price_dec)).cast("double")
    return F.coalesce(exact, F.avg(price))


def weekly_mean(clean: DataFrame, keys: tuple[str, ...] = ("county", "week_start"), with_rows: bool = False) -> DataFrame:
    """One row per key with at least one used row; price = mean of non-null prices, null if none.

    The aggregation is partial per input partition before the shuffle, so a
    region holding a large share of rows is reduced to one row per week and
    partition before it moves.
    """
    aggs = [mean_price().alias("price")]
    if with_rows:
        aggs.insert(0, F.count(F.lit(1)).alias("rows"))
    return clean.groupBy(*keys).agg(*aggs)


def weekly_panel(raw: DataFrame, counties: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw feed to (county, week_start, price): clean, then one mean per region and week."""
    return weekly_mean(clean_feed(raw, counties, cfg))
