"""Feed audits: product labels, region spellings, week floors, price texts, validation counts, region profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import contains_class, parse_price, strip_space, week_start
from panelcast.plans.run import PanelRun


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product label of the auxiliary feed with its row count and whether the class filter keeps it."""
    run = PanelRun.open(spark, data_dir)
    return run.inputs.ministry.groupBy("commodity_class").agg(F.count(F.lit(1)).alias("rows")).select(
        "commodity_class", "rows", contains_class("commodity_class", run.cfg.class_text).alias("kept")
    )


def key_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw region spelling of the auxiliary feed, its trimmed key and whether that key is listed."""
    run = PanelRun.open(spark, data_dir)
    spellings = (
        run.inputs.ministry.where(F.col("county").isNotNull())
        .groupBy(F.col("county").alias("raw_county"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("clean", strip_space("raw_county"))
    )
    listed = run.counties.select(F.col("county").alias("clean"), F.lit(True).alias("listed"))
    return spellings.join(listed, "clean", "left").select(
        "raw_county", "clean", F.coalesce("listed", F.lit(False)).alias("listed"), "rows"
    )


def week_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation day of the auxiliary feed and the Monday starting its week."""
    run = PanelRun.open(spark, data_dir)
    days = (
        run.inputs.ministry.where(F.col("obs_date").isNotNull())
        .groupBy(F.to_date("obs_date").alias("obs_day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return days.select("obs_day", week_start("obs_day").alias("week_start"), "rows")


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price text of the three feeds and its parsed value (null when unusable)."""
    run = PanelRun.open(spark, data_dir)
    feeds = [run.inputs.market, run.inputs.revisions, run.inputs.ministry]
    texts = reduce(DataFrame.unionByName, [f.select(F.col("wholesale").alias("raw_price")) for f in feeds])
    return texts.where(F.col("raw_price").isNotNull()).distinct().select("raw_price", parse_price("raw_price").alias("price"))


def _validation_counts(name: str, feed: DataFrame, counties: DataFrame, class_text: str) -> DataFrame:
    listed = counties.select(F.col("county").alias("_key"), F.lit(True).alias("_listed"))
    flagged = feed.withColumn("_key", strip_space("county")).join(listed, "_key", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("county").isNull()).alias("null_county"),
        F.count_if(F.col("obs_date").isNull()).alias("null_date"),
        F.count_if(~contains_class("commodity_class", class_text)).alias("wrong_class"),
        F.count_if(F.col("county").isNotNull() & F.col("_listed").isNull()).alias("unlisted"),
        F.count_if(parse_price("wholesale").isNull()).alias("bad_price"),
    ).withColumn("feed", F.lit(name))
    distinct_rows = feed.dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("feed", F.lit(name))
    return counts.join(distinct_rows, "feed").select(
        "feed", "rows", "null_county", "null_date", "wrong_class", "unlisted", "bad_price",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed, the rows failing each validation rule (one row may fail several)."""
    run = PanelRun.open(spark, data_dir)
    feeds = {"market_prices": run.inputs.market, "price_revisions": run.inputs.revisions, "ministry_prices": run.inputs.ministry}
    parts = [_validation_counts(n, f, run.counties, run.cfg.class_text) for n, f in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed region: merged history, train/valid rows, auxiliary coverage, neighbour and fallback."""
    run = PanelRun.open(spark, data_dir)
    history = run.merged.groupBy("county").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.max_by("price", "week_start").alias("last_price"),
    )
    splits = run.features.groupBy("county").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "valid").alias("valid_rows")
    )
    cover = run.coverage.select("county", F.col("missing").alias("aux_missing"), "sparse")
    nn = run.neighbors.select("county", "neighbor")
    zero = F.lit(0).cast("bigint")
    rows = F.coalesce("rows", zero)
    return (
        run.counties.select("county")
        .join(history, "county", "left")
        .join(splits, "county", "left")
        .join(cover, "county", "left")
        .join(nn, "county", "left")
        .select(
            "county",
            rows.alias("rows"),
            F.coalesce("null_prices", zero).alias("null_prices"),
            "first_week",
            "last_week",
            "last_price",
            F.coalesce("train_rows", zero).alias("train_rows"),
            F.coalesce("valid_rows", zero).alias("valid_rows"),
            F.col("aux_missing").cast("bigint").alias("aux_missing"),
            "sparse",
            "neighbor",
            (rows < run.cfg.min_history).alias("fallback"),
        )
    )
