"""Revision deliveries and their merge into the base weekly panel.

Every delivery is cleaned and averaged on its own; then, per region and week,
the highest priority that has the pair wins, even when its price is null. The
base panel has priority 0 and delivery ``d`` has priority ``d``, so merging is
independent of arrival order and merging the same deliveries again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators.prepare import clean_feed, mean_price


def delivery_weekly_means(revisions: DataFrame, counties: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """(delivery, county, week_start, rows, price): each delivery averaged separately."""
    clean = clean_feed(revisions, counties, cfg, keep=("delivery",))
    return clean.groupBy("delivery", "county", "week_start").agg(
        F.count(F.lit(1)).alias("rows"), mean_price().alias("price")
    )


def merge_panels(incoming: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Upsert weekly rows into a merged panel: per (county, week_start) the highest source wins.

    ``incoming`` carries (delivery, county, week_start, price); the base panel
    enters as delivery 0. ``stored`` is a previously merged panel
    (county, week_start, price, source). On equal source the incoming row wins,
    so a delivery whose weekly mean was updated replaces its stored value and
    replaying the same rows changes nothing. Sources are unique per pair within
    one input, so the result is deterministic.
    """
    stacked = incoming.select(
        "county", "week_start", "price", F.col("delivery").cast("int").alias("source"), F.lit(1).alias("fresh")
    )
    if stored is not None:
        stacked = stored.select(
            "county", "week_start", "price", F.col("source").cast("int"), F.lit(0).alias("fresh")
        ).unionByName(stacked)
    # One integer rank orders source first, then fresh over stored; max_by keeps
    # the winner's price even when it is null, and plans as a hash aggregate.
    rank = F.col("source").cast("bigint") * 2 + F.col("fresh")
    merged = stacked.groupBy("county", "week_start").agg(
        F.max_by("price", rank).alias("price"), F.max(rank).alias("_rank")
    )
    return merged.select("county", "week_start", "price", (F.col("_rank") / 2).cast("int").alias("source"))


def as_delivery(panel: DataFrame, delivery: int = 0) -> DataFrame:
    """A weekly panel (county, week_start, price) tagged as one delivery, e.g. the base as 0."""
    return panel.select(F.lit(delivery).alias("delivery"), "county", "week_start", "price")


def price_history(base: DataFrame, deliveries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(county, week_start, source, price, valid_from, valid_to): every price that was in the merged panel for some time.

    ``base`` was always there (valid_from is null); delivery rows count from ``arrived_at`` of their
    delivery. A price holds until the first higher-numbered delivery with the same region and week
    arrives. One that comes later than such a delivery, or with it, never held and has no row.
    """
    arrived = deliveries.join(arrivals, "delivery").select("county", "week_start", F.col("delivery").cast("int").alias("source"), "price", F.col("arrived_at").alias("valid_from"))
    always = base.select("county", "week_start", F.lit(0).alias("source"), "price", F.lit(None).cast(arrived.schema["valid_from"].dataType).alias("valid_from"))
    higher = Window.partitionBy("county", "week_start").orderBy(F.col("source").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = always.unionByName(arrived).withColumn("valid_to", F.min("valid_from").over(higher))
    return rows.where("valid_to is null or valid_from is null or valid_from < valid_to")
