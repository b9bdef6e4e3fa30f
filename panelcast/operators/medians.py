"""Medians over all rows but those of one group, for every group at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources import TableStore


def ranked(rows: DataFrame, value: str, store: TableStore) -> DataFrame:
    """``rows`` with their place from 1 in the order of ``value``, as ``rank``, stored.

    Each stretch of the value range is ranked in its own task, after the rows of all lower ones.
    The stretches are stored, since another run might cut them elsewhere.
    """
    cut = store.write(rows.repartitionByRange(value).withColumn("stretch", F.spark_partition_id()), "stretches")
    lower = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("stretch").agg(F.count("*").alias("size"))
    before = sizes.select("stretch", F.coalesce(F.sum("size").over(lower), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("stretch").orderBy(value))
    placed = cut.withColumn("place", place).join(before, "stretch")
    return store.write(placed.select(*rows.columns, (F.col("before") + F.col("place")).alias("rank")), "ranked")


def medians_of_others(rows: DataFrame, groups: DataFrame, store: TableStore) -> DataFrame:
    """(county, median): for each county of ``groups``, the median ``value`` of all rows (county, value) of other counties.

    Every row weighs the same, an even count gives the mean of the two middle values, and no rows a
    null. The rows are ranked once. Without a county's own rows, the k-th value stands as many places
    further up as own rows lie before it.
    """
    order = ranked(rows.where("value is not null"), "value", store)
    total = order.count()
    own = order.select("county", "rank", F.row_number().over(Window.partitionBy("county").orderBy("rank")).alias("i"), F.count("*").over(Window.partitionBy("county")).alias("n"))
    others = total - F.coalesce("n", F.lit(0))
    middle = F.explode(F.array_distinct(F.array(F.floor((others + 1) / 2), F.floor((others + 2) / 2)))).alias("k")
    wanted = groups.select("county").join(own, "county", "left").select("county", "rank", "i", others.alias("others"), middle).where("others > 0")
    places = wanted.groupBy("county", "k").agg((F.col("k") + F.count_if(F.col("rank") - F.col("i") < F.col("k"))).alias("rank"))
    found = places.join(order.select("rank", "value"), "rank").groupBy("county").agg(F.avg("value").alias("median"))
    return groups.select("county").join(found, "county", "left")
