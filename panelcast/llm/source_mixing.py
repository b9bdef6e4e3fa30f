"""Mixing sources to target weights.

Each source gets a target number of words from its weight, at most `max_repeats` times what
it has; what a capped source leaves over goes to the others by weight. The documents of a
source, in the order of a seeded hash, form a stream that starts again at its end, and the
mix takes the first `target` words of it. The stream is cut into blocks of about equal size.

Blocks go to output shards down a splitting tree. At every node half of the shards draw
their blocks without replacement from all blocks of the node, so the number from each source
follows the multivariate hypergeometric distribution, and all quotas stay exact. The number
of blocks depends on the configuration and the number of sources, never on the documents. Inside
a shard, a seeded number for each copy gives the order of a local shuffle.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import WORD_PATTERN
from panelcast.llm.workspace import Workspace


@dataclass(frozen=True)
class MixConfig:
    #: Weights of the sources in the order of their names, null last, repeated as needed.
    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    max_repeats: int = 3
    #: The mix has 2 ** tree_levels shards of about blocks_per_shard blocks each.
    tree_levels: int = 4
    blocks_per_shard: int = 64
    seed: int = 11


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Target of every source, from (source, source_size).

    A target is min(max_repeats * size, level * weight) for the one level at which the targets
    add up to all sizes. Sorted by the level at which they are capped, the first source that
    its level does not cap gives that level, which is the highest such level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, config.weights))
    table = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(config.weights))).withColumn("most", config.max_repeats * F.col("source_size").cast("double"))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    table = table.withColumn("level", level)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return table.select("source", "source_size", F.least("most", F.coalesce(settled * F.col("weight"), "most")).alias("target"))


def assign_shards(targets: DataFrame, config: MixConfig) -> DataFrame:
    """(source, block, blocks, shard): every block of every source in one shard."""
    total = F.sum("target").over(Window.partitionBy())
    quota = F.greatest(F.lit(1), F.round(F.col("target") / total * config.blocks_per_shard * 2**config.tree_levels)).cast("int")
    blocks = targets.where("target > 0").withColumn("blocks", quota).select("source", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).withColumn("shard", F.lit(0))
    for level in range(config.tree_levels):
        drawn = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(config.seed + level), "source", "block"), "source", "block")
        left = 2 * F.row_number().over(drawn) <= F.count("*").over(Window.partitionBy("shard"))
        blocks = blocks.withColumn("left", left).withColumn("shard", 2 * F.col("shard") + F.when(F.col("left"), 0).otherwise(1)).drop("left")
    return blocks


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig(), id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often each document is in the mix, and in which shards.

    Returns (id_column, size, source, source_size, target, copies, shards, places): size in words (null
    text: 0), target of the source in words, copies the number of times that the mix takes the
    whole document (0 to max_repeats), shards one number for each copy, and places a seeded random number
    for each copy: a shard sorted by it is shuffled. Repeated ids count as
    documents of their own. An empty table gives an empty result. Reruns agree.
    """
    store = Workspace(docs.sparkSession, "mix")
    place = F.xxhash64(F.lit(config.seed), F.col(id_column))
    sized = store.put("sizes", docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), place.alias("place")))
    # Running sums in two steps: over slices of the hash range, then inside each slice.
    sized = sized.withColumn("slice", F.shiftright("place", 52))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = store.put("slices", slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))))
    targets = store.put("targets", source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), config))
    shards = assign_shards(targets, config).groupBy(F.col("source").alias("name"), "blocks").agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "shard"))), lambda x: x["shard"]).alias("shard_of"))
    plan = store.put("plan", targets.join(shards, F.col("source").eqNullSafe(F.col("name")), "left").select(F.col("source").alias("name"), "source_size", "target", "blocks", "shard_of"))

    inside = Window.partitionBy("source", "slice").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    running = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = running.join(slices.select(F.col("source").alias("s"), F.col("slice").alias("p"), "before"), F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("name")))
    # A copy is taken if its middle lies inside the target.
    middle = F.col("before") + F.col("within") + F.col("size") / 2
    copies = F.when((F.col("size") > 0), F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")))).otherwise(0).cast("int")
    joined = joined.withColumn("middle", middle).withColumn("copies", copies)
    block = lambda k: F.least(F.col("blocks") - 1, F.floor((F.col("middle") + k * F.col("source_size")) / F.col("target") * F.col("blocks"))).cast("int")
    chosen = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: F.get("shard_of", block(k)))).otherwise(F.array().cast("array<int>"))
    places = F.transform(chosen, lambda shard, k: F.xxhash64(F.lit(config.seed), F.lit("place"), F.col("id"), k))
    return joined.select(F.col("id").alias(id_column), "size", "source", "source_size", "target", "copies", chosen.alias("shards"), places.alias("places"))
