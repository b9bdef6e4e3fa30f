"""Near-duplicate documents by MinHash signatures, banding and exact verification.

Documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold; linked documents form components, and the smallest id of each stays.

1. Each text gives many universal-hash minima, cut into bands, and a fingerprint of its
   whole shingle set. Texts with equal sets form a class and go on as one representative,
   so a text copied a million times costs one signature.
2. Representatives that agree on a whole band share a bucket. A shingle that no other
   bucketed text has cannot be in any intersection, so counting such shingles once per
   text shows exactly which texts and pairs can still reach the threshold.
3. In each bucket every text is compared with one centre, the text with the smallest share
   of shingles of its own. The confirmed links join most buckets into one component.
4. In the others, two texts of different components can only share their frequent shingles
   and those rare ones that an inverted index of short lists shows them to share. Only pairs
   for which that could suffice are compared. So a bucket is never expanded into all its
   pairs, and no link is lost.
5. Pairs are first compared by short codes, four bits of each minimum. Only those that could
   reach the threshold meet their full signatures and shingle sets, so texts assembled from the
   same stock paragraphs cost little. Confirmed links are joined into components by alternating
   large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.words import record_batch, shingle_set, utf8_values, word_hashes
from panelcast.llm.workspace import Workspace


@dataclass(frozen=True)
class NearDuplicateConfig:
    """With 24 bands of 4 minima, a pair at the 0.8 threshold misses every bucket with probability 3e-6."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    band_rows: int = 4
    #: A shingle in at most so many texts counts as rare.
    rare_texts: int = 8
    seed: int = 17


def hash_family(config: NearDuplicateConfig) -> tuple[np.ndarray, np.ndarray]:
    """Multiply-add hash functions modulo 2**32: odd multipliers and offsets, as columns."""
    shape = (2, config.bands * config.band_rows, 1)
    multiply, add = np.random.default_rng(config.seed).integers(0, 2**32, size=shape, dtype=np.uint32)
    return multiply | np.uint32(1), add


def minima(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    multiply, add = family
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(multiply), np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(keys), 1024):  # keeps the products in the processor's cache
        values = keys[None, k : k + 1024] * multiply
        values += add
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def _shingles(text: bytes | None, config: NearDuplicateConfig) -> np.ndarray:
    return shingle_set(word_hashes((text or b"").lower().split()), config.shingle_words)


SKETCH = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("fingerprint", pa.binary()), ("bands", pa.list_(pa.int64()))])
SHINGLES = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("code", pa.list_(pa.int64())), ("minima", pa.binary()), ("shingles", pa.list_(pa.int64()))])


def code_of(low: np.ndarray) -> np.ndarray:
    """Four bits of every minimum, sixteen minima in each number."""
    bits = np.zeros(-(-len(low) // 16) * 16, np.uint64)
    bits[: len(low)] = (low * np.uint32(0x9E3779B1)) >> np.uint32(28)
    return (bits.reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=1, dtype=np.uint64).view(np.int64)


def _sketches(config: NearDuplicateConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = hash_family(config)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), strict=True):
                shingles = _shingles(text, config)
                if not len(shingles):
                    rows.append((doc, 0, None, None))
                    continue
                low = minima(shingles, family).reshape(config.bands, config.band_rows)
                bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - 2**63 for k, band in enumerate(low)]
                rows.append((doc, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands))
            yield record_batch(rows, SKETCH)

    return run


def _full_sets(config: NearDuplicateConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = hash_family(config)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), strict=True):
                shingles = _shingles(text, config)
                low = minima(shingles, family)
                rows.append((doc, len(shingles), code_of(low), low.tobytes(), shingles.view(np.int64)))
            yield record_batch(rows, SHINGLES)

    return run


def least_equal(config: NearDuplicateConfig, chance: float = 0) -> float:
    """Equal minima that a pair at the threshold has at least, if others are equal by `chance`.

    Six standard deviations below the mean: no real link is turned away here.
    """
    count, share = config.bands * config.band_rows, config.percent / 100
    share += (1 - share) * chance
    return count * share - 6 * (count * share * (1 - share)) ** 0.5


def _codes_agree(config: NearDuplicateConfig) -> Column:
    """Whether the codes of two texts, `code_a` and `code_b`, have enough equal parts."""
    count = config.bands * config.band_rows
    differ = F.lit(0)
    for k in range(-(-count // 16)):
        bits = F.get("code_a", F.lit(k)).bitwiseXOR(F.get("code_b", F.lit(k)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        differ += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return differ <= count - least_equal(config, 1 / 16)


def _linked(config: NearDuplicateConfig):
    """Keep the pairs whose signatures, then whole sets, confirm the similarity."""
    least = least_equal(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(name)[k].as_py(), np.uint32) for name in ("minima_a", "minima_b"))
                if (a == b).sum() >= least:
                    x, y = (batch.column(name)[k].values.to_numpy() for name in ("shingles_a", "shingles_b"))
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * common >= config.percent * (len(x) + len(y) - common):
                        keep.append(k)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(keep, pa.int64())) for c in ("a", "b")], names=["a", "b"])

    return run


def _side(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    return sets.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))


def likely_pairs(pairs: DataFrame, sets: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """The pairs (a, b) whose codes agree."""
    return pairs.join(_side(sets, "a", "code"), "a").join(_side(sets, "b", "code"), "b").where(_codes_agree(config)).select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """The pairs (a, b) that are linked; only likely ones may come here, as each meets two full sets."""
    full = ("minima", "shingles")
    return pairs.join(_side(sets, "a", *full), "a").join(_side(sets, "b", *full), "b").mapInArrow(_linked(config), "a long, b long")


def _may_link(config: NearDuplicateConfig, most: Column) -> Column:
    """Whether an intersection of at most so many shingles could reach the threshold."""
    return most * (100 + config.percent) >= config.percent * (F.col("n_a") + F.col("n_b"))


def _two_sides(table: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The table twice, for a join with itself on the key, other columns marked _a and _b."""
    return tuple(table.select(key, *(F.col(c).alias(f"{c}_{side}") for c in table.columns if c != key)) for side in "ab")


def _pairs_apart(buckets: DataFrame, sets: DataFrame, store: Workspace, config: NearDuplicateConfig) -> DataFrame:
    """Pairs of different components that may still be linked.

    `buckets` has (bucket, id, n, component) of buckets that hold several components.
    """
    texts = buckets.select("id", "n", "component").distinct()
    postings = texts.join(sets.select("id", F.explode("shingles").alias("shingle")), "id")
    repeated = store.put("repeated", postings.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"))
    postings = store.put("postings", postings.join(repeated, "shingle"))
    frequent = postings.where(F.col("texts") > config.rare_texts).groupBy("id").agg(F.count("*").alias("frequent"))

    shared = buckets.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    a, b = _two_sides(store.put("bounds", buckets.join(frequent, "id").join(shared, "id").join(sets.select("id", "code"), "id")), "bucket")
    once = F.col("bucket") == F.array_min(F.array_intersect("buckets_a", "buckets_b"))
    by_bucket = a.join(b, "bucket").where((F.col("component_a") < F.col("component_b")) & _may_link(config, F.least("frequent_a", "frequent_b")) & _codes_agree(config) & once)
    rare = postings.where(F.col("texts") <= config.rare_texts).join(frequent, "id", "left").select("shingle", "id", "n", "component", F.coalesce("frequent", F.lit(0)).alias("frequent"))
    a, b = _two_sides(rare, "shingle")
    common = a.join(b, "shingle").where("component_a < component_b").groupBy("id_a", "id_b", "n_a", "n_b").agg((F.count("*") + F.least(F.first("frequent_a"), F.first("frequent_b"))).alias("most"))
    by_shingle = common.where(_may_link(config, F.col("most"))).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    return by_bucket.select("id_a", "id_b").union(likely_pairs(by_shingle, sets, config)).distinct().toDF("a", "b")


def near_duplicates(docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of every document.

    Returns (id_column, n_shingles, component_id, kept). A text without words (or null) has no
    shingles and is a component of its own; one with fewer words than a shingle counts as a
    single shingle. A-Z are lower-cased. Ids must be whole numbers and unique; the smallest
    id of a component is its component_id and is the one kept. A row with a null id is compared
    with none: it has a null component_id and is kept. An empty table gives none.
    """
    spark = docs.sparkSession
    store = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = store.put("sketches", texts.mapInArrow(_sketches(config), "id long, n_shingles long, fingerprint binary, bands array<long>"))
    classes = store.put("classes", sketches.where("fingerprint is not null and id is not null").groupBy("fingerprint").agg(F.min(F.struct("id", "bands")).alias("first")).select("fingerprint", "first.*"))

    banded = classes.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1").select("bucket")
    buckets = store.put("buckets", banded.join(shared, "bucket"))
    sets = store.put("sets", texts.join(buckets.select("id").distinct(), "id").mapInArrow(_full_sets(config), "id long, n long, code array<long>, minima binary, shingles array<long>"))

    own = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1").groupBy("id").agg(F.count("*").alias("own"))
    sizes = sets.select("id", "n").join(own, "id", "left").select("id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared")).where(F.col("shared") * 100 >= F.col("n") * config.percent)
    members = store.put("members", buckets.join(sizes, "id"))

    centre = members.groupBy("bucket").agg(F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("own"), F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"))).alias("centre"))
    centres = store.put("centres", centre.select("bucket", "centre.*").drop("own"))
    stars = members.select("bucket", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a")).join(centres, "bucket").where((F.col("a") != F.col("b")) & _may_link(config, F.least("shared_a", "shared_b"))).select("a", "b").distinct()
    links = store.put("star_links", _confirm(likely_pairs(stars, sets, config), sets, config))
    joined = store.put("joined", connected_components(links, store, "star"))

    placed = members.join(joined.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("bucket").agg((F.min("component") != F.max("component")).alias("apart")).where("apart").select("bucket")
    placed = store.put("apart", placed.join(apart, "bucket"))
    if not placed.isEmpty():
        more = store.put("more_links", _confirm(_pairs_apart(placed, sets, store, config), sets, config))
        if not more.isEmpty():
            joined = store.put("all_joined", connected_components(joined.select("node", "component").union(more), store, "all"))

    components = classes.select("fingerprint", "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    components = store.put("components", components)
    store.drop("classes", "buckets", "sets", "members", "centres", "apart")
    found = sketches.select("id", "n_shingles", "fingerprint").join(components, "fingerprint", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
