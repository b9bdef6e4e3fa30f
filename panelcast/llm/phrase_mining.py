"""Collocations: phrases whose words occur together far more often than apart.

Counting every run of words would need a row for each word of the corpus. Instead, the
suffixes of the texts are partitioned by their first words, and each part is counted alone:

1. One pass counts words, and pairs of words by hash. Only a phrase of frequent pairs can be
   frequent, so a bit array of the hashes of frequent pairs, of bounded size, tells where a
   suffix is worth keeping and after how many words it can be cut.
2. Frequent pairs are the prefixes. They are put into groups that fit a memory budget, by
   running totals of their counts. A pair above the budget is extended by a third word, which
   deals its suffixes to several groups.
3. A second pass sends each cut suffix, equal ones counted once, to the group of its prefix.
   Every group builds the subtrees of its suffixes on its own; the total of a node is that of
   its leaves, and is the number of times that the phrase occurs.

Scores and the choice of phrases are joins on the resulting table of frequent phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import join_hashes, record_batch, utf8_values, word_hashes
from panelcast.llm.workspace import Workspace

_UPPER, _STOPS = bytes(range(65, 91)), b".,;:!?\x0b\x0c\r"
_BATCH_ROWS = 20_000
_CLEAN = bytes.maketrans(_UPPER + _STOPS + b"\t", _UPPER.lower() + b"\n" * len(_STOPS) + b" ")


@dataclass(frozen=True)
class PhraseConfig:
    max_words: int = 4
    min_count: int = 30
    #: A phrase goes if a longer one that holds it has at least this share of its count.
    absorbed_percent: int = 80
    top: int = 2000
    #: Suffixes that one group counts at a time.
    group_suffixes: int = 100_000
    #: Text that a task reads before it counts.
    chunk_bytes: int = 2_000_000
    #: Different words that a task counts before it passes them on.
    held_words: int = 100_000
    #: Text for each slice of pair hashes, and for each bit of the array of frequent pairs.
    slice_bytes: int = 16_000_000
    bytes_per_bit: int = 64
    #: The bit array never has more than 2 ** max_bits bits (32 MB); fuller arrays let more suffixes through.
    max_bits: int = 28


@dataclass(frozen=True)
class Prefixes:
    """Where suffixes go: bits of frequent pairs, the first hash of every group, and the parts of a group."""

    bits: np.ndarray
    shift: int
    firsts: np.ndarray
    parts: np.ndarray

    def frequent(self, pairs: np.ndarray) -> np.ndarray:
        slots = pairs >> np.uint64(self.shift)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of many texts at a time, with a line feed between pieces."""
    waiting: dict[str, list[bytes]] = {}
    held = 0
    tokens = lambda texts: [w for w in b"\n".join([b"", *texts, b""]).replace(b"\n", b" \n ").split(b" ") if w]
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), strict=True):
            if text:
                waiting.setdefault(lang, []).append(text.translate(_CLEAN))
                held += len(text)
            if held >= size:
                yield from ((name, tokens(texts)) for name, texts in waiting.items())
                waiting, held = {}, 0
    yield from ((name, tokens(texts)) for name, texts in waiting.items())


def hashed_pairs(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of pairs of neighbours, and which pairs lie inside one piece."""
    hashes = word_hashes(words)
    inside = hashes != np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
    pairs = join_hashes(hashes[:-1] ^ np.uint64(xxhash.xxh3_64_intdigest(lang)), hashes[1:])
    return hashes, pairs, inside[:-1] & inside[1:]


COUNTED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64()), ("slice", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])


def _count(config: PhraseConfig, slice_bits: int):
    """Counts of words, and of pair hashes packed by slices of the hash range."""

    def word_rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, word.decode("utf-8", "replace"), n, None, None, None) for lang, found in counts.items() for word, n in found.items() if word != b"\n"]
        return record_batch(rows, COUNTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for lang, words in chunks(batches, config.chunk_bytes):
            counts.setdefault(lang, Counter()).update(words)
            _, pairs, inside = hashed_pairs(lang, words)
            pairs, times = np.unique(pairs[inside], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, 2**slice_bits, dtype=np.uint64) << np.uint64(64 - slice_bits)) if slice_bits else []
            packed = zip(np.split(pairs, cuts), np.split(times.astype(np.uint32), cuts), strict=True)
            yield record_batch([(None, None, None, k, p.tobytes(), c.tobytes()) for k, (p, c) in enumerate(packed) if len(p)], COUNTED)
            if sum(map(len, counts.values())) > config.held_words:
                yield word_rows(counts)
                counts = {}
        yield word_rows(counts)

    return run


PREFIXES = pa.schema([("slice", pa.int32()), ("bits", pa.binary()), ("firsts", pa.binary()), ("parts", pa.binary())])


def _group_prefixes(config: PhraseConfig, slice_bits: int, bits: int):
    """Frequent pairs of one slice of the hash range: their bits, and groups within the budget."""

    def run(table: pa.Table) -> pa.Table:
        pairs = np.concatenate([np.frombuffer(p, np.uint64) for p in table["pairs"].to_pylist()])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
        pairs, place = np.unique(pairs, return_inverse=True)
        totals = np.bincount(place, counts).astype(np.int64)
        pairs, totals = pairs[totals >= config.min_count], totals[totals >= config.min_count]
        marked = np.zeros(2 ** (bits - slice_bits), np.uint8)
        marked[(pairs >> np.uint64(64 - bits)) & np.uint64(len(marked) - 1)] = 1
        # A pair above the budget has a group to itself.
        large = totals > config.group_suffixes
        group = np.cumsum(np.where(large, 0, totals)) // config.group_suffixes + 2 * np.cumsum(large) - large
        firsts = np.flatnonzero(np.diff(group, prepend=-1))
        parts = np.where(large[firsts], -(-totals[firsts] // config.group_suffixes), 1) if len(firsts) else firsts
        row = (table["slice"][0].as_py(), np.packbits(marked, bitorder="little").tobytes(), pairs[firsts].tobytes(), parts.astype(np.int64).tobytes())
        return pa.Table.from_batches([record_batch([row], PREFIXES)])

    return run


SUFFIXES = pa.schema([("group", pa.int32()), ("part", pa.int32()), ("lang", pa.string()), ("suffix", pa.string()), ("n", pa.int64())])


def _suffixes(config: PhraseConfig, shared):
    """Suffixes that start with a frequent pair, cut where they stop being frequent, with their groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes: Prefixes = shared.value
        for lang, words in chunks(batches, config.chunk_bytes):
            hashes, pairs, inside = hashed_pairs(lang, words)
            more = np.concatenate([prefixes.frequent(pairs) & inside, np.zeros(config.max_words, bool)])
            starts = np.flatnonzero(more)
            length, key, going = np.full(len(starts), 2), pairs[starts], np.ones(len(starts), bool)
            for k in range(1, config.max_words - 1):
                going = going & more[starts + k]
                length[going] += 1
                key = np.where(going, join_hashes(key, hashes[np.minimum(starts + k + 1, len(hashes) - 1)]), key)
            _, first, times = np.unique(key, return_index=True, return_counts=True)
            at, size = starts[first], length[first]
            group = np.maximum(np.searchsorted(prefixes.firsts, pairs[at], side="right") - 1, 0)
            third = np.where(size > 2, hashes[np.minimum(at + 2, len(hashes) - 1)], np.uint64(0))
            part = third % prefixes.parts[group].astype(np.uint64) if len(group) else group
            for first in range(0, len(at), _BATCH_ROWS):
                some = slice(first, first + _BATCH_ROWS)
                texts = [b" ".join(words[a : a + s]).decode("utf-8", "replace") for a, s in zip(at[some].tolist(), size[some].tolist(), strict=True)]
                columns = [group[some].astype(np.int32), part[some].astype(np.int32), [lang] * len(texts), texts, times[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SUFFIXES.types, strict=True)], schema=SUFFIXES)

    return run


PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _subtrees(config: PhraseConfig):
    """Totals of the nodes of one group's suffix trees, from the leaves up."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["lang", "suffix", "n"]).rename_columns(PHRASES.names)
        size = pc.add(pc.count_substring(rows["phrase"], " "), 1)
        above, found = PHRASES.empty_table(), []
        for depth in range(config.max_words, 1, -1):
            nodes = pa.concat_tables([above, rows.filter(pc.equal(size, depth)).cast(PHRASES)])
            nodes = nodes.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).select(["lang", "phrase", "n_sum"]).rename_columns(PHRASES.names)
            # The total of a pair may be spread over several groups.
            found.append(nodes if depth == 2 else nodes.filter(pc.greater_equal(nodes["n"], config.min_count)))
            above = nodes.set_column(1, "phrase", pc.replace_substring_regex(nodes["phrase"], " [^ ]*$", ""))
        return pa.concat_tables(found)

    return run


def count_phrases(texts: DataFrame, store: Workspace, config: PhraseConfig) -> tuple[DataFrame, DataFrame]:
    """Stored counts (lang, phrase, n) of all words, and of all frequent phrases of two or more words, from (lang, text)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_bits = (size // config.slice_bytes).bit_length()
    bits = max(slice_bits + 3, min(config.max_bits, (size // config.bytes_per_bit).bit_length()))
    counted = store.put("counted", texts.mapInArrow(_count(config, slice_bits), "lang string, word string, n long, slice int, pairs binary, counts binary"))
    words = store.put("words", counted.where("word is not null").groupBy("lang", F.col("word").alias("phrase")).agg(F.sum("n").alias("n")))

    # One row for each slice; bits and groups together stay within the configured bit array and one entry for each group.
    slices = counted.where("slice is not null").select("slice", "pairs", "counts").groupBy("slice").applyInArrow(_group_prefixes(config, slice_bits, bits), "slice int, bits binary, firsts binary, parts binary").collect()
    store.drop("counted")
    marked = np.zeros((2**slice_bits, 2 ** (bits - slice_bits) // 8), np.uint8)
    for row in slices:
        marked[row.slice] = np.frombuffer(row.bits, np.uint8)
    ordered = sorted(slices, key=lambda row: row.slice)
    firsts = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(row.firsts, np.uint64) for row in ordered)])
    parts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row.parts, np.int64) for row in ordered)])
    shared = texts.sparkSession.sparkContext.broadcast(Prefixes(marked.reshape(-1), 64 - bits, firsts, parts))

    suffixes = texts.mapInArrow(_suffixes(config, shared), "group int, part int, lang string, suffix string, n long")
    totals = suffixes.groupBy("group", "part").applyInArrow(_subtrees(config), "lang string, phrase string, n long")
    phrases = store.put("phrases", totals.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= config.min_count))
    shared.unpersist()
    return words, phrases


def _words_of(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def mine_phrases(docs: DataFrame, config: PhraseConfig = PhraseConfig(), text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The best collocations of every language.

    Texts are lower-cased (A-Z) and split at punctuation and line ends; phrases never cross a
    split. A phrase of 2 to max_words words that occurs min_count times or more is scored by its weakest cut:
    2,000,000 times its count over the counts of both sides of the cut. Returns (lang, rank,
    phrase, a, l, r, n, score): a, l and r count the phrase and the two sides, n all words of
    the language. A null language is `und`; null and empty texts have no words. Repeated rows
    count as often as they occur. No frequent phrase gives an empty result.
    """
    store = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words, phrases = count_phrases(texts, store, config)
    known = words.where(F.col("n") >= config.min_count).unionByName(phrases)

    split = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    k = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = split.select("lang", "phrase", "n", "words", "size", k).select("lang", "phrase", "n", "k", _words_of(F.lit(1), F.col("k")).alias("first"), _words_of(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    scaled = F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", scaled, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    scored = cuts.groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: _words_of(at, size))))
    longer = split.where("size > 2").select("lang", F.col("n").alias("longer"), F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    exact = lambda column, factor: F.col(column).cast("decimal(20,0)") * F.lit(factor).cast("decimal(3,0)")
    absorbed = F.coalesce(exact("longer", 100) >= exact("n", config.absorbed_percent), F.lit(False))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~absorbed).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")

    # First the best of every slice of a language, then the best of those.
    order = (F.col("score").desc(), F.col("a").desc(), "phrase")
    top = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (("lang", "slice"), ("lang",)):
        top = top.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= config.top)
    return top.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
