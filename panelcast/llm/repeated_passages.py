"""Removal of passages that repeat inside and across documents.

A window is a run of `window_words` words. Every word covered by a window whose words also
start earlier (in a document with a smaller id, or earlier in the same one) is removed.

1. Each text names some of its short phrases by content alone: of the phrases in any window
   the one with the smallest hash. Equal windows name the same phrase, so a window can only
   repeat if the phrase that it names does. Counting these phrases, about one for every eight
   words, finds the places worth a closer look without a row for every word of the corpus.
2. Windows that name a repeated phrase are grouped by content. Those found twice or more are
   confirmed; their first occurrences, joined where they overlap, are the recurring passages.
3. Documents are dealt into shards of bounded size. Each shard compiles one Aho-Corasick
   automaton of the passages that its documents repeat, so automata stay small and every
   document streams through one of them, however large the corpus is. A passage enters as
   phrases of half a window, spaced so that every window holds one; each hit is extended word
   by word, and stretches of at least a window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import record_batch, utf8_values, window_hashes, word_hashes
from panelcast.llm.workspace import Workspace


@dataclass(frozen=True)
class PassageConfig:
    window_words: int = 20
    phrase_words: int = 5
    #: Passages are cut so that the windows of one piece start within so many words.
    piece_words: int = 100
    #: Text of the documents that share an automaton.
    shard_bytes: int = 2_000_000


#: Low bits of a phrase hash that give way to its place in the text.
_PLACES = np.uint64(2**30 - 1)


def named_phrases(phrases: np.ndarray, span: int) -> np.ndarray:
    """For every window of `span` phrases, the place of its smallest phrase hash (the last of equal ones).

    Windows of 1, 2, 4, ... phrases are put together from two halves, which may overlap in the last step.
    """
    lowest, width = phrases | _PLACES, 1
    lowest -= np.arange(len(phrases), dtype=np.uint64)
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[step:], lowest[:-step])
        width += step
    return (_PLACES - (lowest & _PLACES)).astype(np.int64)


def _phrases(config: PassageConfig):
    schema = pa.schema([("id", pa.int64()), ("phrase", pa.int64())])
    span = config.window_words - config.phrase_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, ids, found = batch.slice(start, 500), [], []
                for doc, text in zip(part.column(0).to_pylist(), utf8_values(part.column(1)), strict=True):
                    words = (text or b"").split()
                    if len(words) >= config.window_words:
                        phrases = window_hashes(word_hashes(words), config.phrase_words)
                        named = phrases[np.unique(named_phrases(phrases, span))]
                        found.append(named.view(np.int64))
                        ids.append(np.full(len(named), doc, np.int64))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], schema=schema)

    return run


def _windows(config: PassageConfig):
    """Windows of each text that name one of the given phrases."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("window", pa.int64())])
    span = config.window_words - config.phrase_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), strict=True)):
                hashes = word_hashes(text.split())
                phrases = window_hashes(hashes, config.phrase_words)
                repeated = batch.column(2)[k].values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(phrases, repeated)[named_phrases(phrases, span)])
                windows = window_hashes(hashes, config.window_words)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), doc, np.int64)), pa.array(starts.astype(np.int32)), pa.array(windows)], schema=schema)

    return run


PASSAGES = pa.schema([("source", pa.int64()), ("piece", pa.int32()), ("start", pa.int32()), ("passage", pa.binary())])


def _passages(config: PassageConfig):
    """Recurring passages of each text, from the places of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), strict=True)):
                words = text.split()
                starts = np.unique(batch.column(2)[k].values.to_numpy())
                pieces = starts // config.piece_words
                for run_of in np.split(starts, np.flatnonzero((np.diff(starts) > 1) | (np.diff(pieces) > 0)) + 1):
                    first, last = int(run_of[0]), int(run_of[-1])
                    rows.append((doc, first // config.piece_words, first, b" ".join(words[first : last + config.window_words])))
            yield record_batch(rows, PASSAGES)

    return run


class PassageAutomaton:
    """Finds every stretch of at least `window` words that a text shares with given passages."""

    def __init__(self, passages: list[tuple[int, int, bytes]], window: int):
        """`passages` holds (source document, place of the first word there, words joined by one space)."""
        self.window, self.phrase = window, window // 2
        self.passages = [(source, start, text.split(b" ")) for source, start, text in passages]
        places: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, _, words) in enumerate(self.passages):
            for k in range(0, len(words) - self.phrase + 1, window - self.phrase + 1):
                places.setdefault(b" ".join(words[k : k + self.phrase]), []).append((number, k))
        self.automaton = ahocorasick.Automaton()
        for phrase, found in places.items():
            # One character for each byte, so that places in the text are places in its UTF-8 form.
            self.automaton.add_word(f" {phrase.decode('latin-1')} ", found)
        self.automaton.make_automaton()

    def repeats(self, doc: int, words: list[bytes]) -> list[tuple[int, int]]:
        """(first word, end) of each shared stretch, without the passages' own places."""
        if len(words) < self.window or not len(self.automaton):
            return []
        text = b" " + b" ".join(words) + b" "
        spaces, found, reached = None, [], {}
        for end, places in self.automaton.iter(text.decode("latin-1")):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            at = int(spaces.searchsorted(end)) - self.phrase
            for number, k in places:
                source, start, passage = self.passages[number]
                shift = at - k
                if (source == doc and start == shift) or reached.get((number, shift), -1) > at:
                    continue
                low, high = k, k + self.phrase
                while low and low + shift and passage[low - 1] == words[low + shift - 1]:
                    low -= 1
                while high < len(passage) and high + shift < len(words) and passage[high] == words[high + shift]:
                    high += 1
                reached[number, shift] = high + shift
                if high - low >= self.window:
                    found.append((low + shift, high + shift))
        return found


RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def _remaining(config: PassageConfig):
    def run(texts: pa.Table, passages: pa.Table) -> pa.Table:
        automaton = PassageAutomaton(list(zip(*(passages[c].to_pylist() for c in ("source", "start", "passage")), strict=True)), config.window_words)
        rows = []
        for doc, text in zip(texts["id"].to_pylist(), utf8_values(texts["text"]), strict=True):
            words = (text or b"").split()
            kept = words
            if found := automaton.repeats(doc, words):
                keep = np.ones(len(words), bool)
                for start, end in found:
                    keep[start:end] = False
                kept = [words[k] for k in np.flatnonzero(keep)]
            rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pa.Table.from_batches([record_batch(rows, RESULT)])

    return run


def remove_repeated_passages(docs: DataFrame, config: PassageConfig = PassageConfig(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without their repeated passages.

    Returns (id_column, n_words, n_removed, kept_text), kept words joined by one space. A null
    or empty text gives zero words and an empty kept_text; texts shorter than a window stay
    whole. Ids must be unique whole numbers. An empty table gives an empty result.
    """
    store = Workspace(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    phrases = texts.mapInArrow(_phrases(config), "id long, phrase long")
    repeated = store.put("repeated", phrases.groupBy("phrase").agg(F.count("*").alias("places")).where("places > 1").select("phrase"))
    places = store.put("places", phrases.join(repeated, "phrase").groupBy("id").agg(F.collect_set("phrase").alias("phrases")))
    windows = store.put("windows", texts.join(places, "id").select("id", "text", "phrases").mapInArrow(_windows(config), "id long, start int, window long"))
    first = windows.groupBy("window").agg(F.count("*").alias("places"), F.min(F.struct("id", "start")).alias("first")).where("places > 1").select("window", "first")
    first = store.put("first", first)
    starts = first.groupBy("first.id").agg(F.collect_list("first.start").alias("starts"))
    passages = store.put("passages", texts.join(starts, "id").select("id", "text", "starts").mapInArrow(_passages(config), "source long, piece int, start int, passage binary"))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("id"), F.lit(1 + size // config.shard_bytes)).alias("shard")
    later = windows.join(first, "window").where(F.struct("id", "start") > F.col("first"))
    needed = later.select(shard, F.col("first.id").alias("source"), F.floor(F.col("first.start") / config.piece_words).cast("int").alias("piece")).distinct()
    patterns = store.put("patterns", needed.join(passages, ["source", "piece"]).select("shard", "source", "start", "passage"))
    store.drop("repeated", "places", "windows", "first", "passages")
    remaining = texts.select(shard, "id", "text").groupBy("shard").cogroup(patterns.groupBy("shard")).applyInArrow(_remaining(config), "id long, n_words long, n_removed long, kept_text string")
    return remaining.withColumnRenamed("id", id_column)
