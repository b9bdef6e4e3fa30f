"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period p (words p apart are equal)
that no neighbouring word extends. Stuck generators and broken pages leave such runs, and all
but their first period can go.

Words are taken in as they come, and every completed block of 1, 2, 4, ... words becomes a
catcher. A catcher of B words looks for its block among the words that follow 2B-1 to 4B-2
places later, so each period belongs to exactly one size of catcher. A catcher that sees its
block again has caught half of a square; comparing suffixes backwards and the next words
forwards shows how far the repetition reaches, and squares of one period that overlap merge
into a run. All catchers of one size move on together, as arrays, so a text of n words costs
about n * log(n) comparisons, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import join_hashes, record_batch, utf8_values, word_hashes


@dataclass(frozen=True)
class RunConfig:
    #: A run has at least so many periods (2 or more), and so many words.
    min_repeats: int = 4
    min_words: int = 6


Run = tuple[int, int, int]


def _reach(runs: list[Run], longest: int, size: int) -> np.ndarray:
    """For every place, how far the known runs with periods up to `longest` reach that start there or before."""
    ends = np.zeros(size, np.int64)
    for start, length, period in runs:
        if period <= longest:
            ends[start] = max(ends[start], start + length)
    return np.maximum.accumulate(ends)


def _caught(blocks: np.ndarray, size: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, period) of catchers in a row that see their blocks again at the same distance.

    `blocks` holds the hash of the block at every place. Rows too short for `repeats` periods are left out.
    """
    catchers = blocks[::size, None]
    later = np.zeros((len(catchers) + 1) * size, np.uint64)
    later[: max(0, len(blocks) - 2 * size + 1)] = blocks[2 * size - 1 :]
    later = later.reshape(-1, size)
    seen = np.concatenate([later[:-1] == catchers, later[1:] == catchers], axis=1)
    period, catcher = np.nonzero(seen.T)
    if not len(period):
        return period, period, period
    period += 2 * size - 1
    breaks = np.flatnonzero((np.diff(period) != 0) | (np.diff(catcher) != 1))
    first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(period) - 1]])
    long_enough = last - first + 1 >= ((repeats - 1) * period[first] - size + 1) // size
    first, last = first[long_enough], last[long_enough]
    return catcher[first], catcher[last], period[first]


def find_runs(words: np.ndarray, config: RunConfig = RunConfig()) -> list[Run]:
    """(start, length, period) of every run, by start and period, from one hash for each word."""
    runs: list[Run] = []
    stretches: set[tuple[int, int]] = set()
    blocks, size = words, 1
    while config.min_repeats * (2 * size - 1) <= len(words):
        first, last, periods = _caught(blocks, size, config.min_repeats)
        if runs and len(first):
            # What lies inside a run of a much smaller period only repeats that run.
            new = _reach(runs, size, len(words))[first * size] < (last + 1) * size + periods
            first, last, periods = first[new], last[new], periods[new]
        for start, end, period in zip((first * size).tolist(), ((last + 1) * size).tolist(), periods.tolist(), strict=True):
            low, high = max(0, start - size), min(len(words) - period, end + size)
            differ = low + np.flatnonzero(words[low:high] != words[low + period : high + period])
            before, after = differ[differ < start], differ[differ >= end]
            start = int(before[-1]) + 1 if len(before) else low
            length = (int(after[0]) if len(after) else high) + period - start
            # The same stretch with a smaller period is known already.
            if length >= max(config.min_words, config.min_repeats * period) and (start, length) not in stretches:
                stretches.add((start, length))
                runs.append((start, length, period))
        blocks, size = join_hashes(blocks[:-size], blocks[size:]), 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


RESULT = pa.schema([
    ("id", pa.int64()),
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed_text", pa.string()),
])


def _collapse(config: RunConfig):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for doc, text in zip(part.column(0).to_pylist(), utf8_values(part.column(1)), strict=True):
                    words = (text or b"").split()
                    kept, runs = words, find_runs(word_hashes(words), config)
                    if runs:
                        keep = np.ones(len(words), bool)
                        for at, length, period in runs:
                            keep[at + period : at + length] = False
                        kept = [words[k] for k in np.flatnonzero(keep)]
                    found = [{"start": at, "length": length, "period": period} for at, length, period in runs]
                    rows.append((doc, len(words), found, b" ".join(kept).decode("utf-8", "replace")))
                yield record_batch(rows, RESULT)

    return run


def collapse_runs(docs: DataFrame, config: RunConfig = RunConfig(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text with one period left of each.

    Returns (id_column, n_words, runs, collapsed_text): runs is an array of (start, length,
    period) in words from 0, by start and period; collapsed_text has the kept words joined by one
    space. A null or empty text has no words and no runs. Every row gives one row: repeated and
    null ids stay as they are. Ids are whole numbers. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(_collapse(config), "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
    return found.withColumnRenamed("id", id_column)
