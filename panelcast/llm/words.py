"""Words of texts as 64-bit hashes, for operators that compare word sequences.

A word is a maximal run of characters other than space and U+0009 to U+000D. In UTF-8
these separators are single bytes that occur in no other character, so bytes can be split
without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Spark SQL pattern of one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def utf8_values(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of a string column, one value at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of neighbouring blocks, from theirs."""
    return mixed(left * _MULTIPLIER + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of `width` consecutive words; empty if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, width):
        total *= _MULTIPLIER
        total += hashes[k : k + count]
    return mixed(total)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text shorter than one shingle counts as one shingle."""
    if not len(hashes):
        return hashes
    found = window_hashes(hashes, min(width, len(hashes)))
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
