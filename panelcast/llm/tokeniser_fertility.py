"""Quality rules from tokeniser fertility.

Public vocabularies were fitted to ordinary writing. Text that they cut into unusually
short or long tokens for its language, that needs single bytes of characters, or that
repeats few tokens is likely to be shouting, symbol noise, markup or filler.

Each text is measured once: characters per token, share of tokens that hold only a part of
a character (byte fallback), and entropy of its tokens. Bands around the median of each
language (or of each script, where the language is unknown) follow from the spread over all
different texts, however often each is repeated, so they fit any language that the corpus holds in quantity.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import record_batch, utf8_values, window_hashes
from panelcast.llm.workspace import Workspace

#: Split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = "#*$%&|<>"
#: The split pattern cannot take in a million blanks at once, so longer runs are cut after so many.
LONG_BLANKS = re.compile(r"\s{100000}(?=\s\s)")


@dataclass(frozen=True)
class FertilityConfig:
    vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    min_words: int = 50
    max_repeated_percent: int = 50
    #: Half-width of a band in interquartile ranges, for texts of at least `steady_words` words.
    band_width: float = 4.0
    #: Smallest interquartile range, as a share of the median: that of ordinary writing in one language.
    least_spread: float = 0.02
    #: Shorter texts vary more: their band widens with the root of steady_words / n_words.
    steady_words: int = 300
    #: A text may always exceed the usual byte share of its language by so much.
    max_byte_excess: float = 0.2
    #: Smallest interquartile range of the token entropy, in bits.
    least_entropy_spread: float = 0.15


MEASURES = pa.schema(
    [("id", pa.int64()), ("band", pa.string()), ("fingerprint", pa.binary())]
    + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")]
    + [(c, pa.float64()) for c in ("chars_per_token", "byte_share", "token_entropy")]
)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token -> rank of a rank file; read once, on the machine that plans the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def script_of(text: str) -> str:
    """Name of the script with most letters, such as LATIN or CYRILLIC; NONE without letters."""
    scripts = Counter()
    for character, count in Counter(text).items():
        if character.isalpha():
            scripts[unicodedata.name(character, "OTHER").split()[0]] += count
    return min(scripts, key=lambda s: (-scripts[s], s), default="NONE")


def token_entropy(tokens: np.ndarray) -> float:
    """Shannon entropy, in bits, of the tokens of one text."""
    ordered = np.sort(tokens)
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, len(ordered))
    share = np.diff(ends, prepend=0) / len(ordered)
    return float(-(share * np.log2(share)).sum())


def encoded(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text. Blanks are tokens of one character, so cuts inside long runs of them change nothing."""
    cuts = [0, *(blanks.end() for blanks in LONG_BLANKS.finditer(text)), len(text)]
    return np.concatenate([np.array(encoding.encode_ordinary(text[a:b]), np.int32) for a, b in zip(cuts, cuts[1:])])


def part_of_character(ranks: dict[bytes, int]) -> np.ndarray:
    """Flags, by rank, the tokens that are not whole characters."""
    flags = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        try:
            token.decode()
        except UnicodeDecodeError:
            flags[rank] = True
    return flags


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words covered by windows of `width` words that the text holds at least twice."""
    windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), width)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        partial = part_of_character(ranks)
        for batch in batches:
            rows = []
            for doc, lang, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8_values(batch.column(2)), strict=True):
                words = (value or b"").split()
                if not words:
                    rows.append((doc, lang, None, 0, 0, 0, 0, 0, 0, None, None, None))
                    continue
                text = value.decode("utf-8", "replace")
                tokens = encoded(encoding, text)
                chars = len(b"".join(words).decode("utf-8", "replace"))
                rows.append((
                    doc, script_of(text) if lang is None else lang, xxhash.xxh3_128_digest(value), len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(value),
                    repeated_words(words), len(tokens), chars / len(tokens), float(partial[tokens].mean()), token_entropy(tokens),
                ))
            yield record_batch(rows, MEASURES)

    return run


def fertility_rules(docs: DataFrame, tokenizer_dir: str | None = None, config: FertilityConfig = FertilityConfig(), id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Measures and verdict of every text.

    `tokenizer_dir` holds the vocabulary file and defaults to the variable TOKENIZER_DIR.
    base_failed: fewer than `min_words` words, or more than half of the words in repeated
    three-word windows. kept: not base_failed, and inside the bands of its language for
    all three measures; entropy is compared among texts of similar length. A null
    or wordless text has zero counts and null measures, and fails. Returns one row for each
    input row, so repeated ids stay apart; an empty table gives an empty result.
    """
    ranks = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], config.vocabulary))
    store = Workspace(docs.sparkSession, "fertility")
    texts = docs.select(F.col(id_column).cast("long"), F.col(lang_column).cast("string"), F.col(text_column))
    fields = "id long, band string, fingerprint binary, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
    measures = store.put("measures", texts.mapInArrow(_measure(ranks), fields))
    base_failed = (F.col("n_words") < config.min_words) | (100 * F.col("n_repeat_words") > config.max_repeated_percent * F.col("n_words"))
    quartiles = lambda c: F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(c)
    # Entropy grows with the length of a text, so each doubling of the length has a band of its own.
    length = F.floor(F.log2("n_words"))
    judged = ("chars_per_token", "byte_share", "token_entropy")
    different = measures.where(~base_failed).groupBy("band", length.alias("length"), "fingerprint").agg(*(F.first(c).alias(c) for c in judged))
    typical = lambda c: F.col(f"{c}_band")[1]
    spread = lambda c: F.col(f"{c}_band")[2] - F.col(f"{c}_band")[0]
    # A few rows a language: read back, they are joined without moving the measures.
    bands = store.put("bands", different.groupBy("band").agg(*map(quartiles, judged[:2])).toDF("band", *(f"{c}_band" for c in judged[:2])))
    lengths = store.put("lengths", different.groupBy("band", "length").agg(quartiles("token_entropy")).toDF("band", "length", "token_entropy_band"))
    shorter = F.greatest(F.lit(1.0), F.sqrt(config.steady_words / F.col("n_words")))
    width = config.band_width * F.greatest(spread("chars_per_token"), config.least_spread * typical("chars_per_token")) * shorter
    inside = (
        (F.abs(F.col("chars_per_token") - typical("chars_per_token")) <= width)
        & (F.col("byte_share") - typical("byte_share") <= F.greatest(config.band_width * spread("byte_share"), F.lit(config.max_byte_excess)))
        & (typical("token_entropy") - F.col("token_entropy") <= config.band_width * F.greatest(spread("token_entropy"), F.lit(config.least_entropy_spread)))
    )
    judged = measures.withColumn("length", length).join(bands, "band", "left").join(lengths, ["band", "length"], "left")
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.coalesce(inside, F.lit(False))).alias("kept"),
        "band", "chars_per_token", "byte_share", "token_entropy",
    )
