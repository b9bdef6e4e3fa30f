"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams that both contain (a blended
spectrum of several lengths, presence only, normalised by the root of the set sizes). A
sample of labelled texts gives landmarks; the Nystroem method maps every text to its kernel
values with the landmarks, and one kernel ridge regression per language scores them.

The product of landmark presences and regression weights is one small matrix, so a batch of
texts is scored by a single product of its presence matrix with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import record_batch

UNKNOWN = "und"


@dataclass(frozen=True)
class KernelConfig:
    #: n-grams of 1 to so many characters.
    longest: int = 3
    #: n-grams are hashed to 2 ** place_bits places.
    place_bits: int = 13
    #: Labelled texts per language that are learned from, at most; the sample is the training set's bound.
    texts_per_language: int = 400
    landmarks_per_language: int = 60
    ridge: float = 1e-2
    #: Presences are taken over stretches of so many characters and averaged, so long texts do not fill all places.
    stretch: int = 2000

    @property
    def places(self) -> int:
        return 2**self.place_bits


def letter_table() -> np.ndarray:
    """Code point -> its lower-case letter, or a space for what is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(0x110000))], np.uint32)


def stretches(text: str, letters: np.ndarray, config: KernelConfig) -> np.ndarray:
    """Unit-length presence vectors of the n-grams of each stretch of a text, one row each.

    Letters are lower-cased, and runs of other characters count as one space. A text without
    letters gives no row.
    """
    codes = letters[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    spaces = codes == 32
    if spaces.all():
        return np.empty((0, config.places), np.float32)
    codes = codes[np.concatenate(([True], ~(spaces[1:] & spaces[:-1])))]
    rows = -(-len(codes) // config.stretch)
    present = np.zeros((rows, config.places), np.float32)
    first = np.arange(len(codes), dtype=np.uint32) // np.uint32(config.stretch) * np.uint32(config.places)
    gram = np.zeros(len(codes), np.uint32)
    for length in range(1, config.longest + 1):
        gram = (gram[: len(codes) - length + 1] ^ codes[length - 1 :]) * np.uint32(0x9E3779B1)
        present.reshape(-1)[first[: len(gram)] + (gram >> np.uint32(32 - config.place_bits))] = 1
    return present / np.sqrt(present.sum(axis=1, keepdims=True))


def features(text: str, letters: np.ndarray, config: KernelConfig) -> np.ndarray | None:
    """Mean presence vector of a text, or None if it has no letter."""
    rows = stretches(text, letters, config)
    return rows.mean(axis=0) if len(rows) else None


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Landmark presences times regression weights: one column per language.
    weights: np.ndarray
    config: KernelConfig

    def scores(self, presences: np.ndarray) -> np.ndarray:
        return presences @ self.weights


def fit(labelled: DataFrame, config: KernelConfig = KernelConfig()) -> LanguageModel:
    """Learn from the columns (id, text, lang) of labelled texts.

    Takes at most `texts_per_language` texts of each language, chosen by a hash of id and text,
    so the driver holds a bounded sample. Rows without text, letters or language are left out.
    The choice is made over hashes alone: they are spread evenly, so a bound set by the number of
    texts of a language leaves about twice the wanted ones, and no task gets a whole language.
    """
    rows = labelled.where("text is not null and lang is not null").withColumn("key", F.xxhash64("id", "text"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("size"))
    low = F.pmod("key", F.lit(2**31)) < 2**32 * config.texts_per_language / F.col("size")
    # One row a language, like the columns of the model.
    few = rows.select("lang", "key").join(F.broadcast(sizes), "lang").where(low).select("lang", "key").distinct()
    chosen = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(F.col("place") <= config.texts_per_language)
    # As small as the sample that the driver receives below.
    sample = rows.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "place").agg(F.first("text").alias("text"))

    def presences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            found = [(lang, place, features(text, letters, config)) for lang, place, text in zip(batch["lang"], batch["place"], batch["text"])]
            yield pd.DataFrame([(lang, place, x.tobytes()) for lang, place, x in found if x is not None], columns=["lang", "place", "presence"])

    rows = sorted(sample.select("lang", "place", "text").mapInPandas(presences, "lang string, place int, presence binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((config.places, 0), np.float32), config)
    labels = np.array([r.lang for r in rows])
    languages = sorted(set(labels.tolist()))
    x = np.stack([np.frombuffer(r.presence, np.float32) for r in rows]).astype(np.float64)
    marks = np.concatenate([np.flatnonzero(labels == lang)[: config.landmarks_per_language] for lang in languages])
    landmarks = x[marks]
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    steady = values > 1e-6 * values[-1]
    root = vectors[:, steady] / np.sqrt(values[steady])
    mapped = x @ landmarks.T @ root
    targets = (labels[:, None] == np.array(languages)).astype(np.float64)
    balance = np.sqrt(1 / targets.sum(axis=0))[targets.argmax(axis=1), None]  # every language counts alike
    a, b = mapped * balance, targets * balance
    solved = np.linalg.solve(a.T @ a + config.ridge * np.eye(a.shape[1]), a.T @ b)
    return LanguageModel(languages, (landmarks.T @ root @ solved).astype(np.float32), config)


PREDICTION = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column(0).to_pylist()
                found = [features(text or "", letters, model.config) for text in part.column(1).to_pylist()]
                known = [k for k, x in enumerate(found) if x is not None]
                rows = [(i, UNKNOWN, 0.0) for i in ids]
                if known and model.languages:
                    scores = model.scores(np.stack([found[k] for k in known]))
                    for k, best, score in zip(known, scores.argmax(axis=1), scores.max(axis=1)):
                        rows[k] = (ids[k], model.languages[best], float(min(max(score, 0.0), 1.0)))
                yield record_batch(rows, PREDICTION)

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language and score (0 to 1) of every text, whole texts at a time.

    A null text, one without letters, or any text under a model that learned nothing is
    `und` with score 0. Returns (id_column, lang_pred, score), one row for each input row.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return texts.mapInArrow(_predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_column)
