"""From raw documents to a training mix: five stages, each stored before the next one reads it."""

from __future__ import annotations

import itertools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.benchmark_leaks import benchmark_leaks
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.secret_scan import redact_secrets
from panelcast.llm.source_mixing import mix_sources
from panelcast.llm.tokeniser_fertility import fertility_rules
from panelcast.llm.workspace import Workspace


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, and the name of its column: ids may be null, repeated or shared.

    The number is the place of the row in its file, and that of the file among all files, so it is
    the same however often and wherever a stored table is read, and no copy of the texts is needed.
    Rows that do not come straight from files are stored first.
    """
    store = Workspace(docs.sparkSession, "row-numbers")
    try:
        docs.select(docs.metadataColumn("_metadata"))
    except AnalysisException:
        docs = store.put("rows", docs)
    source = docs.metadataColumn("_metadata")
    name = next(f"row_{k}" for k in itertools.count() if f"row_{k}" not in docs.columns)
    path = next(f"path_{k}" for k in itertools.count() if f"path_{k}" not in docs.columns)
    files = docs.select(source["file_path"].alias(path)).distinct()
    files = store.put("files", files.select(path, (F.row_number().over(Window.orderBy(path)) - 1).cast("long").alias("file")))
    placed = docs.select(*docs.columns, source["file_path"].alias(path), source["row_index"].alias(name))
    # One row a file: the driver holds the same list to plan the scan.
    number = F.shiftleft(files["file"], 40) + F.col(name)
    return placed.join(F.broadcast(files), path).select(*(placed[c] for c in docs.columns), number.alias(name)), name


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, row = numbered(docs)
    return rows.join(fertility_rules(rows, id_column=row).where("kept").select(row), row, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows, row = numbered(docs)
    return rows.join(near_duplicates(rows, id_column=row).where("kept").select(row), row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, row = numbered(docs)
    leaks = benchmark_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=row)
    return rows.join(leaks.select(row).distinct(), row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with the number of copies, their shards and places, which replace columns of these names."""
    rows, row = numbered(docs)
    mixed = mix_sources(rows, id_column=row).where("copies > 0").select(row, "copies", "shards", "places")
    return rows.drop("copies", "shards", "places").join(mixed, row).drop(row)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    store = Workspace(spark, "corpus")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = store.put(name, stage(spark, docs, sf_dir))
        if before:
            store.drop(before)
        before = name
    return docs
