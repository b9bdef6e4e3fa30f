"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

They apply one operator to a whole table and reduce texts and spans to counts and digests
that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.benchmark_leaks import benchmark_leaks
from panelcast.llm.chat_format import format_chats, read_loss_texts, read_turns, text_part
from panelcast.llm.language_id import fit, identify_languages
from panelcast.llm.near_duplicates import NearDuplicateConfig, near_duplicates
from panelcast.llm.periodic_runs import collapse_runs
from panelcast.llm.personal_data import KINDS, find_personal_data
from panelcast.llm.phrase_mining import mine_phrases
from panelcast.llm.repeated_passages import remove_repeated_passages
from panelcast.llm.secret_scan import find_secrets
from panelcast.llm.source_mixing import mix_sources
from panelcast.llm.tokeniser_fertility import fertility_rules
from panelcast.llm.web_archive import normalise_archives, read_records, write_archives
from panelcast.llm.workspace import Workspace


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts, tokeniser measures and verdict of every document."""
    return fertility_rules(documents(spark, data_dir))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document: known forms first, then learned ones."""
    found = find_personal_data(documents(spark, data_dir))
    order = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("known", "learned"), order))
    counts = [counted(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(every).alias("spans"), F.size("learned").alias("n_learned"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document: known forms, and strings of high entropy."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    counts = [counted(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex", "entropy")]
    return found.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), counts[3])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights takes, and in which shards."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "shards")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and edit distance."""
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one document in five is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    predicted = identify_languages(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, on shingles of four words."""
    return near_duplicates(documents(spark, data_dir), NearDuplicateConfig(shingle_words=4))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from normalised web archives."""
    store = Workspace(spark, "page-archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{store.root}/monolithic", date="2024-01-01T00:00:00Z")
    records = read_records(normalise_archives(spark, f"{store.root}/monolithic", f"{store.root}/members"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of what remains."""
    remaining = remove_repeated_passages(documents(spark, data_dir))
    return remaining.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Runs of every document (doc_id, text): their number, the one with most periods, and digests of all runs and of the text that remains."""
    found = collapse_runs(docs)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    # Runs come by start and period, so the first of equal ones stays.
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    chosen = found.withColumn("best", best)
    milli = 1000 * F.col("best.length")
    return chosen.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        ((milli - milli % F.col("best.period")) / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        "n_words",
    )


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation (conv_id, turn, role, text) as it is read back from its training text."""
    chats = format_chats(conversations.withColumn("content", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_loss_texts(F.col("formatted"), F.col("loss")), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language of the documents."""
    return mine_phrases(documents(spark, data_dir))
