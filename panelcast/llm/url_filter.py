"""URL filters with dated lists.

Block lists change, and a page counts as blocked only if an entry was active when the page
was fetched. Dated additions and removals of an entry become validity intervals; every
capture is then joined with the entries for its host, its parent domains and its path
prefixes that were active at its time. A URL has few such keys, so the join is an equality
join on the key with a condition on the time, and a host with very many captures is an
ordinary skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.workspace import Workspace


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, and the parts of the path without empty ones. Scheme, user, port, query and fragment are left out."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    return F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:@]+)", 1)), F.filter(F.split(F.regexp_extract(bare, r"^[^/]*/(.*)$", 1), "/"), lambda p: p != "")


def url_keys(url: Column) -> Column:
    """Everything that an entry can name to match a URL: its host, parent domains and path prefixes. A URL without a host has no keys."""
    host, parts = _host_and_path(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels))))
    paths = F.when(F.size(parts) > 0, F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.concat(host, F.lit("/"), F.concat_ws("/", F.slice(parts, 1, k))))).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, key, valid_from, valid_to) from dated entries (list, key, changed_at, added).

    An entry holds from an addition to the next removal, without end if there is none. At equal
    times a removal counts before an addition. Entries are brought into the form of URL keys: a scheme,
    port or closing slash makes no difference, hosts are lower-cased and paths keep their case. Entries
    without a host, or with a null among these fields, are left out.
    """
    host, parts = _host_and_path(F.col("key"))
    key = F.when(host != "", F.concat_ws("/", host, parts))
    known = entries.dropna(subset=["list", "key", "changed_at", "added"]).select("list", key.alias("key"), "changed_at", "added").where("key is not null").distinct()
    changes = Window.partitionBy("list", "key").orderBy("changed_at", "added")
    turns = known.withColumn("was", F.coalesce(F.lag("added").over(changes), F.lit(False))).where("added != was")
    return turns.withColumn("valid_to", F.lead("changed_at").over(changes)).where("added").select("list", "key", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Which lists block each capture (id_column, url, fetched_at) at its fetch time.

    Returns (id_column, fetched_at, lists, blocked): the sorted names of the lists with an active
    entry, and whether there is any. A null url or time is blocked by nothing. Ids must be unique.
    """
    store = Workspace(captures.sparkSession, "url-filter")
    intervals = store.put("intervals", validity_intervals(entries))
    keys = captures.select(F.col(id_column).alias("id"), "fetched_at", F.explode(url_keys(F.col("url"))).alias("key"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keys.join(intervals, "key").where(active).groupBy("id").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    found = captures.join(hits.withColumnRenamed("id", id_column), id_column, "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return found.select(id_column, "fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
