"""Personal data in texts: known forms, and further identifiers learned from their contexts.

E-mail addresses, IP addresses, payment cards and international phone numbers have known
forms. They also seed a bootstrap: the words before seeds give lexical patterns (such as
"phone:" or "my card"), and strings of digits or spelled-out addresses after the same words are
instances without a known form. Patterns and instances make a graph. Each round derives the
patterns anew from all instances trusted so far: a pattern stands for a kind if several distinct
trusted instances follow it and nearly all of them are of that kind. What is not known yet is
no evidence against it, as long as the trusted instances are a fair part of all that follow:
a number after an ordinary word such as "about" learns nothing from the few phones there.
Instances that a pattern introduces become trusted and may give further patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import record_batch
from panelcast.llm.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that may be identifiers without a known form.
_CANDIDATE = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){5,}+|[A-Za-z0-9._-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9.-]{1,250}")


@dataclass(frozen=True)
class BootstrapConfig:
    rounds: int = 3
    #: Distinct trusted instances that a pattern needs.
    min_trusted: int = 5
    #: Smallest share of one kind among the trusted instances of a pattern.
    min_agreement: float = 0.8
    #: Smallest share of that kind among all instances of a pattern, the unknown ones included.
    min_share: float = 0.3


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match of a known form, kinds in order, then by start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        # The characters before an @ belong to it as far back as they go, or to the last match.
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _contexts(text: str, places: list[tuple[int, int]]) -> dict[int, list[int]]:
    """Lexical patterns of each place, by its start: the last word before it, and the last two, as hashes.

    Words are taken from the stretch since the last place that ended before. So an identifier is
    never part of a pattern, and the text is read once however many places it has.
    """
    ends, found = sorted(end for _, end in places), {}
    for start in {start for start, _ in places}:
        k = bisect_right(ends, start)
        before = text[ends[k - 1] if k else 0 : start].lower().split()[-2:]
        found[start] = [xxhash.xxh3_64_intdigest(" ".join(before[-n:])) - 2**63 for n in range(1, len(before) + 1)]
    return found


SPAN = "struct<kind:string,start:int,end:int,instance:bigint,patterns:array<bigint>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.int64()), ("patterns", pa.list_(pa.int64()))])
SPANS = pa.schema([("id", pa.int64()), ("spans", pa.list_(_SPAN))])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known forms, and candidates with a null kind, of every text."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = text or ""
            spans = known_forms(text)
            taken = sorted((start, end) for _, start, end in spans)
            for m in _CANDIDATE.finditer(text):
                while taken and taken[0][1] <= m.start():
                    taken.pop(0)
                if not taken or taken[0][0] >= m.end():
                    spans.append((None, m.start(), m.end()))
            patterns = _contexts(text, [(a, b) for _, a, b in spans])
            rows.append((doc, [{"kind": kind, "start": a, "end": b, "instance": xxhash.xxh3_64_intdigest(text[a:b]) - 2**63, "patterns": patterns[a]} for kind, a, b in spans]))
        yield record_batch(rows, SPANS)


def _bootstrap(spans: DataFrame, store: Workspace, config: BootstrapConfig) -> DataFrame:
    """(instance, learned): candidates that trusted patterns introduce, with their kind."""
    edges = spans.select("kind", "instance", F.explode("patterns").alias("pattern")).groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    edges = store.put("all_edges", edges)
    # Only patterns before unknown instances can teach, or learn from a later round.
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"), F.count_if(F.col("kind").isNull()).alias("unknown"))
    sizes = sizes.where((F.col("unknown") > 0) & (F.col("instances") >= config.min_trusted)).drop("unknown")
    edges = store.put("edges", edges.join(sizes, "pattern"))
    learned = edges.where("false").select("instance", F.col("kind").alias("learned"))
    for k in range(config.rounds):
        trusted = edges.join(learned, "instance", "left").select("pattern", "instances", F.coalesce("kind", "learned").alias("learned")).where("learned is not null")
        votes = trusted.groupBy("pattern", "instances", "learned").agg(F.count("*").alias("votes"))
        totals = votes.groupBy("pattern", "instances").agg(F.sum("votes").alias("trusted"), F.max(F.struct("votes", "learned")).alias("best"))
        votes, share = F.col("best.votes"), F.col("best.votes") / F.col("instances")
        good = (votes >= config.min_trusted) & (votes >= config.min_agreement * F.col("trusted")) & (share >= config.min_share)
        patterns = store.put(f"patterns_{k}", totals.where(good).select("pattern", F.struct(share.alias("share"), F.col("best.learned").alias("learned")).alias("best")))
        best = edges.where("kind is null").join(patterns, "pattern").groupBy("instance").agg(F.max("best").alias("best"))
        learned = store.put(f"learned_{k}", best.select("instance", F.col("best.learned").alias("learned")))
    return learned


def find_personal_data(docs: DataFrame, config: BootstrapConfig = BootstrapConfig(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns (id_column, known, learned), two arrays of (kind, start, end) in code points, the end
    exclusive: known forms by kind, then start; and what the bootstrap adds, which overlaps no
    known form. Null and empty texts have empty arrays. Ids must be unique whole numbers.
    """
    store = Workspace(docs.sparkSession, "personal-data")
    found = store.put("spans", docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(_extract, f"id long, spans array<{SPAN}>"))
    each = found.select("id", F.explode("spans").alias("span")).select("id", "span.*")
    learned = _bootstrap(each, store, config)
    more = each.where("kind is null").join(learned, "instance").groupBy("id").agg(F.array_sort(F.collect_list(F.struct(F.col("learned").alias("kind"), "start", "end"))).alias("learned"))
    plain = F.transform(F.filter("spans", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(more, "id", "left").select(F.col("id").alias(id_column), plain.alias("known"), F.coalesce("learned", nothing).alias("learned"))
