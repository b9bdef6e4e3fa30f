"""Secrets in texts: known forms, and random-looking strings found by their entropy.

Known forms are assignments to words such as password or token, access key ids and long
hexadecimal strings. Other candidates are unbroken strings over the characters of encoded
keys. A window slides over each candidate; the entropy of its characters is kept up to date
from the counts of the character that enters and the one that leaves, and a candidate whose
largest window entropy passes the threshold of its character class is reported, unless an
allow-list pattern explains it. Everything is DataFrame expressions on single rows, whose cost
follows the length of the text, however many or long its secrets are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class SecretConfig:
    min_value: int = 6
    min_access: int = 20
    min_hex: int = 24
    #: Candidates for the entropy test: unbroken strings of at least so many key characters.
    min_candidate: int = 20
    window: int = 20
    #: Character class -> (pattern of whole candidates, least entropy in bits a character).
    classes: tuple[tuple[str, str, float], ...] = (
        ("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
        ("mixed", r"^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.6),
        ("letters", r"^(?=.*[a-z].*[A-Z].*[a-z].*[A-Z])[A-Za-z+/=_-]+$", 3.9),
    )
    #: Candidates that match one of these are harmless: UUIDs, dates and versions, words joined by signs.
    allowed: tuple[str, ...] = (
        r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
        r"^[0-9]+([-_/][0-9]+)*$",
        r"^[A-Za-z]?[a-z]*([-_/+=]+[A-Za-z]?[a-z]*[0-9]{0,4})*$",
    )


KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,first_byte:int,end_byte:int>"
#: Codes of the characters that candidates consist of, from + to z.
FIRST_CODE, CODES = 43, 80


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with all elements before it, in doubling steps, so nothing is copied for each element."""

    def widened(done: Column, step: Column) -> Column:
        return F.when(F.size(done) > step, F.transform(done, lambda x, i: F.when(i >= step, join(F.get(done, i - step), x)).otherwise(x))).otherwise(done)

    return F.aggregate(F.array(*(F.lit(2**k) for k in range(31))), values, widened)


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """Matches of a pattern, leftmost first and without overlap, as an array of SPAN.

    The text between matches and the matches alternate, so running lengths give the places.
    """
    widths = lambda part: F.struct(F.length(part).alias("chars"), F.octet_length(part).alias("bytes"))
    add = lambda a, b: F.struct((a["chars"] + b["chars"]).alias("chars"), (a["bytes"] + b["bytes"]).alias("bytes"))

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = running(F.zip_with(gaps, found, lambda gap, value: add(widths(gap), widths(value))), add)
        span = lambda end, value: F.struct(
            (end["chars"] - F.length(value)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end["chars"].alias("end"), F.lit(kind).alias("kind"),
            value.alias("value"), (end["bytes"] - F.octet_length(value)).alias("first_byte"), end["bytes"].alias("end_byte"),
        )
        return F.when(F.size(found) > 0, F.zip_with(ends, found, span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return bound(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), placed)


def window_entropy(value: Column, window: int) -> Column:
    """Largest Shannon entropy of any run of `window` characters, in bits a character.

    With counts c in the window, the entropy is log2(w) - sum(c * log2(c)) / w. The counts are kept
    by character; one that enters or leaves changes its own count and one term of the sum. Counts are
    digits of a few whole numbers, of which a step changes one or two.
    """
    base = window + 1
    digits = next(n for n in range(62, 0, -1) if base**n < 2**62)
    numbers = -(-CODES // digits)
    weigh = lambda count: F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)
    units = F.array(*(F.lit(base**n).cast("long") for n in range(digits)))

    def largest(places: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            entering, leaving = F.get(places, k), F.when(k >= window, F.get(places, k - window))
            count = lambda place: F.call_function("div", F.get(state["counts"], place["number"]), place["unit"]) % base
            changed = lambda n, i: n + F.when(entering["number"] == i, entering["unit"]).otherwise(0) - F.when(leaving["number"] == i, leaving["unit"]).otherwise(0)
            change = weigh(count(entering) + 1) - weigh(count(entering)) + F.when(leaving.isNotNull(), weigh(count(leaving) - 1) - weigh(count(leaving))).otherwise(0.0)
            total = state["total"] + F.when(entering == leaving, 0.0).otherwise(change)
            least = F.when(k >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(F.transform(state["counts"], changed).alias("counts"), total.alias("total"), least.alias("least"))

        start = F.struct(F.array_repeat(F.lit(0).cast("long"), numbers).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), start, step)["least"]

    code = lambda character: F.ascii(character) - FIRST_CODE
    place = lambda c: F.struct(F.floor(code(c) / digits).cast("int").alias("number"), F.get(units, code(c) % digits).alias("unit"))
    return F.log2(F.lit(float(window))) - bound(F.transform(F.split(value, ""), place), largest) / window


def secret_spans(text: Column, config: SecretConfig) -> Column:
    """All secrets of a text as an array of SPAN, by start and kind."""
    assign = F.filter(spans_of(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_replace(s["value"], ASSIGN_NAME, "")) >= config.min_value)
    access = spans_of(text, f"AKIA[A-Z0-9]{{{config.min_access - 4},}}", "access")
    hexes = spans_of(text, f"[0-9a-f]{{{config.min_hex},}}", "hex")
    candidates = spans_of(text, f"[A-Za-z0-9+/_=-]{{{config.min_candidate},}}", "entropy")
    known = lambda span: span["kind"] != "entropy"

    def random(value: Column) -> Column:
        level = F.coalesce(*(F.when(value.rlike(pattern), F.lit(least)) for _, pattern, least in config.classes), F.lit(99.0))
        allowed = F.lit(False)
        for pattern in config.allowed:
            allowed = allowed | value.rlike(pattern)
        return F.when(~allowed & (level < 9), window_entropy(value, config.window) >= level).otherwise(False)

    def chosen(spans: Column) -> Column:
        # A candidate must start after all known forms before it have ended, and end before the next one starts.
        before = running(F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0)), F.greatest)
        after = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(known(s), s["start"]).otherwise(2**31 - 1))), F.least))
        limits = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
        free = lambda span, limit: (limit["before"] <= span["start"]) & (limit["after"] >= span["end"])
        kept = F.zip_with(spans, limits, lambda span, limit: F.when(known(span), span).when(free(span, limit), F.when(random(span["value"]), span)))
        return F.when(F.size(spans) > 0, F.filter(kept, lambda span: span.isNotNull())).otherwise(spans)

    return bound(F.array_sort(F.concat(assign, access, hexes, candidates)), chosen)


def find_secrets(docs: DataFrame, config: SecretConfig = SecretConfig(), text_column: str = "text") -> DataFrame:
    """The rows of `docs` with a column `secrets`: array of (start, end, kind, value), by start.

    Kinds are assign, access, hex (known forms) and entropy. Places are code points, the end
    exclusive. An entropy span is left out where it overlaps a known form. A null or empty
    text has no secrets. A column already called secrets is replaced.
    """
    spans = secret_spans(F.coalesce(F.col(text_column), F.lit("")), config)
    return docs.withColumn("secrets", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))


def redact_secrets(docs: DataFrame, config: SecretConfig = SecretConfig(), text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every secret in the text replaced by a mark; null texts stay null, and so do all other columns."""
    text = F.col(text_column)

    def masked(spans: Column) -> Column:
        def joined(ends: Column) -> Column:
            def pieces(data: Column) -> Column:
                cut = lambda start, end: F.substring(data, start + 1, end - start).cast("string")
                reached = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
                gaps = F.transform(spans, lambda s, i: F.when(s["first_byte"] >= reached(i), F.concat(cut(reached(i), s["first_byte"]), F.lit(mark))).otherwise(""))
                rest = cut(F.element_at(ends, -1), F.octet_length(data))
                return F.concat(F.array_join(gaps, ""), rest)

            # Cutting bytes does not walk through the text.
            return bound(text.cast("binary"), pieces)

        return F.when(F.size(spans) > 0, bound(running(F.transform(spans, lambda s: s["end_byte"]), F.greatest), joined)).otherwise(text)

    return docs.withColumn(text_column, F.when(text.isNotNull(), bound(secret_spans(text, config), masked)))
