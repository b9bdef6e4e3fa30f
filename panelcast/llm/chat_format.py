"""Chats as training texts: typed content parts, reversible escapes and a loss mask.

A turn has a role and a list of parts: text, image, audio or document. A visitor for each
type turns a part into a piece of text: texts are escaped, and an attachment becomes a
placeholder. Placeholders stand in the order of the parts, and the list of attachments, in the
same order, records the reference of each and how many tokens its placeholder expands to. A
text after another part begins with <|text|>, so parts stay apart.

Control strings look like <|name|>. Inside texts and roles a backslash after the < keeps
anything from reading as one (<| becomes <\\|, <\\| becomes <\\\\|), and is taken out again
on reading. The loss mask lists the places of the texts that a model learns to write.

A conversation is one training text, so its turns come together in one row; they are ordered
and measured by a window that streams over them. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END, TEXT = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|text|>"
PART = r"<\|(text|image|audio|document)\|>"

#: A content part. `units` is what its type is measured in: pixels, seconds or pages.
PART_TYPE = "struct<type:string,text:string,reference:string,units:double>"


@dataclass(frozen=True)
class ChatConfig:
    trained_roles: tuple[str, ...] = ("assistant",)
    pixels_per_token: float = 784.0
    audio_tokens_per_second: float = 25.0
    tokens_per_page: float = 600.0


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("units")))


def _visited(written: Column, tokens: Column | None = None) -> Column:
    return F.struct(written.alias("written"), (F.lit(None) if tokens is None else F.ceil(F.greatest(tokens, F.lit(1.0)))).cast("long").alias("tokens"))


def visitors(config: ChatConfig) -> dict[str, Callable[[Column], Column]]:
    """What each type of part becomes: the text written for it, and the tokens that a placeholder expands to."""
    placeholder = lambda name, tokens: _visited(F.lit(f"<|{name}|>"), F.coalesce(tokens, F.lit(1.0)))
    return {
        "text": lambda part: _visited(escape(F.coalesce(part["text"], F.lit("")))),
        "image": lambda part: placeholder("image", part["units"] / config.pixels_per_token),
        "audio": lambda part: placeholder("audio", part["units"] * config.audio_tokens_per_second),
        "document": lambda part: placeholder("document", part["units"] * config.tokens_per_page),
    }


def visit(part: Column, config: ChatConfig) -> Column:
    """Apply the visitor of the part's type; a part of another type counts as text."""
    by_type = visitors(config)
    chosen = None
    for name in ("image", "audio", "document"):
        case = part["type"] == name
        chosen = F.when(case, by_type[name](part)) if chosen is None else chosen.when(case, by_type[name](part))
    return chosen.otherwise(by_type["text"](part))


def format_chats(turns: DataFrame, config: ChatConfig = ChatConfig()) -> DataFrame:
    """One training text for each conversation, from turns (conv_id, turn, role, content).

    `content` is an array of PART_TYPE. Returns (conv_id, formatted, loss, attachments): loss is an
    array of (start, length), in bytes of the UTF-8 form, of the texts of trained roles;
    attachments an array of (turn, type, reference, tokens), in the order of their placeholders, with turns
    numbered from 0. Turns go by `turn`, nulls last, then by role and content, so reruns agree; repeated rows
    are turns of their own. A null role is an empty one; null or empty content is an empty text.
    Rows without a conv_id form one conversation. A conversation must fit into one row.
    """
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.col("content").cast(f"array<{PART_TYPE}>").alias("content"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "content")
    placed = known.withColumn("place", F.row_number().over(order) - 1)

    parts = F.when(F.size("content") > 0, F.col("content")).otherwise(text_part(F.lit("")))
    last = F.size(parts) - 1
    pieces = placed.select("conv_id", "place", "role", last.alias("last"), F.posexplode(parts).alias("k", "part"))
    pieces = pieces.withColumn("visited", visit(F.col("part"), config))
    head = F.when(F.col("k") == 0, F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))).when(F.col("visited.tokens").isNull(), F.lit(TEXT)).otherwise("")
    tail = F.when(F.col("k") == F.col("last"), F.lit(END)).otherwise("")
    pieces = pieces.select("conv_id", "place", "k", "role", "part.type", "part.reference", "visited.tokens", F.octet_length(head).alias("lead"), F.octet_length("visited.written").alias("length"), F.concat(head, "visited.written", tail).alias("piece"))

    before = Window.partitionBy("conv_id").orderBy("place", "k").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("start", F.coalesce(F.sum(F.octet_length("piece").cast("long")).over(before), F.lit(0)) + F.col("lead"))
    trained = F.col("role").isin(*config.trained_roles) & F.col("tokens").isNull()
    rows = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "k", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(trained, F.struct("start", "length")))).alias("loss"),
        F.array_sort(F.collect_list(F.when(F.col("tokens").isNotNull(), F.struct("place", "k", "type", "reference", "tokens")))).alias("attachments"),
    )
    attachment = lambda a: F.struct(a["place"].alias("turn"), a["type"].alias("type"), a["reference"].alias("reference"), a["tokens"].alias("tokens"))
    return rows.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "loss", F.transform("attachments", attachment).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, escapes undone: array of (role, text, parts).

    `parts` is an array of (type, text), placeholders with an empty text; `text` joins all texts of the turn. An empty text before another part is left out.
    """
    turns = F.split(formatted, r"<\|im_end\|>", -1)
    bare = lambda turn: F.split(F.substring(turn, F.lit(len(TURN) + 1), F.length(turn)), r"<\|im_sep\|>", 2)
    named = lambda part: F.regexp_extract(part, f"^{PART}", 1)
    part = lambda p: F.struct(F.when(named(p) == "", "text").otherwise(named(p)).alias("type"), unescape(F.regexp_replace(p, f"^{PART}", "")).alias("text"))
    read = lambda t: F.struct(unescape(t[0]).alias("role"), F.transform(F.split(t[1], f"(?={PART})"), part).alias("parts"))
    whole = F.transform(F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), bare), read)
    return F.transform(whole, lambda t: F.struct(t["role"].alias("role"), F.array_join(t["parts"]["text"], "").alias("text"), t["parts"].alias("parts")))


def read_loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, escapes undone."""
    # Bytes are cut without walking through the text, and bound to a name so that they are made once.
    cut = lambda data: F.transform(loss, lambda s: unescape(F.substring(data, s["start"].cast("int") + 1, s["length"]).cast("string")))
    return F.transform(F.array(formatted.cast("binary")), cut)[0]
