"""Chat formatting with Spark expressions only.

A conversation's turns are collected, sorted, and written as one training text:

    <|turn:user|>text<|end|><|turn:assistant|>text<|next|>text<|end|>

Adjacent turns of one role share a block, with ``<|next|>`` between their
texts. Control strings inside texts and roles are escaped, so ``read_turns``
gives back exactly the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CLOSE, NEXT, END = "<|turn:", "|>", "<|next|>", "<|end|>"
# Applied in this order to escape, and in reverse to read back.
ESCAPES = [("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")]


def escape(text: Column) -> Column:
    """Text without the control strings' brackets; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: id, ``formatted`` and ``segments``.

    ``segments`` is the formatted text in pieces, each with ``loss``: true for
    the texts of ``loss_role``, false for everything else, markers included.
    Turns are ordered by number, then role and text, so ties and repeated rows
    have a fixed order; null numbers come first. Null roles and texts are empty.
    """
    def value(name: str) -> Column:
        return F.col(f"`{name}`")

    turn = F.struct(value(turn_col).alias("turn"), F.coalesce(value(role_col), F.lit("")).alias("role"),
                    F.coalesce(value(text_col), F.lit("")).alias("text"))
    grouped = turns.groupBy(value(conv_col).alias(conv_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(this: Column, at: Column) -> Column:
        previous = F.get("turns", at - 1)["role"]
        opening = F.concat(F.when(at > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(this["role"]), F.lit(CLOSE))
        marker = F.when(this["role"] == previous, F.lit(NEXT)).otherwise(opening)
        return F.array(F.struct(marker.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(this["text"]).alias("text"), (this["role"] == loss_role).alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    marked = grouped.select(conv_col, F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))
    return marked.select(conv_col, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    blocks = F.split(formatted, r"<\|turn:", -1)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, CLOSE, 1)
        body = F.substr(block, F.length(role) + len(CLOSE) + 1, F.length(block) - F.length(role) - len(CLOSE) - len(END))
        return F.transform(F.split(body, r"<\|next\|>", -1),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns_of))


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Turns and loss text read back from every formatted conversation, as counts and digests."""
    formatted = format_conversations(turns)
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            loss_text(F.col("segments")).alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
