r"""Rebuild conversations from their event logs and render them for training.

A chat service logs what happened, not what was said in the end: streamed
pieces of a message, edits that replace it, and regenerations that start it
anew.  The log is folded into final messages, ordered, and rendered as

    <|turn|>role<|text|>words of the turn<|end|>

with a line feed after each turn.  Inside roles and texts a backslash becomes
``\\`` and ``<|`` becomes ``<\|``, so no text can imitate a control string and
the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Events that discard what the message held before them.
RESETS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the log into messages: conv_id, turn, copy, role, text.

    Events have conv_id, turn, copy (tells apart messages logged under one turn),
    seq (order within the message), kind (``delta`` adds text, ``edit`` replaces
    it, ``regenerate`` empties it, anything else only carries the role), role and
    text.  Null texts are empty, repeated events count once, and events that tie
    in seq are taken in the order of their texts.
    """
    reset = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq")))
    pieces = F.sort_array(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "turn", "copy").agg(
        reset.alias("reset"), pieces.alias("pieces"), F.min_by("role", "seq").alias("role")
    )
    live = F.filter("pieces", lambda p: F.col("reset").isNull() | (p["seq"] >= F.col("reset")))
    text = F.array_join(F.transform(live, lambda p: p["text"]), "")
    return folded.select("conv_id", "turn", "copy", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def format_chats(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask.

    ``loss_mask`` lists the (start, end) code points of the learned role's texts,
    without control strings.  A conversation becomes one string, which Spark
    limits to 2 GB.
    """
    header = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = final_messages(events).select(
        "conv_id", "turn", "copy", "role", header.alias("header"), escape(F.col("text")).alias("body")
    )
    size = (F.length("header") + F.length("body") + len(END)).cast("long")
    before = Window.partitionBy("conv_id").orderBy("turn", "copy").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("header")
    placed = turns.withColumn("start", start)
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    rendered = F.struct("start", F.concat("header", "body", F.lit(END)).alias("rendered"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(rendered)), lambda t: t["rendered"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (role, text)."""
    bodies = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        bodies,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format the conversations and describe what can be read back from the output.

    Columns: conv_id; n_turns; turns_sha256 over role, line feed, text, line feed
    of each turn; loss_chars and loss_sha256 of the unescaped text under the loss
    mask; formatted_chars.
    """
    formatted = F.col("formatted")
    under = F.transform(
        "loss_mask",
        lambda m: unescape(F.substring(formatted, (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int"))),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = format_chats(events).select(
        "conv_id", "formatted", read_turns(formatted).alias("turns"), F.array_join(under, "").alias("loss")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
