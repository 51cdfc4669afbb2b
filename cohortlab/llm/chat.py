"""Chat formatting: conversations as one marked-up training text each, with the characters to learn from.

Adjacent turns of one role share a block.  Control strings inside texts, also those of other common
templates, get a backslash after their first character, so no text can end a turn; reading takes it off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\])"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """(conv_id, formatted, learnt): the text of each conversation and the spans that the loss covers.

    Turns are ordered by turn, equal ones by role and text, and repeated rows are turns of their own.  A
    null role or text counts as empty.  learnt holds start and length, in characters, of each text of
    learnt_role.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = collected.withColumn("turns", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), escape(t["text"]).alias("text"))))
    opens = marked.withColumn("opens", F.expr(
        "filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role != turns[i - 1].role)"))
    blocks = opens.withColumn("blocks", F.expr(
        "transform(opens, (at, b) -> struct(turns[at].role AS role, "
        "slice(turns.text, at + 1, coalesce(get(opens, b + 1), size(turns)) - at) AS texts))"))
    pieces = blocks.select("conv_id", F.flatten(F.transform("blocks", lambda b: F.flatten(F.array(
        F.array(F.struct(F.concat(F.lit(START), escape(b["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("learnt"))),
        F.flatten(F.transform(b["texts"], lambda t, i: F.array(
            F.struct(F.when(i > 0, NEXT).otherwise("").alias("text"), F.lit(False).alias("learnt")),
            F.struct(t.alias("text"), (b["role"] == learnt_role).alias("learnt"))))),
        F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learnt"))))))).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), F.expr("""
        aggregate(pieces, struct(0 AS place, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
            (done, p) -> struct(done.place + length(p.text) AS place,
                if(p.learnt, concat(done.spans, array(struct(done.place AS start, length(p.text) AS length))), done.spans) AS spans)
        ).spans""").alias("learnt"))


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.split(formatted, r"<\|end\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), lambda block: F.transform(
        F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>"),
        lambda text: F.struct(
            unescape(F.substring_index(F.substring_index(block, TEXT, 1), START, -1)).alias("role"),
            unescape(text).alias("text")))))


def read_learnt(formatted: str | Column, learnt: str | Column) -> Column:
    """The texts under the loss mask, one after another."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(learnt, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"]))), "")


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of the turns and of the text under the loss mask."""
    read = format_conversations(turns).select(
        "conv_id", read_turns("formatted").alias("turns"), read_learnt("formatted", "learnt").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
