"""Conversations as training strings, by Spark expressions alone.

The template writes each run of turns by one role as one block:

    <|im_start|>role
    text<|im_sep|>text<|im_end|>

followed by a line break.  ``<|im_sep|>`` stands where two turns of the same
role were merged.  No text can hold a control string: a backslash is put
between ``<`` and ``|``, and another one where there are backslashes already,
so the texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_BREAK = "<|br|>"  # a line break in a role


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from rows ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, then role and text.  Null roles
    and texts count as empty.  Repeated rows are repeated turns, and all rows
    with a null id are one conversation.  ``loss_spans`` holds start and length,
    in characters from 0, of every text of ``trained_role``.  A conversation is
    one string, so its turns are collected together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    # Every turn with what the template writes before its text: a new block only where the role changes.
    def opened(turn: Column, i: Column) -> Column:
        last = F.get("turns", i - 1)["role"]
        start = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_BREAK)), F.lit("\n"))
        before = F.when(i == 0, start).when(last == turn["role"], F.lit(SEPARATOR)).otherwise(
            F.concat(F.lit(END + "\n"), start))
        return F.struct(before.alias("before"), escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("trained"))

    pieces = ordered.select(conv_col, F.transform("turns", opened).alias("pieces"))
    nothing = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans"))

    def measured(done: Column, piece: Column) -> Column:
        start, length = done["at"] + F.length(piece["before"]), F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("at"), F.when(piece["trained"], F.concat(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    return pieces.select(
        conv_col,
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END + "\n")).alias("formatted"),
        F.aggregate("pieces", nothing, measured, lambda done: done["spans"]).alias("loss_spans"))


def parse_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(column, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(_BREAK), F.lit("\n")))
        inside = F.substring_index(F.substring(block, F.length(F.substring_index(block, "\n", 1)) + 2, F.length(block)), END, 1)
        return F.transform(F.split(inside, r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(formatted: str, spans: str) -> Column:
    """What the loss covers: the unescaped texts under the mask, joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what reads back from the strings."""
    read = format_conversations(turns).select("conv_id", "formatted", parse_turns("formatted").alias("turns"),
                                              trained_text("formatted", "loss_spans").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
