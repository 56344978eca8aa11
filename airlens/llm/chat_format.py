r"""Conversations as single training strings.

Consecutive turns of one role form a block::

    <|role|>assistant<|text|>first turn<|turn|>second turn<|end|>

Inside roles and texts a backslash follows the first character of every control
string (those above and the common ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``,
``<<SYS>>``, ``<</SYS>>``), and every backslash is doubled.  So no text can
forge a marker, and dropping the added backslashes gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(?=\||/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One string per conversation, with the spans that a model should learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, ties by role and text, nulls first;
    repeated rows all stay.  A null role or text counts as empty.  Returns
    ``conv_id``, ``formatted`` and ``loss_spans``: start (from 1) and length in
    code points of each text of ``learned_role``, in order.
    """
    sort = F.array_sort(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    talks = turns.groupBy("conv_id").agg(sort.alias("turns"))
    talks = talks.withColumn("turns", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), escaped(t["text"]).alias("text"))))

    def marked(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        header = F.concat(F.when(i > 0, "<|end|>").otherwise(""), F.lit("<|role|>"), escaped(turn["role"]),
                          F.lit("<|text|>"))
        return F.struct(F.when(before == turn["role"], "<|turn|>").otherwise(header).alias("mark"),
                        turn["text"].alias("text"), (turn["role"] == learned_role).alias("learned"))

    empty = F.array().cast("array<struct<start:int,length:int>>")

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["mark"])
        span = F.array(F.struct(start.alias("start"), F.length(piece["text"]).alias("length")))
        return F.struct((start + F.length(piece["text"])).alias("at"),
                        F.when(piece["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    pieces = talks.select("conv_id", F.transform("turns", marked).alias("pieces"))
    start = F.struct(F.lit(1).alias("at"), empty.alias("spans"))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), ""),
                 F.lit("<|end|>")).alias("formatted"),
        F.aggregate("pieces", start, advance, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted string, as they went in."""
    blocks = F.split(F.regexp_replace(formatted, r"<\|end\|>$", ""), r"<\|end\|>")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(9)), r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|turn\|>"), lambda text: F.struct(
            unescaped(parts[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them.

    ``turns_sha256`` covers each turn's role and text, each ended by a newline;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask.
    """
    made = format_conversations(turns)
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substr(F.col("formatted"), s["start"], s["length"]))), "")
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
