"""Preference examples: a chosen and a rejected conversation with their shared start as prompt.

The longest common prefix of turns is rendered once.  Each side's further turns
are its completion, with the spans that a loss may use: the assistant's words
and the mark that ends them.

Turns are ordered by number, then role and text; repeated rows count once, and
a null role or text is empty.  A side may run out where the other goes on: its
completion is then empty.  Turn marks inside roles and texts are broken by a
blank, so that no text can pass for a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(value: Column) -> Column:
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def _trained_spans(turns: Column) -> Column:
    """Character ranges [start, end) of the assistant's turns in the rendered completion."""
    head = lambda t: F.char_length(t["role"]) + len(START) + 1
    body = lambda t: F.char_length(t["text"]) + len(END)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + head(turn)
        end = start + body(turn)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, begin, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame, key: str = "pair_id") -> DataFrame:
    """One row for each pair: prompt, completions and trained spans.

    ``turns`` has the key, ``side`` ('chosen' or 'rejected'), ``turn``, ``role`` and ``text``.
    """
    turn = F.struct("turn", _plain(F.col("role")).alias("role"), _plain(F.col("text")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.groupBy(key).agg(side("chosen"), side("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differ = lambda i: (F.get("chosen", i)["role"] != F.get("rejected", i)["role"]) | (F.get("chosen", i)["text"] != F.get("rejected", i)["text"])
    first = F.get(F.filter(F.sequence(F.lit(0), F.greatest(shorter - 1, F.lit(0))), lambda i: (i < shorter) & differ(i)), F.lit(0))
    cut = pairs.withColumn("prompt_turns", F.coalesce(first, shorter))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    split = cut.select(key, "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("prompt"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return split.select(
        key,
        "prompt_turns",
        _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"),
        _trained_spans(F.col("chosen")).alias("chosen_spans"),
        _rendered(F.col("rejected")).alias("rejected"),
        _trained_spans(F.col("rejected")).alias("rejected_spans"),
    )
