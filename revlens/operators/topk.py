"""Ranking operators: global top-k and top-k within groups.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so no full sort or single-task shuffle of
the input happens.  Ranks are numbered after the limit, over k rows.

Top-k within groups uses a ``row_number() <= k`` filter, which Spark
turns into a partial ``WindowGroupLimit`` before the shuffle: each map
task forwards at most k rows per group, so a hot group never moves all
its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``; optionally numbered 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # Window over at most k rows that are already in order.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
