"""Reading the corpus tables, and storing intermediate results where every executor can read them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, or one below the warehouse where none is set."""
    return spark.conf.get("spark.checkpoint.dir", None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage and read back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and several readers share one computation.
    """
    path = os.path.join(shared_dir(df.sparkSession), f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def even_slices(batch: pa.RecordBatch, sizes: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose ``sizes`` add up to about ``size``, to bound what a worker holds."""
    run = np.cumsum(sizes.to_numpy().astype(np.int64)) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for low, high in zip(starts, [*starts[1:], len(run)]):
        yield batch.slice(low, high - low)


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches of whole rows with about ``size`` bytes in their column ``text``."""
    for batch in filter(len, batches):
        yield from even_slices(batch, pc.binary_length(batch["text"]), size)


def quantile_cuts(df: DataFrame, key, parts: int) -> list:
    """At most ``parts`` - 1 ascending values of ``key`` that cut the rows into even runs.

    A bounded list: one number for each run, however large the table.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = df.agg(F.percentile_approx(key, shares, 100 * parts).alias("cuts")).first().cuts or []
    return sorted(set(found))


def run_of(key, cuts: list):
    """Column: how many of ``cuts`` lie below ``key`` (null counts as the lowest value)."""
    if not cuts:
        return F.lit(0)
    low = F.lit(0)
    tree = _search(key, cuts, 0, len(cuts))
    return F.when(key.isNull(), low).otherwise(tree)


def _search(key, cuts: list, low: int, high: int):
    """Binary search written out as nested conditions, which compile to plain comparisons."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(key <= F.lit(cuts[middle]), _search(key, cuts, low, middle)).otherwise(_search(key, cuts, middle + 1, high))
