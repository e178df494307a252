"""Loading the review tables stored as Parquet under one base folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

REVIEWS = "reviews"
REVIEW_LINES = "review_lines"
LEGACY_REVIEWS = "legacy_reviews"
LEGACY_ARCHIVE = "legacy_archive"
WORD_COUNT_RECORDS = "word_count_records"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer input splits than cores.

    A small table stored as one or two Parquet row groups is read by one or
    two tasks; text-heavy work on it then runs on those tasks alone.  Large
    tables already have many splits and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spread(spark.read.parquet(table_path(base_dir, name)))


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder that all executors can reach, below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then uses its warehouse folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(shared, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``name`` in ``folder`` and read back, so that later steps don't compute it again."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``reviews`` table (current layout)."""
    return read_table(spark, base_dir, REVIEWS)


def read_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``review_lines`` table (raw landed JSON lines)."""
    return read_table(spark, base_dir, REVIEW_LINES)


def read_legacy_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``legacy_reviews`` table (older layout)."""
    return read_table(spark, base_dir, LEGACY_REVIEWS)


def read_word_count_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``word_count_records`` table (saved tuple-literal lines)."""
    return read_table(spark, base_dir, WORD_COUNT_RECORDS)
