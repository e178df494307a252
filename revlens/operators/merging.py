"""Merging landed batches into a stored review table, and what each batch changed.

A batch is one landed file: the lines that share arrival time and file name.
The store only grows: a merge appends the versions that batches inserted or
updated, and the current table is the newest version of every review.  A merge
that was cut off or is run again finds its versions in the store and adds only
those that are missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.quality import row_fingerprint
from revlens.schema import REVIEW_COLUMNS
from revlens.sources import landing

IDENTITY = ["user_id", "asin", "timestamp"]
BATCH = ["arrived_at", "file_name"]
POSITION = [*BATCH, "line_number"]


def identified_records(lines: DataFrame) -> DataFrame:
    """Valid review records with a complete identity, their arrival position and a fingerprint of their fields."""
    records = landing.valid_records(lines, keep=tuple(POSITION)).dropna(subset=IDENTITY)
    return records.withColumn("fields", row_fingerprint(records.select(*REVIEW_COLUMNS)))


def batch_changes(records: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """``change`` (inserted, updated or unchanged) for the last record of each review in each batch.

    ``held`` has the same columns for versions that are stored already.  Batches
    apply in arrival order; what isn't newer than the stored version changes nothing.
    """
    last = records.groupBy(*IDENTITY, *BATCH).agg(F.max(F.struct("line_number", "fields")).alias("last"))
    versions = last.select(*IDENTITY, *BATCH, "last.*", F.lit(False).alias("stored"))
    if held is not None:
        needed = held.join(versions.select(*IDENTITY).distinct(), IDENTITY, "left_semi")
        newest = needed.groupBy(*IDENTITY).agg(F.max(F.struct(*POSITION, "fields")).alias("newest"))
        versions = versions.unionByName(newest.select(*IDENTITY, "newest.*", F.lit(True).alias("stored")))
    review = Window.partitionBy(*IDENTITY)
    before = F.lag("fields").over(review.orderBy(*POSITION, F.desc("stored")))
    position = F.struct(*POSITION)
    applied = F.coalesce(position <= F.max(F.when(F.col("stored"), position)).over(review), F.lit(False))
    change = (
        F.when(applied, "unchanged")
        .when(before.isNull(), "inserted")
        .when(before != F.col("fields"), "updated")
        .otherwise("unchanged")
    )
    return versions.withColumn("change", change).filter(~F.col("stored")).drop("stored")


def merge_report(batches: DataFrame, changes: DataFrame, rows_before: int = 0) -> DataFrame:
    """One row for each batch: reviews inserted, updated and unchanged, and the table's rows afterwards."""
    kinds = ("inserted", "updated", "unchanged")
    counts = changes.groupBy(*BATCH).agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    per_batch = batches.select(*BATCH).distinct().join(counts, BATCH, "left").fillna(0, list(kinds))
    # One row for each landed file, so the running total is short.
    so_far = Window.orderBy(*BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("table_rows", F.sum("inserted").over(so_far) + F.lit(rows_before).cast("bigint"))


def _versions(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Every stored version, or None before the first merge."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(store_dir, "versions"))
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(os.path.join(store_dir, "versions")) if found else None


def merge_into_store(lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge the landed ``lines`` of one or more batches into the table in ``store_dir``; returns the report.

    What the batches change is written first, so that the report stays the same
    after the store has grown.  One merge may run at a time.
    """
    spark = lines.sparkSession
    held = _versions(spark, store_dir)
    rows_before = 0 if held is None else held.select(*IDENTITY).distinct().count()
    records = identified_records(lines)
    changes_dir = os.path.join(store_dir, "changes", uuid.uuid4().hex)
    batch_changes(records, held).write.parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)
    key = [*IDENTITY, *POSITION]
    new = changes.filter(F.col("change") != "unchanged").select(*key)
    records.join(new, key, "left_semi").dropDuplicates(key).write.mode("append").parquet(os.path.join(store_dir, "versions"))
    return merge_report(lines, changes, rows_before)


def stored_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current review table: the newest stored version of every review."""
    versions = _versions(spark, store_dir)
    if versions is None:
        raise FileNotFoundError(f"no merged reviews in {store_dir}")
    newest_first = Window.partitionBy(*IDENTITY).orderBy(*[F.desc(c) for c in POSITION])
    ranked = versions.withColumn("__place", F.row_number().over(newest_first))
    return ranked.filter(F.col("__place") == 1).select(*REVIEW_COLUMNS, *POSITION)
