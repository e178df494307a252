"""Batch ingestion of landed review files: validation, quarantine,
per-file monitoring, lateness, latest versions and the file profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.time import MILLIS_PER_DAY
from revlens.operators import merging
from revlens.sources import landing
from revlens.sources.tables import read_review_lines

RAW_LINE_COLUMNS = ("file_name", "line_number", "arrived_at", "value")


def review_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid review records of the landed lines, with their file and line."""
    return landing.valid_records(read_review_lines(spark, base_dir))


def review_ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line that is not a valid review record, with the reason."""
    return landing.rejected_lines(read_review_lines(spark, base_dir))


def landed_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, valid records, rejects by reason and redelivered valid lines.

    Redelivered lines of a file = its valid lines minus those holding the
    first arrival position of their value.  The first positions come from
    one grouped ``min`` per value fingerprint, counted per file: two
    aggregates and a join of two per-file tables, no join back to the lines.
    """
    judged = landing.judge_lines(read_review_lines(spark, base_dir).select(*RAW_LINE_COLUMNS)).drop("__v")
    reason = F.col("reason")
    per_reason = [F.count_if(reason == F.lit(r)).alias(r) for r in landing.REJECT_REASONS]
    per_file = judged.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        *per_reason,
    )
    firsts = (
        judged.filter(reason.isNull())
        .groupBy(landing.value_fingerprint())
        .agg(F.min(landing.line_position()).alias("first"))
        .groupBy(F.col("first.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    joined = per_file.join(firsts, "file_name", "left")
    return joined.select(
        "file_name",
        "arrived_at",
        "lines",
        "valid",
        "rejected",
        *landing.REJECT_REASONS,
        (F.col("valid") - F.coalesce(F.col("firsts"), F.lit(0))).alias("redelivered"),
    )


def kept_records(lines: DataFrame) -> DataFrame:
    """Valid records without redelivered lines (the earliest position of each
    value is kept): the batch form of the streaming ingest's review table."""
    judged = landing.judge_lines(lines.select(*RAW_LINE_COLUMNS))
    valid = judged.filter(F.col("reason").isNull()).select(*RAW_LINE_COLUMNS, "__v")
    kept = landing.earliest_copies(valid)
    return kept.select("file_name", "line_number", "arrived_at", *landing.review_fields())


def review_kept_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed records with redelivered lines removed, in batch form."""
    return kept_records(read_review_lines(spark, base_dir))


def late_review_arrivals(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Per landed file: valid records, records without time, records later
    than ``days`` after their review time, and the largest lateness in days."""
    records = landing.valid_records(read_review_lines(spark, base_dir), keep=("file_name", "arrived_at"))
    lateness = F.unix_millis(F.col("arrived_at")) - F.col("timestamp")
    max_late = F.max(lateness)
    return records.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("timestamp").isNull()).alias("no_time"),
        F.count_if(lateness > F.lit(days * MILLIS_PER_DAY)).alias("late"),
        ((max_late - F.pmod(max_late, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("bigint").alias(
            "max_late_days"
        ),
    )


def latest_versions(records: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per review identity (user_id, asin, timestamp): the fields of
    the record at the latest arrival position and ``versions``, its number
    of records.  Records with a NULL identity part are left out.

    ``max_by`` runs as a partial aggregate, so a review landed many times is
    folded inside each task before the shuffle.  ``keep_position`` also
    keeps ``arrived_at`` of the winning record, which incremental merges need.
    """
    identity = ["user_id", "asin", "timestamp"]
    rest = LATEST_FIELDS + (["arrived_at"] if keep_position else [])
    keyed = records.filter(F.col("user_id").isNotNull() & F.col("asin").isNotNull() & F.col("timestamp").isNotNull())
    latest = keyed.groupBy(*identity).agg(
        F.max_by(F.struct(*rest), landing.line_position()).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(*identity, *[F.col("latest")[c].alias(c) for c in rest], "versions")


LATEST_FIELDS = [
    "helpful_vote", "images", "parent_asin", "rating", "text", "title", "verified_purchase", "file_name", "line_number",
]


def review_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review table after upserting every landed record, the latest arrival winning."""
    records = landing.valid_records(read_review_lines(spark, base_dir), keep=("file_name", "line_number", "arrived_at"))
    return latest_versions(records)


def merge_latest_versions(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one landed batch into a review table built by
    ``latest_versions(..., keep_position=True)``.

    ``batch`` holds valid records with ``file_name, line_number, arrived_at``.
    An identity is replaced when the batch holds a later arrival position
    and inserted when new; ``versions`` adds up.  Batch records at or before
    the stored position of their identity are already applied and ignored,
    so re-running a batch changes nothing.  Batches are applied in arrival
    order.  The merge is a full outer join on the identity, shuffled on it.
    """
    keys = ["user_id", "asin", "timestamp"]
    stored_pos = table.select(*keys, F.struct("arrived_at", "file_name", "line_number").alias("__stored"))
    fresh = (
        batch.join(stored_pos, keys, "left")
        .filter(F.col("__stored").isNull() | (landing.line_position() > F.col("__stored")))
        .drop("__stored")
    )
    incoming = latest_versions(fresh, keep_position=True).alias("b")
    current = table.alias("t")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys]
    joined = current.join(incoming, cond, "full_outer")
    has_new = F.col("b.user_id").isNotNull()
    cols = [c for c in table.columns if c != "versions"]
    out = [F.when(has_new, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    versions = (F.coalesce(F.col("t.versions"), F.lit(0)) + F.coalesce(F.col("b.versions"), F.lit(0))).alias("versions")
    return joined.select(*out, versions)


def landed_batch_merge(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """What each landed file inserts into, updates in or leaves unchanged in the merged review table.

    With ``store_dir`` the files are merged into the table kept there.  Without
    it the report says what merging them into an empty table would do.
    """
    lines = read_review_lines(spark, base_dir)
    if store_dir is not None:
        return merging.merge_into_store(lines, store_dir)
    return merging.merge_report(lines, merging.batch_changes(merging.identified_records(lines)))


def review_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the landed lines read as one JSON-lines data set without a schema."""
    from revlens.operators.profile import profile_json_lines

    return profile_json_lines(read_review_lines(spark, base_dir))
