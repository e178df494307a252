"""Running aggregates over landing review files, kept in streaming state.

The stream reads the landed lines, keeps the valid records, and removes
redelivered lines with ``dropDuplicates`` on the line's fingerprint.  Any copy of
a value carries the same review fields, so which copy survives does not
change an aggregate.  The grouped aggregate keeps its running values in
the state store under the checkpoint; a restart resumes from the last
committed batch without counting anything twice.

Results are written in update mode as a change log: batch ``n`` writes the
groups it changed to ``batch_id=n`` (kept as it is if an earlier attempt
of the batch completed it).  :func:`read_latest` folds the log to the current value of
every group.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.text import lowercase_words, word_count
from revlens.functions.time import review_year
from revlens.sources import landing
from revlens.streaming.landing import read_landing_stream
from revlens.streaming.sinks import write_batch_output
from revlens.streaming.state import start_stateful


def kept_records_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming valid review records with redelivered lines removed.

    The de-duplication state is keyed by the 32-byte SHA-256 of each line,
    not by the line itself, so it stays small however long the lines are.
    """
    lines = read_landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    fingerprinted = lines.select("file_name", "arrived_at", "value", landing.value_fingerprint().alias("__fp"))
    judged = landing.judge_lines(fingerprinted.dropDuplicates(["__fp"]).drop("__fp"))
    return judged.filter(F.col("reason").isNull()).select("file_name", "arrived_at", *landing.review_fields())


def start_changelog_aggregate(
    stream: DataFrame,
    keys: Sequence[Column],
    aggs: Sequence[Column],
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a stateful grouped aggregate and write each batch's changed groups."""
    counts = stream.groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, os.path.join(output_dir, f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(stream.sparkSession, writer, checkpoint_dir)


def read_latest(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it."""
    log = spark.read.parquet(output_dir)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def yearly_summary_aggs() -> list[Column]:
    """Running per-year sums from which the yearly summary is read."""
    return [
        F.count_if(F.col("verified_purchase")).alias("verified"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
        F.sum(word_count("text")).alias("words"),
    ]


def start_yearly_summary(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running per-year verified count, rating sum and count, and words."""
    return start_changelog_aggregate(
        stream, [review_year("timestamp").alias("year")], yearly_summary_aggs(), output_dir, checkpoint_dir, available_now
    )


def read_yearly_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The yearly review summary from the running state: one row per year."""
    from pyspark.sql import Window

    per_year = read_latest(spark, output_dir, ["year"])
    return per_year.select(
        "year",
        F.nullif(F.col("verified"), F.lit(0)).cast("bigint").alias("verified_count"),
        (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        F.col("rating_count").cast("bigint"),
        F.sum("words").over(Window.partitionBy()).cast("bigint").alias("total_word_count"),
    ).orderBy(F.col("year").asc_nulls_first())


def start_word_frequencies(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running occurrences of every lower-cased word of the review texts."""
    words = stream.select(F.explode(lowercase_words("text")).alias("word"))
    return start_changelog_aggregate(
        words, [F.col("word")], [F.count(F.lit(1)).alias("count")], output_dir, checkpoint_dir, available_now
    )


def start_product_counts(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running reviews, rated reviews and rating sum per parent product (NULL as one group)."""
    return start_changelog_aggregate(
        stream,
        [F.col("parent_asin")],
        [F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")],
        output_dir,
        checkpoint_dir,
        available_now,
    )


def start_daily_counts(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Reviews per UTC day of review time, each day written once the watermark
    (latest review time seen minus ``lateness``) passes its end; records for
    days already final are dropped.  Appends to a Parquet folder (exactly once
    through the file sink's own log)."""
    timed = stream.filter(F.col("timestamp").isNotNull()).withColumn("review_time", F.timestamp_millis("timestamp"))
    daily = (
        timed.withWatermark("review_time", lateness)
        .groupBy(F.window("review_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(
            F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int")).alias("day"),
            F.col("window.start").alias("day_start"),
            F.col("window.end").alias("day_end"),
            "reviews",
        )
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", output_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(stream.sparkSession, writer, checkpoint_dir)
