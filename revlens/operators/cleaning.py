"""Cleaning of the review table: times in milliseconds, impossible values set aside, one row per review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.quality import EARLIEST_REVIEW_MILLIS, row_fingerprint
from revlens.schema import REVIEW_COLUMNS

IDENTITY = ("user_id", "asin", "timestamp")


def in_milliseconds(timestamp: Column) -> Column:
    """The review time, multiplied by 1000 where it was stored in seconds."""
    in_seconds = timestamp.between(EARLIEST_REVIEW_MILLIS // 1000, EARLIEST_REVIEW_MILLIS - 1)
    return F.when(in_seconds, timestamp * 1000).otherwise(timestamp)


def judge_reviews(reviews: DataFrame) -> DataFrame:
    """The ten review columns with times in milliseconds and ``reason``, NULL for possible values."""
    rating, timestamp = F.col("rating"), F.col("timestamp")
    reason = F.when(~rating.isin(1.0, 2.0, 3.0, 4.0, 5.0), "rating_out_of_range").when(
        timestamp < EARLIEST_REVIEW_MILLIS, "timestamp_before_1996"
    )
    return (
        reviews.select(*REVIEW_COLUMNS).withColumn("timestamp", in_milliseconds(timestamp)).withColumn("reason", reason)
    )


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with an impossible rating or time, and the first reason that applies."""
    return judge_reviews(reviews).filter(F.col("reason").isNotNull())


def cleaned_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review among the rows with possible values.

    Of the rows of one reviewer, variant and time, the one with the most
    helpful votes stays.  Rows that lack one of the three are merged only when
    all their columns are equal.  Spark keeps the best row of every map task
    before the shuffle, so a review scraped very often never crowds one task.
    """
    possible = judge_reviews(reviews).filter(F.col("reason").isNull()).drop("reason")
    unidentified = F.greatest(*[F.col(c).isNull() for c in IDENTITY])
    whole_row = F.when(unidentified, row_fingerprint(possible))
    ties = ("rating", "text", "title", "parent_asin", "verified_purchase")
    best_first = Window.partitionBy(*IDENTITY, "__row").orderBy(
        F.col("helpful_vote").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ties],
        F.to_json("images").asc_nulls_last(),
    )
    ranked = possible.withColumn("__row", whole_row).withColumn("__place", F.row_number().over(best_first))
    return ranked.filter(F.col("__place") == 1).select(*REVIEW_COLUMNS)
