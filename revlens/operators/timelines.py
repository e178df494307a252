"""What happened to a product over time: bursts of reviews, and the ratings it had before each one.

Both cut a product's time into slots first.  A best-seller's reviews are summed up slot by
slot on many tasks; only its slots, of which there are few, meet in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000


def _slots(reviews: DataFrame, width: int) -> DataFrame:
    """Reviews of a known product and time, with the slot of ``width`` milliseconds they fall in."""
    known = reviews.filter(F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull())
    return known.withColumn("slot", F.expr(f"timestamp div {width}"))


def review_bursts(reviews: DataFrame, gap: int = DAY, min_reviews: int = 5) -> DataFrame:
    """Sessions of at least ``min_reviews`` reviews of a product, none more than ``gap`` milliseconds after the one before.

    Reviews of one slot are at most ``gap`` apart, hence always in one session.
    """
    people = (
        _slots(reviews, gap + 1)
        .groupBy("parent_asin", "slot", "user_id")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("stars"),
        )
    )
    totals = [F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("reviews", "rated", "stars"))]
    in_order = Window.partitionBy("parent_asin").orderBy("slot")
    begins = F.col("first") - F.lag("last").over(in_order) <= gap
    slots = people.groupBy("parent_asin", "slot").agg(*totals).withColumn("begin", F.when(begins, None).otherwise(F.col("first")))
    slots = slots.withColumn("session", F.last("begin", ignorenulls=True).over(in_order))
    whole = Window.partitionBy("parent_asin", "session")
    bursts = slots.withColumn("size", F.sum("reviews").over(whole)).filter(F.col("size") >= min_reviews)
    reviewers = (
        people.filter("user_id IS NOT NULL")
        .join(bursts.select("parent_asin", "slot", "session"), ["parent_asin", "slot"])
        .select("parent_asin", "session", "user_id")
        .distinct()
        .groupBy("parent_asin", "session")
        .agg(F.count(F.lit(1)).alias("reviewers"))
    )
    return (
        bursts.groupBy("parent_asin", "session")
        .agg(*totals)
        .join(reviewers, ["parent_asin", "session"], "left")
        .select(
            "parent_asin",
            F.col("first").alias("first_timestamp"),
            F.col("last").alias("last_timestamp"),
            "reviews",
            F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
            F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"),
        )
    )


def ratings_before(reviews: DataFrame) -> DataFrame:
    """Each review with the number and mean of its product's ratings at earlier times.

    The totals of earlier days are added to those of the review's own day.
    """
    rows = _slots(reviews, DAY)
    days = rows.groupBy("parent_asin", "slot").agg(F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    earlier_days = Window.partitionBy("parent_asin").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "parent_asin", "slot", F.sum("rated").over(earlier_days).alias("rated_days"), F.sum("stars").over(earlier_days).alias("stars_days")
    )
    same_day = Window.partitionBy("parent_asin", "slot").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    rated = F.coalesce("rated_days", none) + F.count("rating").over(same_day)
    stars = F.coalesce("stars_days", none) + F.coalesce(F.sum("rating").over(same_day), none)
    counted = rows.join(before, ["parent_asin", "slot"]).withColumns({"ratings_before": rated, "stars": stars})
    average = F.when(F.col("ratings_before") > 0, F.col("stars") / F.col("ratings_before"))
    return counted.select("user_id", "asin", "parent_asin", "timestamp", "rating", "ratings_before", average.alias("avg_before"))
