"""Aggregate reports over the review table.

Each report is one grouped aggregate over one scan of the input.  Spark
runs it as a partial aggregate in every map task followed by a shuffle of
the partial rows, so hot keys (one product holding a tenth of all rows,
one year holding most reviews) are combined before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import word_count
from revlens.functions.time import review_month, review_year
from revlens.operators.topk import top_k


def with_year(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``year``: UTC calendar year of the epoch-millisecond column."""
    return df.withColumn("year", review_year(ts_col))


def yearly_summary(reviews: DataFrame) -> DataFrame:
    """``year, verified_count, avg_rating, rating_count, total_word_count``.

    One aggregate per year in a single scan: verified reviews (NULL when a
    year has none), mean and count of non-NULL ratings, and the words of the
    year.  The corpus-wide word total is then summed over the few yearly
    rows and repeated on each.
    """
    return _period_summary(reviews, {"year": review_year("timestamp")})


def monthly_summary(reviews: DataFrame) -> DataFrame:
    """The yearly summary for each ``year, month``."""
    return _period_summary(reviews, {"year": review_year("timestamp"), "month": review_month("timestamp")})


def _period_summary(reviews: DataFrame, period: dict[str, Column]) -> DataFrame:
    per_period = reviews.groupBy(*[c.alias(name) for name, c in period.items()]).agg(
        F.nullif(F.count_if(F.col("verified_purchase")), F.lit(0)).cast("bigint").alias("verified_count"),
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
        F.sum(word_count("text")).alias("period_words"),
    )
    # One row per period: a global window over a few hundred rows.
    everything = Window.partitionBy()
    return per_period.select(
        *period,
        "verified_count",
        "avg_rating",
        "rating_count",
        F.sum("period_words").over(everything).cast("bigint").alias("total_word_count"),
    )


def merge_yearly(left: DataFrame, right: DataFrame, on: str = "year") -> DataFrame:
    """Full outer join of two yearly tables; a year missing on one side keeps
    NULLs there.  NULL keys never match, so a NULL year can give two rows."""
    return left.join(right, on, "full")


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Repeat the single value of a one-row, one-column ``total`` on every row of
    ``df`` (a scalar subquery, evaluated once)."""
    (name,) = total.columns
    return df.withColumn(name, total.scalar())


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: all rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort on ``keys``, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


PREVIEW_ORDER = ("asin", "helpful_vote", "parent_asin", "rating", "text", "title", "user_id", "verified_purchase")


def preview(reviews: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` reviews, newest first, ties by the other columns; NULL last everywhere."""
    return reviews.orderBy(F.col("timestamp").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]).limit(n)


def yearly_summary_by_definition(reviews: DataFrame) -> DataFrame:
    """The yearly summary spelled as its definition: verified counts and rating
    statistics joined per year, plus the corpus word total.  Three scans; use
    :func:`yearly_summary` (one scan) in jobs."""
    from revlens.operators.words import total_word_count

    merged = merge_yearly(
        verified_by_year(reviews).withColumnRenamed("count", "verified_count"), rating_by_year(reviews)
    )
    return attach_total(merged, total_word_count(reviews))


def verified_by_year(reviews: DataFrame) -> DataFrame:
    """``year, count``: verified reviews per year; years without any have no row."""
    return reviews.filter(F.col("verified_purchase")).groupBy(review_year("timestamp").alias("year")).count()


def rating_by_year(reviews: DataFrame) -> DataFrame:
    """``year, avg_rating, rating_count`` over all reviews."""
    return reviews.groupBy(review_year("timestamp").alias("year")).agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")
    )


def reviews_per_product(reviews: DataFrame) -> DataFrame:
    """``parent_asin, reviews``: rows per product, NULL as one group."""
    return reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("reviews"))


def product_rank_order():
    """Most rows first; ties by id ascending, the NULL id last."""
    return [F.col("reviews").desc(), F.col("parent_asin").asc_nulls_last()]


def top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``rank, parent_asin, reviews``: the k most-reviewed products.

    Ties go to the smaller id; the NULL product ranks last among equals and
    may take a place.
    """
    ranked = top_k(reviews_per_product(reviews), product_rank_order(), k, rank_col="rank")
    return ranked.select("rank", "parent_asin", "reviews")


def restrict_to_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of ``reviews`` whose ``parent_asin`` is in ``products``.

    ``products`` is a top-k list (k rows), so it is broadcast and the large
    side is filtered in place without a shuffle.  A NULL id never matches.
    """
    return reviews.join(F.broadcast(products.select("parent_asin")), "parent_asin", "left_semi")


def product_year_stats(reviews: DataFrame) -> DataFrame:
    """``parent_asin, year, yearly_count, avg_rating`` for every product and year."""
    return reviews.groupBy("parent_asin", review_year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("yearly_count"), F.avg("rating").alias("avg_rating")
    )


def top_product_trends(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per-year count and mean rating of each of the k most-reviewed products."""
    top = top_products(reviews, k)
    return product_year_stats(restrict_to_products(reviews, top))


def image_count(col: str = "images"):
    """Number of attachments of a review; 0 for a NULL array."""
    return F.coalesce(F.array_size(F.col(col)), F.lit(0))


def product_summary(reviews: DataFrame) -> DataFrame:
    """One row per non-NULL product: volume, ratings, verified share, media and years."""
    year = review_year("timestamp")
    return (
        reviews.filter(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(F.col("verified_purchase")).alias("verified"),
            F.count_if(image_count() > 0).alias("with_images"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
    )


def rating_histogram_by_year(reviews: DataFrame) -> DataFrame:
    """``year, rating, reviews, share`` over rated rows."""
    counts = (
        reviews.filter(F.col("rating").isNotNull())
        .groupBy(review_year("timestamp").alias("year"), "rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    # Window over the aggregated (year, rating) pairs only.
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_year))


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """``rating, reviews, total_words, avg_words, max_words`` per stored rating."""
    wc = word_count("text")
    return (
        reviews.groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum(wc).cast("bigint").alias("total_words"),
            F.max(wc).alias("max_words"),
        )
        .select(
            "rating",
            "reviews",
            "total_words",
            (F.col("total_words") / F.col("reviews")).alias("avg_words"),
            "max_words",
        )
    )


def yearly_word_totals(reviews: DataFrame) -> DataFrame:
    """``year, reviews, words, avg_words``."""
    return (
        reviews.groupBy(review_year("timestamp").alias("year"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum(word_count("text")).cast("bigint").alias("words"))
        .withColumn("avg_words", F.col("words") / F.col("reviews"))
    )


def image_reviews_by_year(reviews: DataFrame) -> DataFrame:
    """``year, reviews, with_images, attachments, videos, image_share``."""
    n = image_count()
    videos = F.coalesce(F.array_size(F.filter("images", lambda x: x["attachment_type"] == F.lit("VIDEO"))), F.lit(0))
    return (
        reviews.groupBy(review_year("timestamp").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(n > 0).alias("with_images"),
            F.sum(n).cast("bigint").alias("attachments"),
            F.sum(videos).cast("bigint").alias("videos"),
        )
        .withColumn("image_share", F.col("with_images") / F.col("reviews"))
    )


def helpful_votes_by_rating(reviews: DataFrame) -> DataFrame:
    """``rating, reviews, voted, total_helpful, avg_helpful`` per stored rating."""
    return reviews.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("helpful_vote") > 0).alias("voted"),
        F.coalesce(F.sum("helpful_vote"), F.lit(0)).cast("bigint").alias("total_helpful"),
        F.avg("helpful_vote").alias("avg_helpful"),
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: reviews, distinct products, mean rating, verified, active years."""
    year = review_year("timestamp")
    return (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("parent_asin").alias("products"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(F.col("verified_purchase")).alias("verified"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
    )


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, reviews``: the k reviewers with most rows, ties by id."""
    counts = reviews.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    return top_k(counts, [F.col("reviews").desc(), F.col("user_id").asc()], k)


def profile_dataset(df: DataFrame) -> DataFrame:
    """Alias of :func:`profile_table`."""
    return profile_table(df)


def profile_table(df: DataFrame) -> DataFrame:
    """One row: ``row_count, column_count, column_names, schema_text`` of ``df``.

    Names and schema come from the plan; only the row count runs a job.
    """
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
        F.lit(df.schema.simpleString()).alias("schema_text"),
    )


def rating_trend_breaks(reviews: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Products whose mean rating moved by more than ``threshold`` from one calendar year to the next.

    The window runs over the yearly rows of a product, not over its reviews.
    """
    rated = reviews.filter(
        F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    yearly = rated.groupBy("parent_asin", review_year("timestamp").alias("year")).agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count")
    )
    earlier = Window.partitionBy("parent_asin").orderBy("year")
    compared = yearly.withColumns(
        {f"previous_{c}": F.lag(c).over(earlier) for c in ("year", "avg_rating", "rating_count")}
    ).withColumn("change", F.col("avg_rating") - F.col("previous_avg_rating"))
    broken = (F.col("previous_year") == F.col("year") - 1) & (F.abs("change") > F.lit(threshold + 1e-9))
    return compared.filter(broken).select(
        "parent_asin", "year", "previous_avg_rating", "avg_rating", "change", "previous_rating_count", "rating_count"
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """How many reviewers of each starting year wrote in each later year.

    Reviewer and year pairs are made distinct first; the windows then run over
    a reviewer's years and over the few cohort rows.
    """
    active = (
        reviews.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", review_year("timestamp").alias("year"))
        .distinct()
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))
    )
    counts = active.groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("reviewers"))
    size = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("reviewers"))).over(Window.partitionBy("cohort_year"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_year", "year", "cohort_size", "reviewers", (F.col("reviewers") / F.col("cohort_size")).alias("retention")
    )
