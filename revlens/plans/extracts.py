"""Extract jobs and the older review layout: five-star extracts of both
layouts, conversion of older-layout reviews and the combined yearly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.time import epoch_day
from revlens.operators import layouts, reports
from revlens.operators.filters import filter_reviews
from revlens.plans.sql_text import word_count_sql, year_sql
from revlens.schema import REVIEW_COLUMNS
from revlens.sources.legacy import conform_legacy
from revlens.sources.tables import LEGACY_ARCHIVE, LEGACY_REVIEWS, read_legacy_reviews, read_reviews, read_table


def five_star_review_extract(
    spark: SparkSession,
    base_dir: str,
    rating: float = 5.0,
    pattern: str = ".*",
    rating_col: str = "rating",
    text_col: str = "text",
) -> DataFrame:
    """Reviews with the given rating and a non-NULL text matching ``pattern``, all columns kept."""
    reviews = read_reviews(spark, base_dir).select(*REVIEW_COLUMNS)
    return filter_reviews(reviews, rating, pattern, rating_col, text_col)


FIVE_STAR_REVIEW_EXTRACT_SQL = f"""
SELECT {', '.join(REVIEW_COLUMNS)} FROM reviews WHERE rating = 5.0 AND text IS NOT NULL
"""


def legacy_five_star_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-star older-layout reviews with a text, every input column kept."""
    return filter_reviews(read_legacy_reviews(spark, base_dir), 5.0, ".*", "overall", "reviewText")


LEGACY_FIVE_STAR_EXTRACT_SQL = """
SELECT * FROM legacy_reviews WHERE overall = 5.0 AND reviewText IS NOT NULL
"""


def legacy_review_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older-layout reviews converted to the current review layout."""
    return conform_legacy(read_legacy_reviews(spark, base_dir))


_CONFORM_SQL = """
SELECT asin,
       CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]+') THEN TRY_CAST(replace(vote, ',', '') AS BIGINT) END
         AS helpful_vote,
       NULL::STRUCT(attachment_type VARCHAR, large_image_url VARCHAR, medium_image_url VARCHAR, small_image_url VARCHAR)[]
         AS images,
       NULL::VARCHAR AS parent_asin, overall AS rating, reviewText AS text,
       unixReviewTime * 1000 AS timestamp, summary AS title, reviewerID AS user_id, verified AS verified_purchase
FROM legacy_reviews
"""

LEGACY_REVIEW_CONFORM_SQL = _CONFORM_SQL


def combined_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly review summary over current and converted older-layout reviews together."""
    both = read_reviews(spark, base_dir).select(*REVIEW_COLUMNS).unionByName(
        conform_legacy(read_legacy_reviews(spark, base_dir))
    )
    return reports.yearly_summary(both).orderBy(F.col("year").asc_nulls_first())


COMBINED_YEARLY_SUMMARY_SQL = f"""
WITH u AS (SELECT {', '.join(REVIEW_COLUMNS)} FROM reviews UNION ALL {_CONFORM_SQL}),
y AS (
  SELECT {year_sql('timestamp')} AS year,
         nullif(count(*) FILTER (WHERE verified_purchase), 0)::BIGINT AS verified_count,
         avg(rating) AS avg_rating, count(rating)::BIGINT AS rating_count,
         sum({word_count_sql('text')}) AS w
  FROM u GROUP BY 1)
SELECT year, verified_count, avg_rating, rating_count, (SELECT sum(w) FROM y)::BIGINT AS total_word_count
FROM y ORDER BY year NULLS FIRST
"""


def legacy_review_dedup_across_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews that both layouts hold, by reviewer, product variant and UTC day."""
    current = read_reviews(spark, base_dir).select(
        "user_id", "asin", F.date_from_unix_date(epoch_day("timestamp")).alias("review_date"), "rating", "text"
    )
    older = [read_table(spark, base_dir, name).select("reviewerID", "asin", "unixReviewTime", "overall", "reviewText") for name in (LEGACY_REVIEWS, LEGACY_ARCHIVE)]
    legacy = older[0].union(older[1]).select(
        F.col("reviewerID").alias("user_id"), "asin", F.date_from_unix_date(epoch_day(F.col("unixReviewTime") * 1000)).alias("review_date"),
        F.col("overall").alias("rating"), F.col("reviewText").alias("text"),
    )
    return layouts.held_by_both(current, legacy)


LEGACY_REVIEW_DEDUP_ACROSS_LAYOUTS_SQL = """
WITH c AS (SELECT user_id, asin, epoch_ms(timestamp)::DATE AS review_date, count(*)::BIGINT AS n, list(DISTINCT rating) AS r, list(DISTINCT text) AS t
           FROM reviews WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2, 3),
     o AS (SELECT * FROM (SELECT reviewerID, asin, unixReviewTime, overall, reviewText FROM legacy_reviews
           UNION ALL SELECT reviewerID, asin, unixReviewTime, overall, reviewText FROM legacy_archive)),
     l AS (SELECT reviewerID AS user_id, asin, epoch_ms(unixReviewTime * 1000)::DATE AS review_date, count(*)::BIGINT AS n, list(DISTINCT overall) AS r, list(DISTINCT reviewText) AS t
           FROM o WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, asin, review_date, c.n AS current_rows, l.n AS legacy_rows,
       coalesce(list_has_any(c.r, l.r), false) AS same_rating, coalesce(list_has_any(c.t, l.t), false) AS same_text
FROM c JOIN l USING (user_id, asin, review_date)
"""
