"""Jobs on the course of a product's reviews: bursts, and the ratings that a reviewer found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import timelines
from revlens.plans.cleaning import CLEANED_REVIEWS_SQL, cleaned_reviews


def review_burst_sessions(spark: SparkSession, base_dir: str, gap: int = timelines.DAY, min_reviews: int = 5) -> DataFrame:
    """Bursts of reviews on a product, such as campaigns and pile-ons."""
    return timelines.review_bursts(cleaned_reviews(spark, base_dir), gap, min_reviews)


REVIEW_BURST_SESSIONS_SQL = f"""
WITH cleaned AS ({CLEANED_REVIEWS_SQL}), marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY parent_asin ORDER BY timestamp) > 86400000, true)::INT AS begins
  FROM cleaned WHERE parent_asin IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY parent_asin ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT parent_asin, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS reviews,
       count(DISTINCT user_id) AS reviewers, avg(rating) AS avg_rating
FROM numbered GROUP BY parent_asin, session HAVING count(*) >= 5
"""


def rating_before_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean rating that a product had just before each of its reviews."""
    return timelines.ratings_before(cleaned_reviews(spark, base_dir))


RATING_BEFORE_REVIEW_SQL = f"""
WITH cleaned AS ({CLEANED_REVIEWS_SQL})
SELECT user_id, asin, parent_asin, timestamp, rating, count(rating) OVER earlier AS ratings_before, avg(rating) OVER earlier AS avg_before
FROM cleaned WHERE parent_asin IS NOT NULL AND timestamp IS NOT NULL
WINDOW earlier AS (PARTITION BY parent_asin ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
