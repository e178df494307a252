"""Report jobs over the review table: the yearly summary, product rankings
and trends, and per-year / per-rating breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import reports
from revlens.plans.sql_text import word_count_sql, year_sql
from revlens.sources.tables import read_reviews


def yearly_review_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified reviews, mean rating and rating count per UTC year, with the
    corpus word total on every row; ordered by year, NULL first."""
    return reports.yearly_summary(read_reviews(spark, base_dir)).orderBy(F.col("year").asc_nulls_first())


YEARLY_REVIEW_SUMMARY_SQL = f"""
WITH y AS (
  SELECT {year_sql('timestamp')} AS year,
         nullif(count(*) FILTER (WHERE verified_purchase), 0)::BIGINT AS verified_count,
         avg(rating) AS avg_rating,
         count(rating)::BIGINT AS rating_count,
         sum({word_count_sql('text')}) AS w
  FROM reviews GROUP BY 1)
SELECT year, verified_count, avg_rating, rating_count,
       (SELECT sum(w) FROM y)::BIGINT AS total_word_count
FROM y ORDER BY year NULLS FIRST
"""


def reviews_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per parent product, NULL as one group."""
    return reports.reviews_per_product(read_reviews(spark, base_dir))


REVIEWS_PER_PRODUCT_SQL = """
SELECT parent_asin, count(*)::BIGINT AS reviews FROM reviews GROUP BY parent_asin
"""


def top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most-reviewed parent products, ranked 1..k."""
    return reports.top_products(read_reviews(spark, base_dir), k)


TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY reviews DESC, parent_asin ASC NULLS LAST)::INTEGER AS rank,
       parent_asin, reviews
FROM (SELECT parent_asin, count(*)::BIGINT AS reviews FROM reviews GROUP BY parent_asin)
ORDER BY reviews DESC, parent_asin ASC NULLS LAST LIMIT 10
"""

_TOP10_SQL = """
  SELECT parent_asin FROM (SELECT parent_asin, count(*) AS c FROM reviews GROUP BY parent_asin)
  ORDER BY c DESC, parent_asin ASC NULLS LAST LIMIT 10
"""


def product_yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean rating for every non-NULL product and year."""
    reviews = read_reviews(spark, base_dir).filter(F.col("parent_asin").isNotNull())
    return reports.product_year_stats(reviews)


PRODUCT_YEARLY_STATS_SQL = f"""
SELECT parent_asin, {year_sql('timestamp')} AS year, count(*)::BIGINT AS yearly_count, avg(rating) AS avg_rating
FROM reviews WHERE parent_asin IS NOT NULL GROUP BY 1, 2
"""


def top_product_yearly_trends(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per-year count and mean rating of the k most-reviewed products,
    ordered by product then year."""
    trends = reports.top_product_trends(read_reviews(spark, base_dir), k)
    return trends.orderBy("parent_asin", F.col("year").asc_nulls_first())


TOP_PRODUCT_YEARLY_TRENDS_SQL = f"""
SELECT parent_asin, {year_sql('timestamp')} AS year, count(*)::BIGINT AS yearly_count, avg(rating) AS avg_rating
FROM reviews WHERE parent_asin IN ({_TOP10_SQL})
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""


def product_review_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product: volume, ratings, verified rows, media and active years."""
    return reports.product_summary(read_reviews(spark, base_dir))


PRODUCT_REVIEW_SUMMARY_SQL = f"""
SELECT parent_asin, count(*)::BIGINT AS reviews, count(rating)::BIGINT AS rated, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE verified_purchase)::BIGINT AS verified,
       count(*) FILTER (WHERE len(images) > 0)::BIGINT AS with_images,
       min({year_sql('timestamp')}) AS first_year, max({year_sql('timestamp')}) AS last_year
FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin
"""


def rating_histogram_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (year, stored rating) and their share of the year's rated rows."""
    return reports.rating_histogram_by_year(read_reviews(spark, base_dir))


RATING_HISTOGRAM_BY_YEAR_SQL = f"""
SELECT year, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY year) AS share
FROM (SELECT {year_sql('timestamp')} AS year, rating, count(*)::BIGINT AS reviews
      FROM reviews WHERE rating IS NOT NULL GROUP BY 1, 2)
"""


def review_length_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review length in words at each stored rating."""
    return reports.review_length_by_rating(read_reviews(spark, base_dir))


REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT rating, count(*)::BIGINT AS reviews, sum({word_count_sql('text')})::BIGINT AS total_words,
       sum({word_count_sql('text')}) / count(*) AS avg_words, max({word_count_sql('text')})::BIGINT AS max_words
FROM reviews GROUP BY rating
"""


def yearly_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and words per UTC year."""
    return reports.yearly_word_totals(read_reviews(spark, base_dir))


YEARLY_WORD_TOTALS_SQL = f"""
SELECT {year_sql('timestamp')} AS year, count(*)::BIGINT AS reviews, sum({word_count_sql('text')})::BIGINT AS words,
       sum({word_count_sql('text')}) / count(*) AS avg_words
FROM reviews GROUP BY 1
"""


def image_reviews_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with photos or videos per UTC year."""
    return reports.image_reviews_by_year(read_reviews(spark, base_dir))


IMAGE_REVIEWS_BY_YEAR_SQL = f"""
SELECT {year_sql('timestamp')} AS year, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE len(images) > 0)::BIGINT AS with_images,
       coalesce(sum(coalesce(len(images), 0)), 0)::BIGINT AS attachments,
       coalesce(sum(coalesce(len(list_filter(images, lambda x: x.attachment_type = 'VIDEO')), 0)), 0)::BIGINT AS videos,
       count(*) FILTER (WHERE len(images) > 0) / count(*) AS image_share
FROM reviews GROUP BY 1
"""


def helpful_votes_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Helpful votes received at each stored rating."""
    return reports.helpful_votes_by_rating(read_reviews(spark, base_dir))


HELPFUL_VOTES_BY_RATING_SQL = """
SELECT rating, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE helpful_vote > 0)::BIGINT AS voted,
       coalesce(sum(helpful_vote), 0)::BIGINT AS total_helpful, avg(helpful_vote) AS avg_helpful
FROM reviews GROUP BY rating
"""


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-reviewer volume, product breadth, mean rating and active years."""
    return reports.reviewer_activity(read_reviews(spark, base_dir))


REVIEWER_ACTIVITY_SQL = f"""
SELECT user_id, count(*)::BIGINT AS reviews, count(DISTINCT parent_asin)::BIGINT AS products,
       avg(rating) AS avg_rating, count(*) FILTER (WHERE verified_purchase)::BIGINT AS verified,
       min({year_sql('timestamp')}) AS first_year, max({year_sql('timestamp')}) AS last_year
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""


def top_reviewers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k reviewers with most reviews."""
    return reports.top_reviewers(read_reviews(spark, base_dir), k)


TOP_REVIEWERS_SQL = """
SELECT user_id, count(*)::BIGINT AS reviews FROM reviews WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY reviews DESC, user_id ASC LIMIT 10
"""


def review_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count, column names and schema of the review table."""
    return reports.profile_table(read_reviews(spark, base_dir))


def review_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly review summary at month grain, for trend charts within a year."""
    return reports.monthly_summary(read_reviews(spark, base_dir))


REVIEW_MONTHLY_SUMMARY_SQL = f"""
WITH m AS (
  SELECT {year_sql('timestamp')} AS year, month(epoch_ms(timestamp))::INTEGER AS month,
         nullif(count(*) FILTER (WHERE verified_purchase), 0)::BIGINT AS verified_count,
         avg(rating) AS avg_rating, count(rating)::BIGINT AS rating_count, sum({word_count_sql('text')}) AS w
  FROM reviews GROUP BY 1, 2)
SELECT year, month, verified_count, avg_rating, rating_count, (SELECT sum(w) FROM m)::BIGINT AS total_word_count FROM m
"""


def product_rating_trend_breaks(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Parent products whose mean rating jumped or dropped from one year to the next."""
    return reports.rating_trend_breaks(read_reviews(spark, base_dir), threshold)


PRODUCT_RATING_TREND_BREAKS_SQL = f"""
WITH y AS (
  SELECT parent_asin, {year_sql('timestamp')} AS year, avg(rating) AS a, count(*)::BIGINT AS n FROM reviews
  WHERE parent_asin IS NOT NULL AND timestamp IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2)
SELECT t.parent_asin, t.year, p.a AS previous_avg_rating, t.a AS avg_rating, t.a - p.a AS change,
       p.n AS previous_rating_count, t.n AS rating_count
FROM y t JOIN y p ON p.parent_asin = t.parent_asin AND p.year = t.year - 1 WHERE abs(t.a - p.a) > 1.0 + 1e-9
"""


def reviewer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many reviewers who began in a given year still write in later years."""
    return reports.cohort_retention(read_reviews(spark, base_dir))


REVIEWER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {year_sql('timestamp')} AS year FROM reviews WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
     c AS (SELECT user_id, min(year) AS cohort_year FROM a GROUP BY 1),
     s AS (SELECT cohort_year, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT cohort_year, year, any_value(s.cohort_size) AS cohort_size, count(*)::BIGINT AS reviewers,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort_year) GROUP BY cohort_year, year
"""


def review_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first few reviews in a fixed order, for a quick look at the table."""
    return reports.preview(read_reviews(spark, base_dir), n)


REVIEW_PREVIEW_SQL = """
SELECT * FROM reviews ORDER BY timestamp DESC NULLS LAST, asin NULLS LAST, helpful_vote NULLS LAST, parent_asin NULLS LAST,
  rating NULLS LAST, text NULLS LAST, title NULLS LAST, user_id NULLS LAST, verified_purchase NULLS LAST LIMIT 5
"""
