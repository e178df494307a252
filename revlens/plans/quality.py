"""Data-quality jobs over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import quality
from revlens.plans.sql_text import WORD_RE
from revlens.schema import REVIEW_COLUMNS
from revlens.sources.tables import read_reviews


def column_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and empty-value counts for each of the ten review columns."""
    return quality.column_null_counts(read_reviews(spark, base_dir).select(*REVIEW_COLUMNS))


_STRING_COLUMNS = ["asin", "parent_asin", "text", "title", "user_id"]

COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    + (
        f"count(*) FILTER (WHERE {c} = '')::BIGINT"
        if c in _STRING_COLUMNS
        else ("count(*) FILTER (WHERE len(images) = 0)::BIGINT" if c == "images" else "0::BIGINT")
    )
    + " AS empty_count FROM reviews"
    for c in REVIEW_COLUMNS
)


def duplicate_review_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows(read_reviews(spark, base_dir).select(*REVIEW_COLUMNS))


DUPLICATE_REVIEW_ROWS_SQL = f"""
SELECT {', '.join(REVIEW_COLUMNS)}, count(*)::BIGINT AS copies FROM reviews
GROUP BY ALL HAVING count(*) > 1
"""


def repeated_review_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews (reviewer, variant, time) scraped more than once with differing values."""
    return quality.repeated_keys(read_reviews(spark, base_dir).select(*REVIEW_COLUMNS))


REPEATED_REVIEW_KEYS_SQL = f"""
SELECT user_id, asin, timestamp, sum(c)::BIGINT AS rows, count(*)::BIGINT AS versions,
       max(helpful_vote) AS max_helpful_vote
FROM (SELECT {', '.join(REVIEW_COLUMNS)}, count(*) AS c FROM reviews
      WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
GROUP BY user_id, asin, timestamp HAVING count(*) >= 2
"""


def review_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each basic validity rule of the review table."""
    return quality.quality_report(read_reviews(spark, base_dir).select(*REVIEW_COLUMNS))


REVIEW_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT * FROM reviews)
SELECT 'null_parent_asin' AS rule, count(*) FILTER (WHERE parent_asin IS NULL)::BIGINT AS failing FROM t
UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM t
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM t
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) FROM t
UNION ALL SELECT 'null_text', count(*) FILTER (WHERE text IS NULL) FROM t
UNION ALL SELECT 'no_words', count(*) FILTER (WHERE text IS NOT NULL AND len(regexp_extract_all(text, '{WORD_RE}')) = 0) FROM t
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM t
UNION ALL SELECT 'timestamp_before_1996', count(*) FILTER (WHERE timestamp < 820454400000) FROM t
UNION ALL SELECT 'null_verified', count(*) FILTER (WHERE verified_purchase IS NULL) FROM t
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t))
"""
