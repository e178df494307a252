"""The cleaned review table that later analyses start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import cleaning
from revlens.schema import REVIEW_COLUMNS
from revlens.sources.tables import read_reviews


def cleaned_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review, times in milliseconds, rows with impossible values left out."""
    return cleaning.cleaned_reviews(read_reviews(spark, base_dir))


def write_cleaned_reviews(spark: SparkSession, base_dir: str, output_dir: str) -> None:
    """Write the cleaned table to ``reviews`` and the rejected rows, with their reason, to ``rejected``."""
    reviews = read_reviews(spark, base_dir)
    cleaning.cleaned_reviews(reviews).write.mode("overwrite").parquet(os.path.join(output_dir, "reviews"))
    cleaning.rejected_reviews(reviews).write.mode("overwrite").parquet(os.path.join(output_dir, "rejected"))


CLEANED_REVIEWS_SQL = f"""
WITH timed AS (
  SELECT * REPLACE (CASE WHEN timestamp < 820454400000 AND timestamp >= 820454400
                         THEN timestamp * 1000 ELSE timestamp END AS timestamp)
  FROM reviews
), possible AS (
  SELECT {', '.join(REVIEW_COLUMNS)} FROM timed
  WHERE (rating IS NULL OR rating IN (1, 2, 3, 4, 5)) AND (timestamp IS NULL OR timestamp >= 820454400000)
)
SELECT DISTINCT * FROM possible WHERE user_id IS NULL OR asin IS NULL OR timestamp IS NULL
UNION ALL
(SELECT * FROM possible WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp IS NOT NULL
 QUALIFY row_number() OVER (
   PARTITION BY user_id, asin, timestamp
   ORDER BY helpful_vote DESC NULLS LAST, rating NULLS LAST, text NULLS LAST, title NULLS LAST,
            parent_asin NULLS LAST, verified_purchase NULLS LAST, images NULLS LAST) = 1)
"""
