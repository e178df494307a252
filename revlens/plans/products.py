"""Jobs that compare products with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.adjusted_ratings import adjusted_ratings
from revlens.plans.cleaning import cleaned_reviews


def adjusted_product_ratings(spark: SparkSession, base_dir: str, weight: float = 5.0) -> DataFrame:
    """Fair product ratings: generous and harsh reviewers evened out, few ratings drawn to the mean."""
    return adjusted_ratings(cleaned_reviews(spark, base_dir), weight)
