"""Jobs that look into review texts: keyword search, phrases and complaints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import associations, search, topics
from revlens.plans.cleaning import cleaned_reviews
from revlens.sources.tables import new_shared_folder

SAMPLE_QUERIES = ("battery died", "crisp sound", "usb-c cable broke")


def build_review_index(spark: SparkSession, base_dir: str, index_dir: str) -> search.ReviewIndex:
    """Index all review texts in ``index_dir``, where later jobs can search them."""
    return search.build_index(cleaned_reviews(spark, base_dir), index_dir)


def review_search(spark: SparkSession, base_dir: str, queries: Sequence[str] = SAMPLE_QUERIES, k: int = 10) -> DataFrame:
    """The reviews that match each query best, from a new index in the shared folder."""
    return build_review_index(spark, base_dir, new_shared_folder(spark, "review-index")).search(list(queries), k)


def review_phrases(spark: SparkSession, base_dir: str, min_count: int = 5, k: int = 100) -> DataFrame:
    """Neighbouring words that occur together far more often than chance."""
    return associations.phrases(cleaned_reviews(spark, base_dir), min_count, k)


def product_complaints(spark: SparkSession, base_dir: str, min_score: float = 10.83) -> DataFrame:
    """Words that mark the negative reviews of each product."""
    return associations.complaints(cleaned_reviews(spark, base_dir), min_score)


def review_topics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """What each review is about: the share of each of ``k`` topics, and the leading words of its main topic."""
    reviews = topics.split_reviews(cleaned_reviews(spark, base_dir).select("user_id", "asin", "timestamp", "text"))
    learned = topics.learn_topics(reviews, k)
    described = topics.main_topic(learned.describe(reviews), learned.leading_words())
    return described.select("user_id", "asin", "timestamp", "topic", "words", "topic_shares")
