"""Word-frequency jobs over review text: corpus counts, top words, the
words of the most-reviewed products, and per-review word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.sql import register_sql_functions
from revlens.operators import reports, words
from revlens.operators.topk import top_k_per_group
from revlens.plans.sql_text import word_count_sql, words_sql
from revlens.sources.tables import read_reviews


def review_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over all review texts."""
    return words.word_frequencies(read_reviews(spark, base_dir))


REVIEW_WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({words_sql('text')}) AS word FROM reviews) GROUP BY word
"""


def review_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased words over all review texts."""
    return words.top_words(words.word_frequencies(read_reviews(spark, base_dir)), k)


REVIEW_TOP_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({words_sql('text')}) AS word FROM reviews) GROUP BY word
ORDER BY count DESC, word ASC LIMIT 100
"""


def top_product_words(spark: SparkSession, base_dir: str, products: int = 10, k: int = 100) -> DataFrame:
    """The k most frequent words pooled over the texts of the most-reviewed products.

    The product filter (a broadcast semi-join against k ids) runs before the
    texts are split, so only the chosen rows are tokenised.
    """
    reviews = read_reviews(spark, base_dir)
    chosen = reports.restrict_to_products(reviews, reports.top_products(reviews, products))
    return words.top_words(words.word_frequencies(chosen), k)


_TOP10_SQL = """
  SELECT parent_asin FROM (SELECT parent_asin, count(*) AS c FROM reviews GROUP BY parent_asin)
  ORDER BY c DESC, parent_asin ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCT_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({words_sql('text')}) AS word FROM reviews WHERE parent_asin IN ({_TOP10_SQL}))
GROUP BY word ORDER BY count DESC, word ASC LIMIT 100
"""


def per_product_top_words(spark: SparkSession, base_dir: str, products: int = 10, k: int = 20) -> DataFrame:
    """The k most frequent words of each of the most-reviewed products, ranked 1..k per product."""
    reviews = read_reviews(spark, base_dir)
    chosen = reports.restrict_to_products(reviews, reports.top_products(reviews, products))
    counts = (
        words.exploded_words(chosen, keep=("parent_asin",))
        .groupBy("parent_asin", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k_per_group(counts, ["parent_asin"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("parent_asin", "rank", "word", "count")


PER_PRODUCT_TOP_WORDS_SQL = f"""
SELECT parent_asin, rank, word, count FROM (
  SELECT parent_asin, word, count,
         row_number() OVER (PARTITION BY parent_asin ORDER BY count DESC, word ASC)::INTEGER AS rank
  FROM (SELECT parent_asin, word, count(*)::BIGINT AS count
        FROM (SELECT parent_asin, unnest({words_sql('text')}) AS word FROM reviews
              WHERE parent_asin IN ({_TOP10_SQL}))
        GROUP BY 1, 2))
WHERE rank <= 20
"""


def review_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count of every review row, computed through the registered
    ``word_count`` SQL function."""
    register_sql_functions(spark)
    return read_reviews(spark, base_dir).selectExpr("user_id", "asin", "timestamp", "word_count(text) AS word_count")


REVIEW_WORD_COUNTS_SQL = f"""
SELECT user_id, asin, timestamp, {word_count_sql('text')} AS word_count FROM reviews
"""
