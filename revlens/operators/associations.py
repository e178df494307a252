"""Words that go together more often than chance: phrases, and what marks a product's negative reviews.

Both compare the four counts of a two-by-two table with those expected if its
two sides were independent, by the log-likelihood ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import plain_words, sentiment_label


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the sum of O * ln(O / E) over the table of two events.

    ``both`` counts their common cases, ``first`` and ``second`` those of each event, ``total`` all cases.
    """

    def part(observed: Column, row: Column, column: Column) -> Column:
        ratio = observed.cast("double") * total / (row.cast("double") * column)
        return F.when(observed > 0, observed * F.log(ratio)).otherwise(0.0)

    neither, no_first, no_second = total - first - second + both, total - first, total - second
    ends = part(both, first, second) + part(neither, no_first, no_second)
    return 2 * (ends + (part(first - both, first, no_second) + part(second - both, no_first, second)))


def phrases(reviews: DataFrame, min_count: int = 5, k: int = 100) -> DataFrame:
    """The ``k`` pairs of neighbouring words that stand out most from chance, among those seen ``min_count`` times."""
    words = reviews.filter("text IS NOT NULL").select(plain_words("text").alias("words")).filter(F.size("words") > 1)
    size = F.size("words") - 1
    neighbours = F.arrays_zip(F.slice("words", F.lit(1), size).alias("first_word"), F.slice("words", F.lit(2), size).alias("second_word"))
    pairs = words.select(F.inline(neighbours)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    side = lambda word, name: pairs.groupBy(word).agg(F.sum("count").alias(name))
    total = pairs.agg(F.sum("count").alias("total"))
    # One row of one number joins all pairs.
    table = pairs.filter(F.col("count") >= min_count).join(side("first_word", "first"), "first_word").join(side("second_word", "second"), "second_word")
    table = table.crossJoin(F.broadcast(total))
    usual = F.col("first").cast("double") * F.col("second") / F.col("total")
    scored = table.filter(F.col("count") > usual).select(
        "first_word", "second_word", "count", log_likelihood(F.col("count"), F.col("first"), F.col("second"), F.col("total")).alias("score")
    )
    return scored.orderBy(F.round("score", 6).desc(), "first_word", "second_word").limit(k)


def complaints(reviews: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Words that a product's negative reviews hold more often than its positive ones."""
    rows = reviews.filter("parent_asin IS NOT NULL AND rating IS NOT NULL AND text IS NOT NULL").select(
        "parent_asin", (1 - sentiment_label("rating")).alias("negative"), F.array_distinct(plain_words("text")).alias("words")
    )
    counts = [F.sum("negative").alias("negative_reviews"), F.sum(1 - F.col("negative")).alias("positive_reviews")]
    products = rows.groupBy("parent_asin").agg(F.sum("negative").alias("negatives"), F.count(F.lit(1)).alias("reviews"))
    mixed = products.filter("negatives > 0 AND negatives < reviews")
    held = rows.select("parent_asin", "negative", F.explode("words").alias("word")).groupBy("parent_asin", "word").agg(*counts)
    table = held.filter("negative_reviews > 0").join(mixed, "parent_asin")
    holding = F.col("negative_reviews") + F.col("positive_reviews")
    score = log_likelihood(F.col("negative_reviews"), holding, F.col("negatives"), F.col("reviews"))
    more_often = F.col("negative_reviews") * (F.col("reviews") - F.col("negatives")) > F.col("positive_reviews") * F.col("negatives")
    return table.filter(more_often).withColumn("score", score).filter(F.col("score") >= min_score).select(
        "parent_asin", "word", "negative_reviews", "positive_reviews", "score"
    )
