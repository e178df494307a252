"""Keyword search over review texts: an inverted index on disk, and ranking by BM25.

The index is built once.  A query reads the entries of its own words, which lie
together in files sorted by word, and the best reviews' own rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import plain_words

#: How soon repeats of a word stop counting, and how much long reviews are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def build_index(reviews: DataFrame, folder: str) -> ReviewIndex:
    """Store the searchable reviews and the entries of all their words in ``folder``.

    Entries are cut into files by word and review, so that those of a common word fill many files.
    """
    spark = reviews.sparkSession
    words = reviews.withColumn("words", plain_words("text")).filter(F.size("words") > 0)
    identified = words.withColumn("review", F.monotonically_increasing_id())
    # The upper bits of the number are those of the task that gave it.
    identified.select("review", F.shiftright("review", 33).alias("part"), "user_id", "asin", "timestamp", "text", "words").write.partitionBy(
        "part"
    ).parquet(os.path.join(folder, "reviews"))
    stored = spark.read.parquet(os.path.join(folder, "reviews"))
    entries = (
        stored.select("review", "part", F.size("words").alias("length"), F.explode("words").alias("word"))
        .groupBy("word", "part", "review", "length")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    entries.repartitionByRange("word", "review").sortWithinPartitions("word", "review").write.parquet(os.path.join(folder, "entries"))
    stored.agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.size("words")).alias("length")).write.parquet(os.path.join(folder, "totals"))
    return ReviewIndex(spark, folder)


@dataclass(frozen=True)
class ReviewIndex:
    """A stored index; open one that an earlier job built with ``ReviewIndex(spark, folder)``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, name))

    def search(self, queries: list[str], k: int = 10) -> DataFrame:
        """The ``k`` best reviews for each query; the order, case and repeats of its words don't matter."""
        totals = self._read("totals").first()
        asked = self.spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
        words = [tuple(r) for r in asked.select("query", F.explode(F.array_distinct(plain_words("query")))).collect()]
        wanted = self.spark.createDataFrame(words, "query string, word string")
        entries = self._read("entries").filter(F.col("word").isin(sorted({w for _, w in words})))
        found = entries.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
        rarity = F.log(1 + (totals["reviews"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals["length"])
        gain = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
        # Few rows: the words of the queries.
        hits = entries.join(F.broadcast(found), "word").join(F.broadcast(wanted), "word").withColumn("gain", gain)
        # Gains are added in a fixed order, so that equal reviews get equal scores.
        score = F.aggregate(F.array_sort(F.collect_list("gain")), F.lit(0.0), lambda a, b: a + b)
        scored = hits.groupBy("query", "part", "review").agg(F.round(score, 9).alias("rounded"), score.alias("score"))
        leading = scored.withColumn("place", F.rank().over(Window.partitionBy("query").orderBy(F.desc("rounded")))).filter(F.col("place") <= k)
        ties = [F.col(c).asc_nulls_last() for c in ("user_id", "asin", "timestamp", "text")]
        best = Window.partitionBy("query").orderBy(F.desc("rounded"), *ties)
        ranked = leading.join(self._read("reviews"), ["part", "review"]).withColumn("rank", F.row_number().over(best))
        return ranked.filter(F.col("rank") <= k).select("query", "rank", "score", "user_id", "asin", "timestamp", "text")
