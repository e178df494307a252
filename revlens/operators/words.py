"""Word-frequency operators over review text and raw lines.

Words are produced JVM-side by a regular expression (no Python workers),
exploded, and counted with a hash aggregate.  The aggregate combines
counts inside each map task before the shuffle, so very frequent words
(``the``) are reduced to one row per task before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import lowercase_words, word_count
from revlens.operators.topk import top_k


def exploded_words(df: DataFrame, col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per lower-cased word occurrence in ``col`` (NULL and blank text add nothing)."""
    return df.select(*keep, F.explode(lowercase_words(col)).alias("word"))


def word_frequencies(df: DataFrame, col: str = "text") -> DataFrame:
    """``word, count``: occurrences of every lower-cased word of ``col``."""
    return exploded_words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent words; ties by word ascending (code-point order)."""
    return top_k(counts, [F.col(count_col).desc(), F.col(word_col).asc()], k)


def total_word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """One row: ``total_word_count``, the number of words over all rows."""
    return df.agg(F.coalesce(F.sum(word_count(col)), F.lit(0)).cast("bigint").alias("total_word_count"))


def corpus_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, count`` over raw text lines, whatever they hold (JSON syntax included)."""
    return word_frequencies(lines, col)


def corpus_top_words(records: DataFrame, k: int = 100, merge: bool = False) -> DataFrame:
    """``Word, Count``: the k largest saved word-count records after trimming.

    ``records`` has ``word, trimmed_word, count``.  Without ``merge`` records
    that trim to the same word stay separate rows (ties: trimmed word, then
    untrimmed word); with ``merge`` their counts are added first.
    """
    if merge:
        merged = records.groupBy(F.col("trimmed_word").alias("Word")).agg(F.sum("count").cast("bigint").alias("Count"))
        return top_k(merged, [F.col("Count").desc(), F.col("Word").asc()], k)
    ranked = top_k(records, [F.col("count").desc(), F.col("trimmed_word").asc(), F.col("word").asc()], k)
    return ranked.select(F.col("trimmed_word").alias("Word"), F.col("count").alias("Count"))
