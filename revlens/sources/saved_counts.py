"""Reading saved word-count records (one Python tuple literal per line,
such as ``('the', 12)``) back into a typed table without evaluating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import trim_token

# A whole record line: open parenthesis, a quote, the word (longest fit),
# a quote, comma, one space, ASCII digits, close parenthesis.
RECORD_PATTERN = r"""(?s)^\(['"](.*)['"], ([0-9]+)\)\z"""
# Escape pairs undone in the word, read left to right: \\ and \'.
ESCAPE_PAIR = r"""\\([\\'])"""


def parse_word_count_records(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """``keep`` columns plus ``word, trimmed_word, count`` for every well-formed record line.

    Malformed lines (not a tuple, a non-numeric count, truncated) are
    dropped; they never stop the job.
    """
    value = F.col(value_col)
    matched = lines.filter(value.rlike(RECORD_PATTERN))
    raw_word = F.regexp_extract(value, RECORD_PATTERN, 1)
    count = F.regexp_extract(value, RECORD_PATTERN, 2).try_cast("bigint")
    parsed = matched.select(
        *keep,
        F.regexp_replace(raw_word, ESCAPE_PAIR, "$1").alias("word"),
        count.alias("count"),
    )
    return parsed.filter(F.col("count").isNotNull()).select(
        *keep, "word", trim_token("word").alias("trimmed_word"), "count"
    )


def malformed_record_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row, ``malformed``: lines that are not a well-formed record, too large counts among them."""
    count = F.regexp_extract(value_col, RECORD_PATTERN, 2).try_cast("bigint")
    return lines.agg(F.count_if(count.isNull()).alias("malformed"))


def read_word_counts(spark, path: str) -> DataFrame:
    """Read every part file of a saved word-count folder into ``file_name, word, trimmed_word, count``."""
    lines = spark.read.text(path).withColumn("file_name", F.col("_metadata.file_path"))
    return parse_word_count_records(lines)
