"""Jobs over saved word-count output and over raw landed lines: the raw
word count (saved as tuple records) and the top-100 reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.text import trim_token
from revlens.operators import words
from revlens.plans.sql_text import words_sql
from revlens.sources.saved_counts import parse_word_count_records
from revlens.sources.tables import read_review_lines, read_word_count_records


def saved_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed saved record as ``file_name, word, trimmed_word, count``."""
    return parse_word_count_records(read_word_count_records(spark, base_dir))


_RECORD_RE = r"""^\((['"])(.*)(['"]), ([0-9]+)\)$""".replace("'", "''")
_PARSED_SQL = f"""
SELECT file_name,
       regexp_replace(regexp_extract(value, '{_RECORD_RE}', 2), '\\\\([\\\\''])', '\\1', 'g') AS word,
       regexp_extract(value, '{_RECORD_RE}', 4)::BIGINT AS count
FROM word_count_records WHERE regexp_full_match(value, '{_RECORD_RE}', 's')
"""

SAVED_WORD_COUNTS_SQL = f"""
SELECT file_name, word, trim(word, '''", ') AS trimmed_word, count FROM ({_PARSED_SQL})
"""


def _top_records(records: DataFrame, k: int) -> DataFrame:
    """Top k records by count, ties by trimmed word then untrimmed word; columns ``Word, Count``."""
    return words.corpus_top_words(records, k)


def saved_counts_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent saved records after trimming, records not regrouped."""
    return _top_records(saved_word_counts(spark, base_dir), k)


SAVED_COUNTS_TOP_WORDS_SQL = f"""
SELECT trim(word, '''", ') AS Word, count AS Count FROM ({_PARSED_SQL})
ORDER BY Count DESC, Word ASC, word ASC LIMIT 100
"""


def saved_counts_top_words_merged(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent trimmed words, records that trim alike added together."""
    return words.corpus_top_words(saved_word_counts(spark, base_dir), k, merge=True)


SAVED_COUNTS_TOP_WORDS_MERGED_SQL = f"""
SELECT trim(word, '''", ') AS Word, sum(count)::BIGINT AS Count FROM ({_PARSED_SQL})
GROUP BY 1 ORDER BY Count DESC, Word ASC LIMIT 100
"""


def raw_line_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word frequencies over the raw landed lines, JSON syntax included.

    Save the result with :func:`revlens.sources.files.write_tuple_records`.
    """
    return words.word_frequencies(read_review_lines(spark, base_dir), col="value")


RAW_LINE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({words_sql('value')}) AS word FROM review_lines) GROUP BY word
"""


def raw_line_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent raw-line words after trimming, trimmed words not regrouped."""
    counts = raw_line_word_count(spark, base_dir).withColumn("trimmed_word", trim_token("word"))
    return _top_records(counts, k)


RAW_LINE_TOP_WORDS_SQL = f"""
SELECT trim(word, '''", ') AS Word, count(*)::BIGINT AS Count
FROM (SELECT unnest({words_sql('value')}) AS word FROM review_lines)
GROUP BY word ORDER BY Count DESC, Word ASC, word ASC LIMIT 100
"""
