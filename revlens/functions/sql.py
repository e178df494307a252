"""SQL registration: makes the library's column functions callable from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from revlens.functions.text import WHITESPACE_CHARACTERS


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal spelling every character as a \\uXXXX escape."""
    return "'" + "".join(f"\\u{ord(c):04x}" for c in text) + "'"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``word_count(text)`` as a temporary SQL function.

    The body is the same expression as :func:`revlens.functions.text.word_count`
    (white space translated to spaces, a literal split, empty pieces
    dropped), so it runs inside whole-stage code generation with no Python
    worker, on any table of the session.
    """
    spaces = _sql_literal(" " * len(WHITESPACE_CHARACTERS))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION word_count(text STRING) RETURNS BIGINT RETURN "
        f"CAST(coalesce(array_size(filter(split(translate(text, {_sql_literal(WHITESPACE_CHARACTERS)}, {spaces}), ' ', -1), "
        "w -> w != '')), 0) AS BIGINT)"
    )
