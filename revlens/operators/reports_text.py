"""Labelled text reports built from one-row profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_TITLE = "JSON lines file profile"
REPORT_RULE = "-" * 33


def profile_report_lines(profile: DataFrame) -> DataFrame:
    """Report lines (``value``, in order) of a ``row_count, column_count,
    column_names, schema_text`` profile: title, rule, row count, column
    count, column names, schema."""
    names = F.concat(F.lit("["), F.array_join(F.transform("column_names", lambda n: F.concat(F.lit("'"), n, F.lit("'"))), ", "), F.lit("]"))
    lines = F.array(
        F.lit(REPORT_TITLE),
        F.lit(REPORT_RULE),
        F.concat(F.lit("Total rows: "), F.col("row_count").cast("string")),
        F.concat(F.lit("Column count: "), F.col("column_count").cast("string")),
        F.concat(F.lit("Column names: "), names),
        F.lit("Schema:"),
        F.col("schema_text"),
    )
    return profile.select(F.posexplode(lines).alias("pos", "value")).coalesce(1).orderBy("pos").select("value")


def dataset_report(df: DataFrame) -> DataFrame:
    """Report lines profiling ``df``: title, rule, row count, column count, names, schema."""
    from revlens.operators.reports import profile_table

    return profile_report_lines(profile_table(df))
