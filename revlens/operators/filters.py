"""Row filters over review DataFrames.  All are plain predicates, so
Catalyst pushes them into the Parquet scan where the source allows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str, **derived) -> DataFrame:
    """Select ``cols`` and add ``derived`` columns (name -> Column)."""
    out = df.select(*cols) if cols else df
    return out.withColumns(derived) if derived else out


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("rating", "text", "verified_purchase")) -> DataFrame:
    """Drop rows with a NULL (or, for doubles, NaN) in any listed column."""
    return df.na.drop(how="any", subset=list(cols))


def require_not_null(df: DataFrame, cols: Sequence[str] = ("text", "rating")) -> DataFrame:
    """Keep rows where every listed column is non-NULL; NaN passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def verified_only(df: DataFrame) -> DataFrame:
    """Keep verified purchases; false and NULL flags go."""
    return df.filter(F.col("verified_purchase"))


def filter_reviews(
    df: DataFrame,
    rating: float = 5.0,
    pattern: str = ".*",
    rating_col: str = "rating",
    text_col: str = "text",
) -> DataFrame:
    """Rows whose rating equals ``rating`` and whose text is non-NULL and
    matches ``pattern`` anywhere.  The default pattern accepts any string,
    the empty one included."""
    text = F.col(text_col)
    cond = (F.col(rating_col) == F.lit(float(rating))) & text.isNotNull()
    if pattern not in (".*", ""):
        cond = cond & text.rlike(pattern)
    return df.filter(cond)
