"""Data-quality operators: NULL/empty counts, exact copies, repeated
review keys and rule-failure counts.

Copies are found by a row fingerprint: the SHA-256 of the row's JSON form
(32 bytes), so the shuffles that find copies move fingerprints and a few
flags instead of whole rows with their review text.  Partial aggregation
folds copies inside each map task, so a row repeated millions of times is
one record per task by the time it is shuffled.  With 2^256 fingerprints a
collision between distinct rows is not a practical concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import word_count

# Review times below this instant (1996-01-01 UTC, in milliseconds) are
# taken as mistakes, for instance times stored in seconds.
EARLIEST_REVIEW_MILLIS = 820_454_400_000


def _stack(pairs: list[tuple[str, list[str]]], name_col: str, value_cols: list[str]) -> str:
    """SQL ``stack`` expression turning one wide row into named rows."""
    args = ", ".join(f"'{name}', {', '.join(cols)}" for name, cols in pairs)
    return f"stack({len(pairs)}, {args}) AS ({name_col}, {', '.join(value_cols)})"


def column_null_counts(df: DataFrame) -> DataFrame:
    """``column_name, rows, null_count, empty_count`` for every column of ``df``.

    Empty means the empty string for string columns and the empty array for
    array columns; other types never count as empty.  One aggregate pass.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    pairs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(field.dataType, T.StringType):
            empty = F.count_if(c == F.lit(""))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType)):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"__e{i}"))
        pairs.append((field.name.replace("'", "\\'"), [f"__n{i}", f"__e{i}"]))
    wide = df.agg(*aggs)
    stacked = wide.selectExpr("__rows", _stack(pairs, "column_name", ["null_count", "empty_count"]))
    return stacked.select(
        "column_name",
        F.col("__rows").alias("rows"),
        F.col("null_count").cast("bigint"),
        F.col("empty_count").cast("bigint"),
    )


def row_fingerprint(df: DataFrame):
    """32-byte fingerprint of a whole row: SHA-256 of its JSON form.

    Doubles are normalised first (``x + 0.0`` turns -0.0 into 0.0) so the
    fingerprint agrees with Spark's grouping equality; NULL fields are
    omitted by ``to_json`` and the field names keep the encoding unambiguous.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        cols.append(c.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))


def row_copies(df: DataFrame) -> DataFrame:
    """Every distinct row of ``df`` with ``copies``, the number of times it occurs
    (NULL equals NULL, arrays compared element by element)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of copies: one scan and one shuffle."""
    return row_copies(df).filter(F.col("copies") > 1)


def repeated_keys(df: DataFrame, keys: tuple[str, ...] = ("user_id", "asin", "timestamp")) -> DataFrame:
    """Keys carried by at least two distinct row versions.

    ``rows`` counts all rows of the key, ``versions`` its distinct rows and
    ``max_helpful_vote`` the largest non-NULL helpful vote.  Rows with a
    NULL key part are left out.
    """
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    versions = keyed.groupBy(*keys, row_fingerprint(df).alias("__fp")).agg(
        F.count(F.lit(1)).alias("copies"), F.max("helpful_vote").alias("helpful_vote")
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.max("helpful_vote").alias("max_helpful_vote"),
        )
        .filter(F.col("versions") >= 2)
    )


def _out_of_range(rating):
    return rating.isNotNull() & ~rating.isin(1.0, 2.0, 3.0, 4.0, 5.0)


QUALITY_RULES = [
    "null_parent_asin",
    "null_user_id",
    "null_rating",
    "rating_out_of_range",
    "null_text",
    "no_words",
    "null_timestamp",
    "timestamp_before_1996",
    "null_verified",
    "repeated_row",
]


def quality_report(reviews: DataFrame) -> DataFrame:
    """``rule, failing``: rows breaking each validity rule (all rules always listed).

    Each row is reduced to its fingerprint and nine rule flags; one shuffle
    on the fingerprint forms the distinct rows, and a final one-row
    aggregate sums copy counts per rule (copies fail alike).
    """
    rating, text, ts = F.col("rating"), F.col("text"), F.col("timestamp")
    flags = {
        "null_parent_asin": F.col("parent_asin").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "null_rating": rating.isNull(),
        "rating_out_of_range": _out_of_range(rating),
        "null_text": text.isNull(),
        "no_words": text.isNotNull() & (word_count(text) == 0),
        "null_timestamp": ts.isNull(),
        "timestamp_before_1996": F.coalesce(ts < F.lit(EARLIEST_REVIEW_MILLIS), F.lit(False)),
        "null_verified": F.col("verified_purchase").isNull(),
    }
    slim = reviews.select(row_fingerprint(reviews).alias("__fp"), *[cond.alias(name) for name, cond in flags.items()])
    groups = slim.groupBy("__fp").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(name).alias(name) for name in flags]
    )
    c = F.col("copies")

    def failing(name):
        return F.coalesce(F.sum(F.when(F.col(name), c)), F.lit(0)).cast("bigint").alias(name)

    wide = groups.agg(
        *[failing(name) for name in flags],
        (F.coalesce(F.sum(c), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_row"),
    )
    return wide.selectExpr(_stack([(r, [r]) for r in QUALITY_RULES], "rule", ["failing"]))
