"""Comparing reviews that were collected in two layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ("user_id", "asin", "review_date")


def held_by_both(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Identities found on both sides, with each side's rows and whether a rating or a text agrees.

    Both sides are grouped before they are joined.  Texts are compared by their
    SHA-256, so that the shuffle doesn't move them.
    """

    def grouped(side: DataFrame, name: str) -> DataFrame:
        whole = side.filter(" AND ".join(f"{key} IS NOT NULL" for key in IDENTITY))
        return whole.groupBy(*IDENTITY).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"),
            F.collect_set("rating").alias(f"{name}_ratings"),
            F.collect_set(F.sha2("text", 256)).alias(f"{name}_texts"),
        )

    same = lambda what: F.coalesce(F.arrays_overlap(f"current_{what}", f"legacy_{what}"), F.lit(False))
    return grouped(current, "current").join(grouped(legacy, "legacy"), list(IDENTITY)).select(
        *IDENTITY, "current_rows", "legacy_rows", same("ratings").alias("same_rating"), same("texts").alias("same_text")
    )
