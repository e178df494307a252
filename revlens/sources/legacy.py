"""The older review layout and its conversion to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.schema import IMAGE_STRUCT


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Older-layout rows in the current review layout, one row per input row.

    Votes lose their thousands commas and become integers (NULL when not a
    plain integer); review times go from seconds to milliseconds; the older
    layout has no parent product and no media, so both are NULL.
    """
    votes = F.regexp_replace(F.col("vote"), ",", "")
    helpful = F.when(votes.rlike(r"^[0-9]+$"), votes.try_cast("bigint"))
    return legacy.select(
        F.col("asin"),
        helpful.alias("helpful_vote"),
        F.lit(None).cast(T.ArrayType(IMAGE_STRUCT)).alias("images"),
        F.lit(None).cast("string").alias("parent_asin"),
        F.col("overall").alias("rating"),
        F.col("reviewText").alias("text"),
        F.try_multiply(F.col("unixReviewTime"), F.lit(1000)).alias("timestamp"),
        F.col("summary").alias("title"),
        F.col("reviewerID").alias("user_id"),
        F.col("verified").alias("verified_purchase"),
    )
