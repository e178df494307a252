"""Evaluation metrics computed as distributed DataFrame plans.

``roc_auc`` is the exact area under the ROC curve: the probability that a
random positive outscores a random negative, ties counting one half.  Rows
are first folded to one row per distinct score (so repeated scores never
crowd a task) and dealt to fixed score buckets.  The running count of
negatives below each score is a running sum inside its bucket plus the totals
of the lower buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roc_auc(
    scored: DataFrame,
    label_col: str = "label",
    score_col: str = "probability",
    by: Sequence[str] = (),
    buckets: int = 1000,
) -> DataFrame:
    """``*by, rows, positives, auc`` (auc NULL when a group lacks either class).

    NULL is a group like any other.  ``buckets`` is the number of buckets for
    scores between 0 and 1; a row's bucket depends on its score alone.
    """
    by = list(by)
    label = F.col(label_col)
    per_score = scored.groupBy(*by, F.col(score_col).alias("__s")).agg(
        F.count_if(label == F.lit(1)).alias("__pos"), F.count_if(label != F.lit(1)).alias("__neg")
    )
    local = per_score.withColumn("__bucket", F.floor(F.col("__s") * buckets))
    below = Window.partitionBy("__bucket", *by).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = local.withColumn("__below", F.coalesce(F.sum("__neg").over(below), F.lit(0)))
    totals = local.groupBy("__bucket", *by).agg(F.sum("__neg").alias("__bucket_neg"))
    lower = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"__o_{c}") for c in ["__bucket", *by]],
        F.coalesce(F.sum("__bucket_neg").over(lower), F.lit(0)).alias("__offset"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in ["__bucket", *by]]
    joined = ranked.join(offsets, same)
    wins = F.col("__pos") * (F.col("__offset") + F.col("__below") + F.col("__neg") * F.lit(0.5))
    agg = joined.groupBy(*by).agg(
        F.sum(F.col("__pos") + F.col("__neg")).cast("bigint").alias("rows"),
        F.sum("__pos").cast("bigint").alias("positives"),
        F.sum("__neg").cast("bigint").alias("__negatives"),
        F.sum(wins).alias("__wins"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("__negatives") > 0),
        F.col("__wins") / (F.col("positives").cast("double") * F.col("__negatives").cast("double")),
    )
    return agg.select(*by, "rows", "positives", auc.alias("auc"))


def rmse(scored: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """One row, ``rmse``: root mean squared error of the predictions."""
    err = F.col(label_col) - F.col(prediction_col)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))
