"""Product recommendations learned from the order in which reviewers come to products.

The model counts how often two products follow each other closely in a
reviewer's history.  A product's score for a reviewer is the chance that it
follows theirs, smoothed towards its share of all reviewers: products that were
seen rarely say little, and a reviewer without useful history gets the favourites.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Products further apart in a reviewer's history aren't linked; the work stays linear in the reviews.
REACH = 3
#: Linked products kept for each product, the strongest first.
LINKS = 50
#: Weight of the overall shares, as a number of links.
SMOOTHING = 100.0


@dataclass
class ProductLinks:
    """A fitted model: ``links`` (parent_asin, prior, linked) and ``shares`` (parent_asin, share)."""

    links: DataFrame
    shares: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.links.write.parquet(os.path.join(path, "links"))
        self.shares.write.parquet(os.path.join(path, "shares"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProductLinks":
        return cls(spark.read.parquet(os.path.join(path, "links")), spark.read.parquet(os.path.join(path, "shares")))


def histories(reviews: DataFrame) -> DataFrame:
    """``user_id, parent_asin, first_time, held_out``: each product of each reviewer once.

    Held out is the product that a reviewer of two or more came to last.  A
    product without any time counts as the earliest; ties go to the greatest id.
    """
    known = reviews.select("user_id", "parent_asin", "timestamp").dropna(subset=["user_id", "parent_asin"])
    products = known.groupBy("user_id", "parent_asin").agg(F.min("timestamp").alias("first_time"))
    reviewer = Window.partitionBy("user_id")
    latest = reviewer.orderBy(F.col("first_time").desc_nulls_last(), F.col("parent_asin").desc())
    last_of_several = (F.row_number().over(latest) == 1) & (F.count(F.lit(1)).over(reviewer) > 1)
    return products.withColumn("held_out", last_of_several)


def learn_links(learned: DataFrame) -> ProductLinks:
    """Fit the model to rows of ``user_id, parent_asin, first_time``, one for each product of a reviewer."""
    in_order = Window.partitionBy("user_id").orderBy(F.col("first_time").asc_nulls_first(), "parent_asin")
    following = F.array_compact(F.array(*[F.lead("parent_asin", i).over(in_order) for i in range(1, REACH + 1)]))
    ahead = learned.select("parent_asin", following.alias("following")).select(
        "parent_asin", F.explode("following").alias("other")
    )
    both_ways = ahead.union(ahead.select("other", "parent_asin"))
    counts = both_ways.groupBy("parent_asin", "other").agg(F.count(F.lit(1)).alias("n"))
    weight = counts.groupBy("parent_asin").agg(F.sum("n").alias("total"))

    strongest = Window.partitionBy("parent_asin").orderBy(F.desc("n"), "other")
    kept = counts.withColumn("place", F.row_number().over(strongest)).filter(F.col("place") <= LINKS)
    reviewers = learned.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("reviewers"))
    total = learned.agg(F.count(F.lit(1)).alias("pairs"))
    shares = reviewers.join(F.broadcast(total)).select("parent_asin", (F.col("reviewers") / F.col("pairs")).alias("share"))
    links = (
        kept.join(shares.withColumnRenamed("parent_asin", "other"), "other")
        .join(weight, "parent_asin")
        .groupBy("parent_asin")
        .agg(
            F.first(SMOOTHING / (F.col("total") + SMOOTHING)).alias("prior"),
            F.collect_list(
                F.struct(F.col("other").alias("parent_asin"), (F.col("n") / (F.col("total") + SMOOTHING)).alias("chance"), "share")
            ).alias("linked"),
        )
    )
    return ProductLinks(links, shares)


def recommend(model: ProductLinks, known: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, parent_asin``: the ``k`` best products for each reviewer, none of those in ``known``.

    ``known`` holds each product of a reviewer once.  Candidates are the products
    linked to theirs and as many favourites as they know products, plus ``k``: a
    product outside both scores no higher, so none better is missed, and a list is
    short only when the model has no more products.
    """
    with_links = known.select("user_id", "parent_asin").join(model.links, "parent_asin", "left")
    reviewers = with_links.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("known"), F.sum(F.coalesce("prior", F.lit(1.0))).alias("prior")
    )
    most_known = reviewers.agg(F.max("known")).first()[0] or 0
    by_share = Window.orderBy(F.desc("share"), "parent_asin")
    # No list needs more favourites than its reviewer's products and k, so the ranking stays that short.
    favourites = model.shares.orderBy(F.desc("share"), "parent_asin").limit(most_known + k)
    favourites = favourites.withColumn("place", F.row_number().over(by_share))

    nothing, no_prior = F.lit(0.0), F.lit(None).cast("double").alias("prior")
    one = lambda share: F.array(F.struct("parent_asin", nothing.alias("chance"), share.alias("share"))).alias("linked")
    from_links = with_links.select("user_id", "linked", no_prior, F.lit(False).alias("known"))
    from_favourites = (
        reviewers.select("user_id", "prior", F.explode(F.sequence(F.lit(1), (F.col("known") + k).cast("int"))).alias("place"))
        .join(favourites, "place")
        .select("user_id", one(F.col("share")), "prior", F.lit(False).alias("known"))
    )
    own = known.select("user_id", one(nothing), no_prior, F.lit(True).alias("known"))
    candidates = (
        from_links.unionByName(from_favourites).unionByName(own)
        # Moved while a product's links are still one row; a reviewer's candidates then stay together up to the ranking.
        .repartition("user_id")
        .select("user_id", "prior", "known", F.inline("linked"))
        .groupBy("user_id", "parent_asin")
        .agg(F.sum("chance").alias("chance"), F.max("share").alias("share"), F.max("prior").alias("prior"), F.max("known").alias("known"))
    )
    reviewer = Window.partitionBy("user_id")
    score = F.col("chance") + F.max("prior").over(reviewer) * F.col("share")
    best = reviewer.orderBy(F.desc("score"), "parent_asin")
    ranked = candidates.withColumn("score", score).filter(~F.col("known")).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("user_id", "rank", "parent_asin")


def found_share(recommended: DataFrame, held_out: DataFrame) -> float | None:
    """Share of the held-out products that were recommended to their reviewers; None without any."""
    found = held_out.select("user_id", "parent_asin").join(
        recommended.select("user_id", "parent_asin", F.lit(1).alias("hit")), ["user_id", "parent_asin"], "left"
    )
    return found.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
