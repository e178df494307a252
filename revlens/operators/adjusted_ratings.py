"""Product ratings freed of generous and harsh reviewers, by regularised least squares.

Every product and every reviewer has an offset from the mean of all ratings.
The offsets together make the squared errors plus the weighted squared offsets
smallest.  Reviewers' offsets follow from those of their products, so only the
products' equations are solved, by conjugate gradients.  Each step is two joins
and two grouped sums over the reviewers who rated several products; the others
only add to their product's own term.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.tables import new_shared_folder, stored

#: Largest error that the solution may have in any offset.
PRECISION = 1e-9


def adjusted_ratings(reviews: DataFrame, weight: float = 5.0, precision: float = PRECISION) -> DataFrame:
    """``parent_asin, ratings, avg_rating, adjusted_rating`` of every product with rated reviews of known reviewers.

    A larger ``weight`` draws products and reviewers with few ratings closer to the mean.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")
    folder = new_shared_folder(reviews.sparkSession, "adjusted-ratings")
    rated = reviews.filter(F.col("parent_asin").isNotNull() & F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    pairs = stored(rated.groupBy("user_id", "parent_asin").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), folder, "pairs")
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    above = F.col("total") - F.col("n") * F.lit(mean)
    users = pairs.groupBy("user_id").agg((F.sum("n") + F.lit(weight)).alias("pull"), F.sum(above).alias("user_above"), F.count(F.lit(1)).alias("products"))
    known = stored(pairs.join(users, "user_id"), folder, "known")
    links = known.filter("products > 1").select("user_id", "parent_asin", "n", "pull")
    # ``own``: what a product's offset weighs in its equation through itself and reviewers of nothing else.
    # ``scale``: the same through all its reviewers, to bring the equations to one size.
    through_itself = F.col("n") * F.col("n") / F.col("pull")
    products = known.groupBy("parent_asin").agg(
        F.sum("n").alias("ratings"),
        F.sum("total").alias("total"),
        (F.sum("n") + F.lit(weight) - F.sum(F.when(F.col("products") == 1, through_itself).otherwise(0.0))).alias("own"),
        (F.sum("n") + F.lit(weight) - F.sum(through_itself)).alias("scale"),
        F.sum(above - F.col("n") * F.col("user_above") / F.col("pull")).alias("rest"),
    )
    state = products.withColumns({"offset": F.lit(0.0), "way": F.col("rest") / F.col("scale")})
    for step in itertools.count():
        state = stored(_with_effect(state, links), folder, f"step-{step}")
        rest, effect, scale = F.col("rest"), F.col("effect"), F.col("scale")
        sums = state.agg(
            F.sum(rest * rest).alias("left"), F.sum(rest * rest / scale).alias("rr"), F.sum(F.col("way") * effect).alias("we"),
            F.sum(rest * effect / scale).alias("re"), F.sum(effect * effect / scale).alias("ee"),
        ).first()
        # The equations stretch every error at least by the weight.
        if not sums.left or math.sqrt(sums.left) <= precision * weight:
            break
        length = sums.rr / sums.we
        turn = max(0.0, 1 - 2 * length * sums.re / sums.rr + length * length * sums.ee / sums.rr)
        after = rest - F.lit(length) * effect
        state = state.select(
            "parent_asin", "ratings", "total", "own", "scale", after.alias("rest"),
            (F.col("offset") + F.lit(length) * F.col("way")).alias("offset"), (after / scale + F.lit(turn) * F.col("way")).alias("way"),
        )
    return state.select(
        "parent_asin", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"), (F.lit(mean) + F.col("offset")).alias("adjusted_rating")
    )


def _with_effect(state: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``effect``: what a step along ``way`` changes in each product's equation."""
    moved = links.join(state.select("parent_asin", "way"), "parent_asin")
    by_user = moved.groupBy("user_id").agg(F.sum(F.col("n") * F.col("way") / F.col("pull")).alias("moved"))
    by_product = links.join(by_user, "user_id").groupBy("parent_asin").agg(F.sum(F.col("n") * F.col("moved")).alias("moved"))
    effect = F.col("own") * F.col("way") - F.coalesce("moved", F.lit(0.0))
    return state.join(by_product, "parent_asin", "left").withColumn("effect", effect).drop("moved")
