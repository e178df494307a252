"""Connected components of a graph given as edges, by contraction towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has node and root, in any order.  In every round, what a node is
    linked to is linked to the smallest of them instead, and each link goes on to
    where its end points.  The rounds needed grow with the logarithm of the longest path.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    ordered = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    links = stored(ordered.where("node > root").distinct())
    before = state(links)
    while True:
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        starred = links.join(lowest, "node").select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
        ends = lowest.select(F.col("node").alias("root"), F.col("low").alias("further"))
        links = stored(starred.join(ends, "root", "left").select("node", F.coalesce("further", "root").alias("root")).where("node <> root").distinct())
        if (after := state(links)) == before:
            return links
        before = after
