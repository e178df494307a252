"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are projected to a few dimensions by a Gaussian matrix, which keeps the
ratio of squared projected to true distance chi-square distributed.  Each block
of vectors is indexed by a kd-tree of its projections.  A query takes the tree's
leaves in the order of projected distance and verifies their vectors, until the
chi-square test says that a nearer neighbour is unlikely to lie further on.

Inner products become distances by one more coordinate, which lifts all
vectors to the largest norm.  Vectors that are null, zero or hold null or
non-finite components take no part, neither as query nor as candidate.  Only
vectors of equal length are compared.  Of repeated ids one row counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions (even), and the confidence at which a search stops.
DIMENSIONS = 8
CONFIDENCE = 0.95
LEAF = 512
#: Vectors and queries that one task compares.
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 1024
SEED = 29


def chi_square(x: float, dimensions: int) -> float:
    """Cumulative chi-square distribution for an even number of dimensions."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, dimensions // 2):
        term = term * half / i
        total = total + term
    return 1 - math.exp(-half) * total


def chi_square_limit(confidence: float, dimensions: int) -> float:
    """The value that a chi-square variable stays below with the given probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < confidence else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves: halves at the median of the widest dimension."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = np.argmax(own.max(axis=0) - own.min(axis=0))
        order = rows[np.argsort(own[:, axis], kind="stable")]
        open_nodes += [order[: len(order) // 2], order[len(order) // 2 :]]
    return leaves


def search_block(query_ids, queries, ids, vectors, k: int, top_norm: float) -> Iterator[tuple]:
    """(query, neighbour, inner product) of each query's ``k`` best in one block."""
    lift = np.sqrt(np.maximum(0, top_norm**2 - (vectors**2).sum(axis=1)))
    matrix = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    points = np.column_stack([vectors, lift]) @ matrix
    leaves = kd_leaves(points, LEAF)
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    # Each leaf's rows lie together, so that a leaf is read as one slice.
    ends = np.cumsum([len(rows) for rows in leaves])
    starts = np.append(0, ends[:-1])
    order = np.concatenate(leaves)
    ids, vectors = ids[order], vectors[order]
    limit = chi_square_limit(CONFIDENCE, DIMENSIONS)
    norms = np.sqrt((queries**2).sum(axis=1))
    projected = (queries * (top_norm / norms)[:, None]) @ matrix[:-1]
    for query_id, query, norm, point in zip(query_ids, queries, norms, projected):
        gap = (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)
        best_ids, best, worst, reach = np.zeros(0, dtype=ids.dtype), np.zeros(0), -np.inf, np.inf
        nearest_first = np.argsort(gap, kind="stable")
        for leaf, distance in zip(nearest_first.tolist(), gap[nearest_first].tolist()):
            if distance > 0 and distance >= limit * reach:
                break
            part = slice(starts[leaf], ends[leaf])
            rough = vectors[part] @ query
            rows = starts[leaf] + np.flatnonzero(rough >= worst - 1e-9 * top_norm * norm)
            rows = rows[ids[rows] != query_id]
            if not len(rows):
                continue
            # Summed row by row, so that equal vectors have equal scores wherever they lie.
            best = np.append(best, (vectors[rows] * query).sum(axis=1))
            best_ids = np.append(best_ids, ids[rows])
            kept = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[kept], best_ids[kept]
            if len(best) == k:
                worst = best[-1]
                reach = max(0.0, 2 * top_norm**2 - 2 * worst * top_norm / norm)
        yield from zip([query_id] * len(best), best_ids, best)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` largest inner products.

    Queries and vectors meet in blocks of bounded size.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).dropDuplicates(["id"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, queries, top_norm = rows.agg(F.count("*"), F.count_if("is_query"), F.max(norm)).first()
    blocks, parts = max(1, math.ceil(count / BLOCK_ROWS)), max(1, math.ceil((queries or 0) / BLOCK_QUERIES))
    sized = rows.withColumn("length", F.size("vector"))
    deal = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = sized.select("id", "vector", "length", deal(blocks, 0).alias("block"), every(parts).alias("part"))
    asked = sized.where("is_query").select("id", "vector", "length", every(blocks).alias("block"), deal(parts, 1).alias("part"))

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            found = list(search_block(queries["id"].to_numpy(), np.stack(queries["vector"]), block["id"].to_numpy(), np.stack(block["vector"]), k, top_norm))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["length", "block", "part"]
    found = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
