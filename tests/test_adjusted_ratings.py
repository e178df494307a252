"""Adjusted product ratings against a dense solution of the same least squares."""

import numpy as np
import pytest

from revlens.operators.adjusted_ratings import adjusted_ratings
from revlens.plans.cleaning import cleaned_reviews
from revlens.plans.products import adjusted_product_ratings

SCHEMA = "parent_asin string, user_id string, rating double"


def dense(rows, weight):
    rows = [r for r in rows if None not in r]
    products, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = np.mean([r[2] for r in rows])
    left, right = np.zeros((len(rows), len(products) + len(users))), np.array([r[2] - mean for r in rows])
    for i, (product, user, _) in enumerate(rows):
        left[i, products.index(product)] = left[i, len(products) + users.index(user)] = 1
    offsets = np.linalg.solve(left.T @ left + weight * np.eye(left.shape[1]), left.T @ right)
    return {p: mean + offsets[i] for i, p in enumerate(products)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_all_reviews(spark, request, which):
    base = request.getfixturevalue(which)
    rows = [tuple(r) for r in cleaned_reviews(spark, base).select("parent_asin", "user_id", "rating").collect()]
    expected = dense(rows, 5)
    got = adjusted_product_ratings(spark, base).collect()
    assert {r.parent_asin for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        own = [x for p, u, x in rows if p == r.parent_asin and u is not None and x is not None]
        assert r.ratings == len(own) and r.avg_rating == pytest.approx(np.mean(own))
        assert r.adjusted_rating == pytest.approx(expected[r.parent_asin], abs=1e-8)


def test_heavy_reviewers_and_small_weight(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{int(p)}", f"u{int(u)}", float(x)) for p, u, x in zip(rng.zipf(1.5, 600) % 40, rng.zipf(1.5, 600) % 30, rng.integers(1, 6, 600))]
    rows += [(None, "u1", 1.0), ("p1", None, 1.0), ("p1", "u1", None)]
    got = {r.parent_asin: r.adjusted_rating for r in adjusted_ratings(spark.createDataFrame(rows, SCHEMA), 0.1).collect()}
    assert got == pytest.approx(dense(rows, 0.1), abs=1e-8)


def test_equal_ratings_and_no_reviews(spark):
    same = adjusted_ratings(spark.createDataFrame([("p", "u", 4.0), ("q", "u", 4.0)], SCHEMA)).collect()
    assert [r.adjusted_rating for r in same] == [4.0, 4.0]
    assert adjusted_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
