"""Cleaned reviews, reviewer overlap and product recommendations."""

import os
import re

import pytest

from revlens.operators import cleaning, recommend
from revlens.plans import cleaning as cleaning_jobs
from revlens.schema import REVIEW_SCHEMA


def test_cleaning_twice_changes_nothing(spark, odd, scratch_dir):
    cleaning_jobs.write_cleaned_reviews(spark, odd, scratch_dir)
    once = spark.read.parquet(os.path.join(scratch_dir, "reviews"))
    again = cleaning.cleaned_reviews(once)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
    reasons = {r.reason for r in spark.read.parquet(os.path.join(scratch_dir, "rejected")).collect()}
    assert reasons == {"rating_out_of_range", "timestamp_before_1996"} or reasons == {"rating_out_of_range"}


def test_seconds_become_milliseconds_and_impossible_values_go(spark):
    def row(rating, timestamp, votes=0, user="U"):
        return ("A", votes, None, "P", rating, None, timestamp, None, user, None)

    rows = [row(5.0, 820454400), row(5.0, 820454400000, votes=2), row(4.5, 820454400000), row(float("nan"), None),
            row(None, 820454399), row(None, -(2**63)), row(1.0, None), row(1.0, None), row(2.0, None, user=None)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    kept = [(r.rating, r.timestamp, r.helpful_vote) for r in cleaning.cleaned_reviews(df).collect()]
    assert sorted(kept, key=repr) == [(1.0, None, 0), (2.0, None, 0), (5.0, 820454400000, 2)]
    assert cleaning.rejected_reviews(df).count() == 4


def test_linked_products_come_before_favourites(spark):
    """Readers of A go on to B, whatever everybody else reviews."""
    rows = [(f"u{i}", p, t) for i in range(60) for t, p in enumerate("AB")]
    rows += [(f"v{i}", p, t) for i in range(90) for t, p in enumerate("CD")] + [("new", "A", 0)]
    learned = spark.createDataFrame(rows, "user_id string, parent_asin string, first_time long")
    got = recommend.recommend(recommend.learn_links(learned), learned.filter("user_id = 'new'"), k=10)
    assert [r.parent_asin for r in got.orderBy("rank").collect()] == ["B", "C", "D"]


def test_candidates_are_shuffled_once(spark):
    # Every product of a reviewer brings up to LINKS candidates, so moving them takes most of the shuffled bytes.
    rows = [(f"u{i % 7}", f"p{i % 5}", i) for i in range(35)]
    known = spark.createDataFrame(rows, "user_id string, parent_asin string, first_time long")
    plan = recommend.recommend(recommend.learn_links(known), known)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\d+, parent_asin#\d+", plan)
