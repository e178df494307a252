"""Models against solutions worked out apart from Spark, on a made-up table of reviews with few words."""

import collections
import math
import os
import random

import numpy as np
import pytest

from revlens.operators import features
from revlens.plans import models
from revlens.schema import REVIEW_SCHEMA
from revlens.sources import files
from tests.test_models import bucket

WORDS = ["sturdy", "cable", "noise", "screen", "refund"]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Folder with a reviews table, and its rows; every word is missing from some reviews."""
    rng = random.Random(11)
    rows = []
    for i in range(400):
        words = [w for w in WORDS for _ in range(rng.choice([0, 0, 1, 2, 3]))] or ["cable"]
        rng.shuffle(words)
        rating = float(min(5, max(1, round(3 + words.count("sturdy") - words.count("refund") + rng.gauss(0, 1)))))
        rows.append((f"A{i}", 0, None, f"P{i % 7}", rating, " ".join(words), 1_600_000_000_000 + i, None, f"U{i}", True))
    folder = str(tmp_path_factory.mktemp("made-up"))
    table = spark.createDataFrame(rows, REVIEW_SCHEMA)
    table.write.parquet(os.path.join(folder, "reviews.parquet"))
    return folder, [dict(zip(table.columns, r)) for r in rows]


def weighted_counts(rows, basis):
    """Each row's term counts times ln((N + 1) / (df + 1)) over ``basis``, and those weights."""
    idf = np.array([math.log((len(basis) + 1) / (sum(w in r["text"].split() for r in basis) + 1)) for w in WORDS])
    return np.array([[r["text"].split().count(w) for w in WORDS] for r in rows]) * idf, idf


def least_squares(x, y):
    return np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), y, rcond=None)[0]


def test_weighted_vectors(spark, made_up):
    _, rows = made_up
    df = spark.createDataFrame([(i, r["text"]) for i, r in enumerate(rows)], "i int, text string")
    pipeline = features.fit_text_pipeline(df, idf=True)
    terms = pipeline.stages[2].vocabulary
    expected, _ = weighted_counts(rows, rows)
    for r in pipeline.transform(df).collect():
        assert dict(zip(terms, r.features.toArray())) == pytest.approx(dict(zip(WORDS, expected[r.i])))


def test_rating_weights_are_the_least_squares_solution(spark, made_up):
    folder, rows = made_up
    train = [r for r in rows if bucket(r) < 80]
    x, idf = weighted_counts(train, train)
    expected = least_squares(x, [r["rating"] for r in train])
    got = {r.term: r for r in models.rating_model_weights(spark, folder).collect()}
    assert {t: r.weight for t, r in got.items()} == pytest.approx(dict(zip([*WORDS, None], expected)), abs=1e-6)
    assert [got[w].idf for w in WORDS] == pytest.approx(list(idf))


@pytest.mark.parametrize("job, fitted_on_all", [(models.rating_regression, False), (models.rating_regression_reference_order, True)])
def test_held_out_ratings_follow_the_known_solution(spark, made_up, job, fitted_on_all):
    folder, rows = made_up
    train, test = [r for r in rows if bucket(r) < 80], [r for r in rows if bucket(r) >= 80]
    basis = rows if fitted_on_all else train
    weights = least_squares(weighted_counts(train, basis)[0], [r["rating"] for r in train])
    predicted = weighted_counts(test, basis)[0] @ weights[:-1] + weights[-1]
    got = sorted((r.rating, r.prediction) for r in job(spark, folder).collect())
    for one, other in zip(got, sorted(zip([r["rating"] for r in test], predicted)), strict=True):
        assert one == pytest.approx(other, abs=1e-6)


def test_sentiment_weights_are_where_the_penalised_loss_is_flat(spark, made_up):
    folder, rows = made_up
    train = [r for r in rows if bucket(r) < 80]
    x = np.array([[r["text"].split().count(w) for w in WORDS] for r in train], float)
    y = np.array([r["rating"] >= 4 for r in train], float)
    got = {r.term: r.weight for r in models.sentiment_term_weights(spark, folder).collect()}
    weights = np.array([got[w] for w in WORDS])
    error = 1 / (1 + np.exp(-(x @ weights + got[None]))) - y
    scale = x.std(axis=0, ddof=1)
    assert abs(error.mean()) < 1e-3
    assert np.abs(x.T @ error / len(y) / scale + 0.1 * weights * scale).max() < 1e-3
    assert got["sturdy"] > 0 > got["refund"]


def test_json_lines_keep_nulls_and_images(spark, scratch_dir):
    image = ("IMAGE", None, "https://example.com/a.jpg", None)
    rows = [
        ("A", 3, [image, (None, None, None, None)], "P", 4.5, 'tab\t "quoted"\nline é 😀', 2**53 + 1, "", "U", False),
        (None, None, None, None, None, None, None, None, None, None),
        ("B", 0, [], None, 5.0, "", -1, None, "V", None),
    ]
    table = spark.createDataFrame(rows * 2, REVIEW_SCHEMA)
    out = os.path.join(scratch_dir, "lines")
    files.write_jsonl(table, out)
    back = files.read_jsonl(spark, out, REVIEW_SCHEMA)
    assert back.columns == table.columns
    assert collections.Counter(map(repr, back.collect())) == collections.Counter(map(repr, table.collect()))
