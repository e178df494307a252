"""Text features, split, metrics and models, checked against brute-force Python."""

import collections
import math
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

from revlens.functions.time import review_year
from revlens.operators import features, metrics
from revlens.plans import models
from tests.oracle import assert_matches_sql

STOP = set()


@pytest.fixture(autouse=True, scope="module")
def stop_words(spark):
    STOP.update(w.lower() for w in StopWordsRemover.loadDefaultStopWords("english"))
    return STOP


def java_tokens(text):
    """Lower-case and split at each single ASCII white-space character; trailing empties dropped."""
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strip_text(text):
    return re.sub(r"[^A-Za-z0-9_ \t\n\x0b\x0c\r]", "", text)


def bucket(row, seed=42):
    import hashlib

    key = "|".join("" if row[c] is None else str(row[c]) for c in ("user_id", "asin", "timestamp"))
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100


def reviews(base):
    return pq.read_table(f"{base}/reviews.parquet").to_pylist()


def test_stop_word_list_size():
    assert len(StopWordsRemover.loadDefaultStopWords("english")) == 181


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keyed_split_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(models.keyed_review_split(spark, base), base, models.KEYED_REVIEW_SPLIT_SQL)


def test_keyed_split_ignores_partitioning(spark, odd):
    a = models.keyed_review_split(spark, odd)
    b = a.repartition(7, "asin")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_verified_flag_index_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(models.verified_flag_index(spark, base), base, models.VERIFIED_FLAG_INDEX_SQL)


def test_sentiment_rows_tokens(spark, odd):
    got = collections.Counter(
        (r["user_id"], r["asin"], r["timestamp"], r["label"], tuple(r["tokens"]), tuple(r["filtered_tokens"]))
        for r in models.sentiment_labelled_reviews(spark, odd).collect()
    )
    exp = collections.Counter()
    for r in reviews(odd):
        if r["text"] is None or r["rating"] is None:
            continue
        toks = java_tokens(r["text"])
        label = 1 if (math.isnan(r["rating"]) or r["rating"] >= 4) else 0
        exp[(r["user_id"], r["asin"], r["timestamp"], label, tuple(toks), tuple(t for t in toks if t not in STOP))] += 1
    assert got == exp


def test_rating_rows_tokens(spark, odd):
    got = collections.Counter(
        (r["user_id"], r["timestamp"], r["clean_text"], tuple(r["tokens"]), tuple(r["filtered_tokens"]))
        for r in models.rating_model_tokens(spark, odd).collect()
    )
    exp = collections.Counter()
    for r in reviews(odd):
        if r["text"] is None or r["rating"] is None or math.isnan(r["rating"]) or r["verified_purchase"] is None:
            continue
        clean = strip_text(r["text"])
        toks = java_tokens(clean)
        exp[(r["user_id"], r["timestamp"], clean, tuple(toks), tuple(t for t in toks if t not in STOP))] += 1
    assert got == exp


def _train_docs(base, rating_model=False):
    docs = []
    for r in reviews(base):
        if rating_model:
            if r["text"] is None or r["rating"] is None or math.isnan(r["rating"]) or r["verified_purchase"] is None:
                continue
            toks = java_tokens(strip_text(r["text"]))
        else:
            if r["text"] is None or r["rating"] is None:
                continue
            toks = java_tokens(r["text"])
        if bucket(r) < 80:
            docs.append([t for t in toks if t not in STOP])
    return docs


def test_sentiment_vocabulary_brute_force(spark, sf001):
    docs = _train_docs(sf001)
    df, total = collections.Counter(), collections.Counter()
    for d in docs:
        total.update(d)
        df.update(set(d))
    kept = sorted((t for t in total if df[t] >= 5), key=lambda t: (-total[t], t))[:5000]
    got = models.sentiment_vocabulary(spark, sf001).orderBy("term_index").collect()
    assert [r["term"] for r in got] == kept
    assert [r["term_index"] for r in got] == list(range(len(kept)))
    assert all(r["doc_count"] == df[r["term"]] and r["total_count"] == total[r["term"]] for r in got)


def test_term_idf_weights_brute_force(spark, odd):
    docs = _train_docs(odd, rating_model=True)
    df, total = collections.Counter(), collections.Counter()
    for d in docs:
        total.update(d)
        df.update(set(d))
    order = sorted(total, key=lambda t: (-total[t], t))
    got = models.term_idf_weights(spark, odd).orderBy("term_index").collect()
    assert [r["term"] for r in got] == order
    n = len(docs)
    for r in got:
        assert r["doc_count"] == df[r["term"]]
        assert abs(r["idf"] - math.log((n + 1) / (df[r["term"]] + 1))) < 1e-12


def test_review_term_counts_brute_force(spark, odd):
    vocab = {r["term"]: r["term_index"] for r in models.sentiment_vocabulary(spark, odd).collect()}
    exp = collections.Counter()
    for r in reviews(odd):
        if r["text"] is None or r["rating"] is None:
            continue
        toks = [t for t in java_tokens(r["text"]) if t not in STOP]
        for t, c in collections.Counter(toks).items():
            if t in vocab:
                exp[(r["user_id"], r["asin"], r["timestamp"], bucket(r) < 80, t, vocab[t], c)] += 1
    got = collections.Counter(tuple(r) for r in models.review_term_counts(spark, odd).collect())
    assert got == exp


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([(["a", "b"],), (["c"],)], "filtered_tokens array<string>")
    with pytest.raises(features.EmptyVocabularyError):
        features.fit_vocabulary(df, size=10, min_df=5)
    vocab = features.fit_vocabulary(
        spark.createDataFrame([(["a", "a", "a", "a", "b"],), (["b", "c"],), (["b", "c", "d"],)], "filtered_tokens array<string>"),
        size=10,
        min_df=2,
    )
    assert vocab.terms == ["b", "c"] and vocab.n_docs == 3


def test_idf_values():
    v = features.Vocabulary(["a", "b", "c", "d"], [1, 3, 2, 1], 3)
    assert [round(x, 6) for x in v.idf()] == [0.693147, 0.0, 0.287682, 0.693147]


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_fixture(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.6), (0, 0.6), (0, 0.2)], "label int, probability double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)


def test_auc_by_group_matches_pairwise(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 1), round(rng.random(), 2)) for _ in range(3000)]
    rows += [("d", 1, 0.5), ("d", 1, 0.7)]
    df = spark.createDataFrame(rows, "g string, label int, probability double").repartition(5)
    got = {r["g"]: r for r in metrics.roc_auc(df, by=["g"], buckets=6).collect()}
    for g in "abcd":
        pairs = [(y, s) for gg, y, s in rows if gg == g]
        exp = brute_auc(pairs)
        assert got[g]["rows"] == len(pairs)
        if exp is None:
            assert got[g]["auc"] is None
        else:
            assert got[g]["auc"] == pytest.approx(exp, abs=1e-12)


def test_rmse_fixture(spark):
    df = spark.createDataFrame([(5.0, 4.0), (1.0, 3.0)], "rating double, prediction double")
    assert metrics.rmse(df).first()["rmse"] == pytest.approx(math.sqrt(2.5))


def test_sentiment_classifier_quality(spark, sf001):
    scored = models.sentiment_classifier(spark, sf001)
    assert scored.columns == ["text", "rating", "verified_purchase", "label", "words", "probability", "prediction"]
    rows = scored.collect()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in rows)
    auc = metrics.roc_auc(scored).first()["auc"]
    assert auc >= 0.8
    assert auc == pytest.approx(brute_auc([(r["label"], r["probability"]) for r in rows]), abs=1e-9)


def test_rating_regression_rmse(spark, odd, scratch_dir):
    import os

    out = os.path.join(scratch_dir, "predictions")
    rmse = models.run_rating_regression(spark, odd, out)
    from revlens.sources.files import read_csv

    back = read_csv(spark, out, "rating double, prediction double").collect()
    assert math.isfinite(rmse)
    assert rmse == pytest.approx(math.sqrt(sum((r[0] - r[1]) ** 2 for r in back) / len(back)), rel=1e-9)
    with pytest.raises(Exception):
        models.run_rating_regression(spark, odd, out)


def test_reference_order_and_legacy_scoring_quality(spark, sf001):
    ref = models.sentiment_classifier_reference_order(spark, sf001)
    assert metrics.roc_auc(ref).first()["auc"] >= 0.8
    legacy = models.legacy_sentiment_scoring(spark, sf001)
    assert legacy.columns == ["asin", "reviewerID", "unixReviewTime", "label", "probability", "prediction"]
    assert metrics.roc_auc(legacy).first()["auc"] >= 0.8


def test_batch_scoring_repeated_rows_score_alike(spark, odd):
    scored = models.sentiment_batch_scoring(spark, odd).collect()
    by_row = collections.defaultdict(set)
    for r in scored:
        by_row[(r["user_id"], r["asin"], r["timestamp"], r["label"])].add(r["probability"])
    assert any(len(v) == 1 for v in by_row.values())
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)
    test_rows = [r for r in scored if not r["is_train"]]
    assert metrics.roc_auc(spark.createDataFrame(test_rows)).first()["auc"] >= 0.8


def test_auc_by_year_matches_pairwise(spark, sf001):
    got = {r["year"]: r for r in models.sentiment_auc_by_year(spark, sf001).collect()}
    scores = collections.defaultdict(lambda: ([], []))
    scored = models.sentiment_batch_scoring(spark, sf001).filter("NOT is_train")
    for r in scored.select(review_year("timestamp"), "label", "probability").collect():
        scores[r[0]][r[1]].append(r[2])
    assert set(got) == set(scores)
    for year, (negatives, positives) in scores.items():
        assert got[year]["test_rows"] == len(negatives) + len(positives)
        pairs = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
        assert got[year]["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_saved_sentiment_pipeline_scores_new_reviews_alike(spark, odd, scratch_dir):
    import os

    from revlens.sources.tables import read_legacy_reviews

    model_dir = os.path.join(scratch_dir, "sentiment_model")
    models.save_sentiment_model(spark, odd, model_dir)
    batch = read_legacy_reviews(spark, odd).filter("reviewText IS NOT NULL").selectExpr("asin", "reviewText AS text")
    first = sorted(repr((r["asin"], r["text"], r["probability"])) for r in models.score_with_saved_sentiment(model_dir, batch).collect())
    again = sorted(repr((r["asin"], r["text"], r["probability"])) for r in models.score_with_saved_sentiment(model_dir, batch).collect())
    assert first == again and len(first) == batch.count()
    probs = [r["probability"] for r in models.score_with_saved_sentiment(model_dir, batch).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
