"""Bursts, earlier ratings, search, phrases, complaints and groups of reviewers, against SQL or brute force."""

import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from revlens.functions.text import WHITESPACE_CHARACTERS, plain_words
from revlens.operators import timelines
from revlens.plans import text_mining, timelines as timeline_jobs
from revlens.plans.cleaning import cleaned_reviews
from tests.oracle import assert_matches_sql


def words_of(text):
    text = text.lower()
    for tag in ("<br>", "<br/>", "<br />", *WHITESPACE_CHARACTERS):
        text = text.replace(tag, " ")
    words = []
    for word in text.split(" "):
        held = [i for i, c in enumerate(word) if unicodedata.category(c)[0] in "LMN"]
        if held:
            words.append(word[held[0] : held[-1] + 1])
    return words


def likelihood(a, b, c, d):
    n = a + b + c + d
    expected = ((a + b) * (a + c), (a + b) * (b + d), (c + d) * (a + c), (c + d) * (b + d))
    return 2 * sum(o * math.log(o * n / e) for o, e in zip((a, b, c, d), expected) if o)


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def cleaned(spark, request):
    base = request.getfixturevalue(request.param)
    return base, cleaned_reviews(spark, base).collect()


def test_plain_words(spark):
    texts = ["", "--", 'Great!<BR/>"USB-C" cable…', "a<br />b<br >c", "İt　ΟΔΟΣ (x) é!", "5★ 10/10 :) " + "!" * 5000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", plain_words("text").alias("words"))
    for r in df.collect():
        assert r.words == words_of(r.text)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_timelines_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(timeline_jobs.review_burst_sessions(spark, base), base, timeline_jobs.REVIEW_BURST_SESSIONS_SQL)
    assert_matches_sql(timeline_jobs.rating_before_review(spark, base), base, timeline_jobs.RATING_BEFORE_REVIEW_SQL)


@pytest.mark.parametrize("gap", [0, 1, 7])
def test_bursts_with_any_gap(spark, gap):
    rng = random.Random(gap)
    rows = [("P", rng.randrange(300), rng.choice(["a", "b", None]), rng.choice([1.0, 5.0, None])) for _ in range(120)]
    df = spark.createDataFrame(rows + [(None, 1, "a", 1.0), ("P", None, "a", 1.0)], "parent_asin string, timestamp long, user_id string, rating double")
    sessions = []
    for row in sorted(rows, key=lambda r: r[1]):
        if not sessions or row[1] - sessions[-1][-1][1] > gap:
            sessions.append([])
        sessions[-1].append(row)
    expected = {(s[0][1], s[-1][1], len(s), len({r[2] for r in s} - {None})) for s in sessions if len(s) >= 2}
    assert {tuple(r)[1:5] for r in timelines.review_bursts(df, gap, 2).collect()} == expected


def test_search_ranks_like_a_full_scan(spark, cleaned):
    base, rows = cleaned
    queries = ["the battery", "Sound, SOUND", "nowhere-found", "battery THE"]
    texts = [(r, Counter(words_of(r.text))) for r in rows if r.text and words_of(r.text)]
    average = sum(sum(c.values()) for _, c in texts) / len(texts)
    got = defaultdict(list)
    for r in sorted(text_mining.review_search(spark, base, queries).collect(), key=lambda r: r["rank"]):
        got[r.query].append(r)
    last = lambda x: (x is None, x or 0 if isinstance(x, int) else x or "")
    for query in queries:
        scored = []
        for r, counts in texts:
            score = 0
            for word in set(words_of(query)) & set(counts):
                n, f = sum(word in c for _, c in texts), counts[word]
                score += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * sum(counts.values()) / average)
            if score:
                scored.append((-round(score, 9), last(r.user_id), last(r.asin), last(r.timestamp), last(r.text)))
        best = sorted(scored)[:10]
        assert [r["rank"] for r in got[query]] == list(range(1, len(best) + 1))
        assert [(last(r.user_id), last(r.asin), last(r.timestamp), last(r.text)) for r in got[query]] == [b[1:] for b in best]
        assert [r.score for r in got[query]] == pytest.approx([-b[0] for b in best], abs=1e-8)


def test_a_stored_index_answers_later_queries(spark, odd, scratch_dir):
    from revlens.operators.search import ReviewIndex

    text_mining.build_review_index(spark, odd, f"{scratch_dir}/index")
    assert ReviewIndex(spark, f"{scratch_dir}/index").search(["the"], 3).count() == 3


def test_phrases_are_the_least_likely_by_chance(spark, cleaned):
    base, rows = cleaned
    pairs = Counter(p for r in rows if r.text for p in itertools.pairwise(words_of(r.text)))
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (x, y), n in pairs.items():
        first[x] += n
        second[y] += n
    expected = []
    for (x, y), a in pairs.items():
        if a >= 5 and a * total > first[x] * second[y]:
            expected.append((-round(likelihood(a, first[x] - a, second[y] - a, total - first[x] - second[y] + a), 6), x, y, a))
    got = text_mining.review_phrases(spark, base).collect()
    assert [(r.first_word, r.second_word, r["count"]) for r in got] == [e[1:] for e in sorted(expected)[:100]]
    assert [r.score for r in got] == pytest.approx([-e[0] for e in sorted(expected)[:100]], abs=1e-5)


def test_complaints_mark_negative_reviews(spark, cleaned):
    base, rows = cleaned
    products = defaultdict(lambda: ([], []))
    for r in rows:
        if None not in (r.parent_asin, r.rating, r.text):
            products[r.parent_asin][r.rating >= 4].append(set(words_of(r.text)))
    expected = {}
    for product, (negative, positive) in products.items():
        for word in set().union(*negative) if positive else ():
            a, b = (sum(word in held for held in side) for side in (negative, positive))
            score = likelihood(a, b, len(negative) - a, len(positive) - b)
            if score >= 3 and a / len(negative) > b / len(positive):
                expected[product, word] = (a, b, pytest.approx(score))
    got = text_mining.product_complaints(spark, base, min_score=3).collect()
    assert {(r.parent_asin, r.word): (r.negative_reviews, r.positive_reviews, r.score) for r in got} == expected
