"""Ten hand-written review rows covering white space, case, NULLs, year
boundaries and ties; plus property checks against Python's own string rules."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.text import lowercase_words, word_count
from revlens.functions.time import review_year
from revlens.operators import features, filters, reports, words
from revlens.schema import REVIEW_SCHEMA

EDGE = [
    (1, "P1", 5.0, "Great sound, great price!", 1577836800000, True),
    (2, "P1", 4.0, "Don't  buy\tthe cable", 1609459199999, True),
    (3, "P1", 1.0, "", 1609459200000, False),
    (4, "P2", 5.0, None, 1609459200000, True),
    (5, "P2", None, "GREAT great", 1625097600000, True),
    (6, "P3", 3.0, " café\xa0naïve ", 820454400000, False),
    (7, "P3", 5.0, "well-made.<br />Good", 1625097600000, None),
    (8, "P4", 2.0, 'line one\nsays "hi"', None, True),
    (9, None, 5.0, "", 1577836800000, False),
    (10, None, 4.0, "!!!", 1577836800000, True),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        (f"A{i}", i, [], p, r, t, ts, "title", f"U{i}", v) for i, p, r, t, ts, v in EDGE
    ]
    return spark.createDataFrame(rows, REVIEW_SCHEMA).withColumn("id", F.col("helpful_vote"))


def test_word_counts(edge):
    got = {r["id"]: r["n"] for r in edge.select("id", word_count("text").alias("n")).collect()}
    assert got == {1: 4, 2: 4, 3: 0, 4: 0, 5: 2, 6: 2, 7: 2, 8: 4, 9: 0, 10: 1}
    assert words.total_word_count(edge).first()[0] == 19


def test_years_are_utc(spark, edge):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Istanbul")
    try:
        got = {r["id"]: r["y"] for r in edge.select("id", review_year("timestamp").alias("y")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {1: 2020, 2: 2020, 3: 2021, 4: 2021, 5: 2021, 6: 1996, 7: 2021, 8: None, 9: 2020, 10: 2020}


def test_yearly_summary(edge):
    got = {r["year"]: (r["verified_count"], round(r["avg_rating"], 6), r["rating_count"], r["total_word_count"])
           for r in reports.yearly_summary(edge).collect()}
    assert got == {
        None: (1, 2.0, 1, 19),
        1996: (None, 3.0, 1, 19),
        2020: (3, 4.5, 4, 19),
        2021: (2, 3.666667, 3, 19),
    }


def test_top_products_order(edge):
    got = [(r["rank"], r["parent_asin"], r["reviews"]) for r in reports.top_products(edge, 10).collect()]
    assert got == [(1, "P1", 3), (2, "P2", 2), (3, "P3", 2), (4, None, 2), (5, "P4", 1)]


def test_top_words_ties(edge):
    got = [(r["word"], r["count"]) for r in words.top_words(words.word_frequencies(edge), 3).collect()]
    assert got == [("great", 4), ("!!!", 1), ('"hi"', 1)]


def test_filters(edge):
    assert sorted(r["id"] for r in filters.drop_incomplete(edge).collect()) == [1, 2, 3, 6, 8, 9, 10]
    assert sorted(r["id"] for r in filters.filter_reviews(edge).collect()) == [1, 7, 9]
    assert sorted(r["id"] for r in filters.verified_only(edge).collect()) == [1, 2, 4, 5, 8, 10]


def test_model_tokens(edge):
    rows = features.tokenize(features.rating_rows(edge), "clean_text").select("id", "tokens")
    got = {r["id"]: r["tokens"] for r in rows.collect()}
    assert got[2] == ["dont", "", "buy", "the", "cable"]
    assert got[6] == ["", "cafnave"]
    assert got[3] == [""] and got[9] == [""] and got[10] == [""]
    sent = features.tokenize(features.sentiment_rows(edge), "text").select("id", "tokens", "label")
    got = {r["id"]: (r["tokens"], r["label"]) for r in sent.collect()}
    assert got[7] == (["well-made.<br", "/>good"], 1)
    assert got[3] == ([""], 0)


SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
# Zero-width space (U+200B) and NUL are not white space for Python's split.
TEXT = st.text(
    alphabet=st.sampled_from(list(SPACES) + list("aZé!İΣς,.'\"<>") + ["\u200b", "\x00", "👍", "ß"]), max_size=40
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_words_match_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(word_count("text").alias("n"), lowercase_words("text").alias("w")).collect()
    for t, r in zip(texts, got):
        assert r["n"] == len(t.split())
        assert r["w"] == t.lower().split()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-62_000_000_000_000, max_value=10**14), min_size=1, max_size=20))
def test_year_matches_python(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts bigint")
    got = [r[0] for r in df.select(review_year("ts")).collect()]
    epoch = datetime.datetime(1970, 1, 1)
    assert got == [(epoch + datetime.timedelta(milliseconds=s)).year for s in stamps]


def test_sql_word_count_function(spark, edge):
    from revlens.functions.sql import register_sql_functions

    register_sql_functions(spark)
    edge.createOrReplaceTempView("edge_reviews")
    got = {r["id"]: r["n"] for r in spark.sql("SELECT id, word_count(text) AS n FROM edge_reviews").collect()}
    assert got == {1: 4, 2: 4, 3: 0, 4: 0, 5: 2, 6: 2, 7: 2, 8: 4, 9: 0, 10: 1}
    # U+3000 separates words; U+200B (zero-width space) does not.
    assert spark.sql("SELECT word_count(' a\\u3000b c\\u200bd ') AS n").first()["n"] == 3
