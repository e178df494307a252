"""Laws that hold whatever the partitioning or session time zone."""

from pyspark.sql import functions as F

from revlens.operators import features, reports, words
from revlens.sources.tables import read_reviews


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_word_frequencies_sum_to_word_total(spark, odd):
    reviews = read_reviews(spark, odd)
    total = words.total_word_count(reviews).first()[0]
    assert words.word_frequencies(reviews).agg(F.sum("count")).first()[0] == total
    summary = reports.yearly_summary(reviews).collect()
    assert {r["total_word_count"] for r in summary} == {total}
    assert sum(r["rating_count"] for r in summary) == reviews.filter(F.col("rating").isNotNull()).count()


def test_results_ignore_partitioning(spark, odd):
    reviews = read_reviews(spark, odd)
    shuffled = reviews.repartition(13, "user_id")
    assert rows(reports.top_products(reviews, 10)) == rows(reports.top_products(shuffled, 10))
    assert rows(words.top_words(words.word_frequencies(reviews), 50)) == rows(
        words.top_words(words.word_frequencies(shuffled), 50)
    )
    tokens = features.tokenize(features.sentiment_rows(reviews), "text")
    a = features.fit_vocabulary(tokens, size=300, min_df=2)
    b = features.fit_vocabulary(tokens.repartition(5), size=300, min_df=2)
    assert a.terms == b.terms and a.doc_counts == b.doc_counts


def test_results_ignore_session_time_zone(spark, odd):
    reviews = read_reviews(spark, odd)
    utc = rows(reports.yearly_summary(reviews))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        far_east = rows(reports.yearly_summary(reviews))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == far_east
