import pytest

from revlens.plans import reports, words
from tests.oracle import assert_matches_sql

CASES = [
    (reports.yearly_review_summary, reports.YEARLY_REVIEW_SUMMARY_SQL, True),
    (reports.reviews_per_product, reports.REVIEWS_PER_PRODUCT_SQL, False),
    (reports.top_products, reports.TOP_PRODUCTS_SQL, True),
    (reports.product_yearly_stats, reports.PRODUCT_YEARLY_STATS_SQL, False),
    (reports.top_product_yearly_trends, reports.TOP_PRODUCT_YEARLY_TRENDS_SQL, True),
    (reports.product_review_summary, reports.PRODUCT_REVIEW_SUMMARY_SQL, False),
    (reports.rating_histogram_by_year, reports.RATING_HISTOGRAM_BY_YEAR_SQL, False),
    (reports.review_length_by_rating, reports.REVIEW_LENGTH_BY_RATING_SQL, False),
    (reports.yearly_word_totals, reports.YEARLY_WORD_TOTALS_SQL, False),
    (reports.image_reviews_by_year, reports.IMAGE_REVIEWS_BY_YEAR_SQL, False),
    (reports.helpful_votes_by_rating, reports.HELPFUL_VOTES_BY_RATING_SQL, False),
    (reports.reviewer_activity, reports.REVIEWER_ACTIVITY_SQL, False),
    (reports.top_reviewers, reports.TOP_REVIEWERS_SQL, True),
    (reports.review_monthly_summary, reports.REVIEW_MONTHLY_SUMMARY_SQL, False),
    (reports.product_rating_trend_breaks, reports.PRODUCT_RATING_TREND_BREAKS_SQL, False),
    (reports.reviewer_cohort_retention, reports.REVIEWER_COHORT_RETENTION_SQL, False),
    (reports.review_preview, reports.REVIEW_PREVIEW_SQL, True),
    (words.review_word_frequencies, words.REVIEW_WORD_FREQUENCIES_SQL, False),
    (words.review_top_words, words.REVIEW_TOP_WORDS_SQL, True),
    (words.top_product_words, words.TOP_PRODUCT_WORDS_SQL, True),
    (words.per_product_top_words, words.PER_PRODUCT_TOP_WORDS_SQL, False),
    (words.review_word_counts, words.REVIEW_WORD_COUNTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, ordered=ordered)
