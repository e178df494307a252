import pytest

from revlens.plans import extracts, quality, reports
from tests.oracle import assert_matches_sql, duck

CASES = [
    (quality.column_null_counts, quality.COLUMN_NULL_COUNTS_SQL, False),
    (quality.duplicate_review_rows, quality.DUPLICATE_REVIEW_ROWS_SQL, False),
    (quality.repeated_review_keys, quality.REPEATED_REVIEW_KEYS_SQL, False),
    (quality.review_quality_report, quality.REVIEW_QUALITY_REPORT_SQL, False),
    (extracts.five_star_review_extract, extracts.FIVE_STAR_REVIEW_EXTRACT_SQL, False),
    (extracts.legacy_five_star_extract, extracts.LEGACY_FIVE_STAR_EXTRACT_SQL, False),
    (extracts.legacy_review_conform, extracts.LEGACY_REVIEW_CONFORM_SQL, False),
    (extracts.legacy_review_dedup_across_layouts, extracts.LEGACY_REVIEW_DEDUP_ACROSS_LAYOUTS_SQL, False),
    (extracts.combined_yearly_summary, extracts.COMBINED_YEARLY_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, ordered=ordered)


def test_duplicate_law(spark, odd):
    """Rows minus distinct rows equals the sum of (copies - 1)."""
    dups = quality.duplicate_review_rows(spark, odd).collect()
    con = duck(odd)
    rows, distinct = con.sql("SELECT (SELECT count(*) FROM reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))").fetchall()[0]
    assert sum(r["copies"] - 1 for r in dups) == rows - distinct
    assert rows > distinct


def test_profile(spark, sf001):
    row = reports.review_table_profile(spark, sf001).collect()[0]
    assert row["column_count"] == 10
    assert row["column_names"] == [
        "asin", "helpful_vote", "images", "parent_asin", "rating", "text", "timestamp", "title", "user_id",
        "verified_purchase",
    ]
    assert row["schema_text"] == (
        "struct<asin:string,helpful_vote:bigint,images:array<struct<attachment_type:string,"
        "large_image_url:string,medium_image_url:string,small_image_url:string>>,parent_asin:string,"
        "rating:double,text:string,timestamp:bigint,title:string,user_id:string,verified_purchase:boolean>"
    )
    assert row["row_count"] == duck(sf001).sql("SELECT count(*) FROM reviews").fetchall()[0][0]
