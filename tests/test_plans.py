"""Physical-plan checks: pushdown, pruning, broadcasts of bounded sides,
partial top-k, single scans and no Python evaluation in the hot path."""

import pytest

from revlens.plans import extracts, ingest, quality, reports, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [reports.yearly_review_summary, reports.top_product_yearly_trends, words.review_word_frequencies,
     words.per_product_top_words, quality.review_quality_report, ingest.review_file_ingest,
     ingest.landed_file_summary, extracts.combined_yearly_summary],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_yearly_summary_single_pruned_scan(spark, sf0001):
    text = plan(reports.yearly_review_summary(spark, sf0001))
    assert text.count("FileScan parquet") == 1
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "images" not in schema and "title" not in schema and "text" in schema


def test_extract_filters_reach_the_scan(spark, sf0001):
    text = plan(extracts.five_star_review_extract(spark, sf0001))
    pushed = text.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(rating,5.0)" in pushed and "IsNotNull(text)" in pushed


def test_top_products_broadcast_semi_join(spark, sf0001):
    text = plan(reports.top_product_yearly_trends(spark, sf0001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "TakeOrderedAndProject(limit=10" in text


def test_per_group_top_k_is_partial_before_shuffle(spark, sf0001):
    text = plan(words.per_product_top_words(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_words_no_global_sort(spark, sf0001):
    text = plan(words.review_top_words(spark, sf0001))
    assert "TakeOrderedAndProject(limit=100" in text
    assert "rangepartitioning" not in text


def test_line_judge_parses_each_line_once(spark, sf0001):
    text = plan(ingest.review_file_ingest(spark, sf0001))
    assert text.count("parseJson") == 1
