import os

import pytest

from revlens import cli
from revlens.sources.files import read_csv, read_lines


def test_yearly_summary_csv(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "yearly")
    cli.run(spark, "yearly_review_summary", sf0001, out)
    cli.run(spark, "yearly_review_summary", sf0001, out)
    back = read_csv(spark, out, "year int, verified_count bigint, avg_rating double, rating_count bigint, total_word_count bigint")
    assert back.count() > 0
    assert len({r["total_word_count"] for r in back.collect()}) == 1


def test_profile_report_lines(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    cli.run(spark, "review_file_profile", sf0001, out)
    lines = [r["value"] for r in read_lines(spark, out).collect()]
    assert lines[0] == "JSON lines file profile"
    assert lines[2].startswith("Total rows: ")
    assert lines[-1].startswith("struct<")
    with pytest.raises(Exception):
        cli.run(spark, "review_file_profile", sf0001, out)


def test_landed_batches_merge_once(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "merged")
    first = cli.run(spark, "landed_batch_merge", sf0001, out)
    assert not first.startswith("landed_batch_merge: 0 ")
    assert cli.run(spark, "landed_batch_merge", sf0001, out).startswith("landed_batch_merge: 0 reviews inserted and 0 updated")


def test_word_count_records_fail_if_exists(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "wc")
    cli.run(spark, "raw_line_word_count", sf0001, out)
    assert all(v.startswith("(") and v.endswith(")") for v in (r["value"] for r in read_lines(spark, out).collect()))
    with pytest.raises(Exception):
        cli.run(spark, "raw_line_word_count", sf0001, out)


def test_sentiment_single_csv(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "model")
    summary = cli.run(spark, "sentiment_classifier", sf001, out)
    assert "AUC" in summary
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_csv(spark, out)
    assert back.columns == ["text", "rating", "verified_purchase", "label", "words", "probability", "prediction"]
