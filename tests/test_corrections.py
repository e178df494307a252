"""Exact AUC on many scores, lines with more than one value, old files and ANSI mode."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from revlens.functions.text import word_count
from revlens.operators import metrics
from revlens.operators.reports import image_count
from revlens.sources import saved_counts

# Made-up landed lines: a complete object followed by something else.
TWO_VALUES = ['{"asin":"Z1"} {"asin":"Z2"}', '{"asin":"Z1"}}', '{"asin":"Z1"} x }', '{"asin":"Z1"},{"asin":"Z2"}']


def test_auc_is_exact_for_many_scores_and_a_null_group(spark):
    rows = spark.range(240_000).select(
        F.when(F.col("id") % 4 < 3, F.col("id") % 4).alias("year"),
        (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003).alias("probability"),
    ).withColumn("label", (F.pmod(F.xxhash64("probability"), F.lit(1000)) / 1000 < F.col("probability")).cast("int"))
    groups = {}
    for year, score, label in rows.collect():
        groups.setdefault(year, []).append((score, label))
    got = {r["year"]: r for r in metrics.roc_auc(rows, by=["year"]).collect()}
    assert set(got) == {0, 1, 2, None}
    for year, scored in groups.items():
        scored.sort()
        wins = below = at = 0
        while at < len(scored):
            end = at
            while end < len(scored) and scored[end][0] == scored[at][0]:
                end += 1
            positives = sum(label for _, label in scored[at:end])
            negatives = end - at - positives
            wins += positives * (below + negatives / 2)
            below += negatives
            at = end
        expected = wins / (below * (len(scored) - below))
        assert got[year]["rows"] == len(scored)
        assert got[year]["auc"] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_text_and_images_count_zero(spark, ansi):
    rows = spark.createDataFrame([(None, None), ("two words", [1, 2])], "text string, images array<int>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert [tuple(r) for r in rows.select(word_count("text"), image_count()).collect()] == [(0, 0), (2, 2)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_records_must_fill_the_whole_line(spark):
    lines = ["('a', 1)", "('b', 2)\r", "('c', 3) ", "('d', 99999999999999999999)"]
    df = spark.createDataFrame([("f", v) for v in lines], "file_name string, value string")
    assert [r["word"] for r in saved_counts.parse_word_count_records(df).collect()] == ["a"]
    assert saved_counts.malformed_record_count(df).first()["malformed"] == 3
