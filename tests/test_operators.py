"""Building-block operators and file round trips.

Review rows and word-count records here are made up for the test."""

import gzip
import json
import os

from pyspark.sql import functions as F

from revlens.operators import features, reports
from revlens.operators.reports_text import dataset_report
from revlens.schema import REVIEW_SCHEMA
from revlens.sources import files
from revlens.sources.saved_counts import read_word_counts
from revlens.sources.tables import read_reviews


def test_one_scan_summary_equals_its_definition(spark, odd):
    reviews = read_reviews(spark, odd).filter(F.col("timestamp").isNotNull())
    one = sorted(tuple(r) for r in reports.yearly_summary(reviews).collect())
    spelled = reports.yearly_summary_by_definition(reviews).select(
        "year", "verified_count", "avg_rating", "rating_count", "total_word_count"
    )
    two = sorted(tuple(r) for r in spelled.collect())
    assert len(one) == len(two)
    for a, b in zip(one, two):
        assert a[:2] == b[:2] and a[3:] == b[3:]
        assert abs(a[2] - b[2]) < 1e-9


def test_split_is_disjoint_and_complete(spark, odd):
    reviews = read_reviews(spark, odd)
    train, test = features.train_test_split(reviews)
    n, a, b = reviews.count(), train.count(), test.count()
    assert a + b == n and 0.7 * n < a < 0.9 * n
    assert train.join(test, ["user_id", "asin", "timestamp"], "left_semi").count() == 0


def test_index_category_ties_alphabetical(spark):
    df = spark.createDataFrame([("true",), ("false",)], "flag string")
    got = {r["flag"]: r["flag_index"] for r in features.index_category(df, "flag").collect()}
    assert got == {"false": 0.0, "true": 1.0}


def _review(i, text, images):
    return {"asin": f"A{i}", "helpful_vote": i, "images": images, "parent_asin": "P1", "rating": 5.0, "text": text,
            "timestamp": 1577836800000 + i, "title": "t", "user_id": f"U{i}", "verified_purchase": True}


def test_read_jsonl_plain_gzip_and_malformed(spark, scratch_dir):
    image = {"attachment_type": "IMAGE", "large_image_url": "l", "medium_image_url": "m", "small_image_url": "s"}
    rows = [_review(i, t, [image] if i == 1 else []) for i, t in enumerate(["a b", "Don't  buy", "", "x\ty"])]
    lines = [json.dumps(r) for r in rows]
    plain = os.path.join(scratch_dir, "plain")
    os.makedirs(plain)
    with open(os.path.join(plain, "part.jsonl"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    zipped = os.path.join(scratch_dir, "zipped")
    os.makedirs(zipped)
    with gzip.open(os.path.join(zipped, "part.jsonl.gz"), "wt") as fh:
        fh.write("\n".join(lines + ['{"asin": "broken"']) + "\n")
    typed = files.read_jsonl(spark, plain, REVIEW_SCHEMA).collect()
    assert [r["text"] for r in typed] == ["a b", "Don't  buy", "", "x\ty"]
    assert typed[1]["images"][0]["small_image_url"] == "s"
    inferred = files.read_jsonl(spark, zipped)
    assert inferred.count() == 5
    assert "_corrupt_record" in inferred.columns


def test_csv_round_trip(spark, scratch_dir):
    rows = [(2, "Don't  buy\tthe cable"), (3, ""), (6, " café\xa0naïve "), (8, 'line one\nsays "hi"')]
    df = spark.createDataFrame(rows, "id int, text string")
    out = os.path.join(scratch_dir, "csv")
    files.write_csv(df, out, single_file=True)
    back = {r["id"]: r["text"] for r in files.read_csv(spark, out, "id int, text string").collect()}
    assert back == {2: "Don't  buy\tthe cable", 3: None, 6: " café\xa0naïve ", 8: 'line one\nsays "hi"'}


def test_read_word_counts_every_part_file(spark, scratch_dir):
    out = os.path.join(scratch_dir, "wordcount_output")
    os.makedirs(out)
    with open(os.path.join(out, "part-00000"), "w") as fh:
        fh.write("('the', 7)\n('\"the', 3)\n(\"don't\", 2)\n")
    with open(os.path.join(out, "part-00001"), "w") as fh:
        fh.write("('a\\\\\"b\\'c', 1)\n('5.0,', 4)\n('\",', 9)\n('bad', 'x')\nnot a tuple\n")
    got = sorted((r["word"], r["trimmed_word"], r["count"]) for r in read_word_counts(spark, out).collect())
    assert got == sorted([("the", "the", 7), ('"the', "the", 3), ("don't", "don't", 2), ('a\\"b\'c', 'a\\"b\'c', 1),
                          ("5.0,", "5.0", 4), ('",', "", 9)])


def test_dataset_report_lines(spark, odd):
    lines = [r["value"] for r in dataset_report(read_reviews(spark, odd)).collect()]
    assert lines[2].startswith("Total rows: ")
    assert lines[3] == "Column count: 10"
    assert lines[4].startswith("Column names: ['asin', 'helpful_vote'")
