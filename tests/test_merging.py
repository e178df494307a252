"""Batches merged into the stored review table, against a table kept in a Python dictionary."""

import pytest
from pyspark.sql import functions as F

from revlens.operators import merging
from revlens.plans import ingest
from revlens.sources.tables import read_review_lines
from tests.test_ingest import judge, load_lines, record

COUNTS = ("inserted", "updated", "unchanged", "table_rows")


def brute_report(lines):
    batches, table, report = {}, {}, {}
    for line in lines:
        batches.setdefault((line["arrived_at"], line["file_name"]), []).append(line)
    for batch in sorted(batches):
        last = {}
        for line in sorted(batches[batch], key=lambda r: r["line_number"]):
            reason, obj = judge(line["value"])
            identity = None if reason else (obj.get("user_id"), obj.get("asin"), obj.get("timestamp"))
            if identity and None not in identity:
                last[identity] = record(obj)
        inserted = sum(i not in table for i in last)
        updated = sum(i in table and table[i] != fields for i, fields in last.items())
        table.update(last)
        report[batch[1]] = (inserted, updated, len(last) - inserted - updated, len(table))
    return report


def as_dict(report):
    return {r.file_name: tuple(r[c] for c in COUNTS) for r in report.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_a_dictionary(spark, request, which):
    base = request.getfixturevalue(which)
    expected = brute_report(load_lines(base))
    assert as_dict(ingest.landed_batch_merge(spark, base)) == expected
    assert max(r[3] for r in expected.values()) == ingest.review_latest_versions(spark, base).count()


def test_stored_table_grows_batch_by_batch_and_ignores_repeats(spark, odd, scratch_dir):
    lines = read_review_lines(spark, odd)
    expected = brute_report(load_lines(odd))
    files = [r.file_name for r in lines.select("arrived_at", "file_name").distinct().orderBy("arrived_at", "file_name").collect()]
    for name in files:
        batch = lines.filter(F.col("file_name") == name)
        assert as_dict(merging.merge_into_store(batch, scratch_dir)) == {name: expected[name]}
        size = merging._versions(spark, scratch_dir).count()
        again = as_dict(merging.merge_into_store(batch, scratch_dir))[name]
        assert again == (0, 0, sum(expected[name][:3]), expected[name][3])
        assert merging._versions(spark, scratch_dir).count() == size
    fields = ["user_id", "asin", "timestamp", "helpful_vote", "text", "rating", "title"]
    stored = merging.stored_reviews(spark, scratch_dir).select(*fields).collect()
    latest = ingest.review_latest_versions(spark, odd).select(*fields).collect()
    assert sorted(map(repr, stored)) == sorted(map(repr, latest))


def test_batches_without_records_are_reported(spark, scratch_dir):
    lines = spark.sql("SELECT timestamp'2023-10-01' AS arrived_at, 'a.jsonl' AS file_name, 1L AS line_number, '' AS value")
    assert as_dict(merging.merge_into_store(lines, scratch_dir)) == {"a.jsonl": (0, 0, 0, 0)}
    assert merging.stored_reviews(spark, scratch_dir).count() == 0
