"""Streaming ingestion and running aggregates on small landed files built here.

The review lines below are made up for the test: valid records, a redelivered
line, an edit of a review, and malformed lines of each rejection reason.
"""

import gzip
import json
import os

import pytest

from revlens.plans import ingest as batch_ingest
from revlens.streaming import aggregates


def rec(asin, user, ts, rating, text, verified=True, helpful=0):
    return json.dumps(
        {"asin": asin, "helpful_vote": helpful, "images": [], "parent_asin": "P" + asin[-1], "rating": rating,
         "text": text, "timestamp": ts, "title": "t", "user_id": user, "verified_purchase": verified}
    )


FILES = [
    ("landing/reviews/dt=2023-10-01/batch-a.jsonl.gz", 1696118400, [
        rec("Z1", "U1", 1600000000000, 5.0, "Great  cable\tworks"),
        rec("Z2", "U2", 1500000000000, 2.0, "Bad"),
        "",
        '{"asin": "Z3", "rating": 5.0',
        rec("Z1", "U1", 1600000000000, 5.0, "Great  cable\tworks"),
    ]),
    ("landing/reviews/dt=2023-10-02/batch-b.jsonl.gz", 1696204800, [
        rec("Z2", "U2", 1500000000000, 2.0, "Bad"),
        rec("Z2", "U2", 1500000000000, 2.0, "Bad, and longer now", helpful=3),
        '{"overall": 4.0, "reviewText": "old layout"}',
        '{"asin": "Z4", "rating": "4.0"}',
        '{"note": "heartbeat"}',
        "null",
        rec("Z5", "U5", 1262304000000, 5.0, ""),
    ]),
    ("landing/reviews/dt=2023-10-03/batch-c.jsonl.gz", 1696291200, [
        rec("Z1", "U1", 1600000000000, 5.0, "Great  cable\tworks"),
        rec("Z6", "U6", 1696000000000, 4.0, "Fine ΣΟΦΑΣ İstanbul"),
    ]),
]


def land(root, files):
    for name, mtime, lines in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = gzip.open if path.endswith(".gz") else open
        with opener(path, "wb") as fh:
            fh.write(("\n".join(lines) + "\n").encode())
        os.utime(path, (mtime, mtime))


def lines_frame(spark, files):
    import datetime

    rows = []
    for name, mtime, lines in files:
        at = datetime.datetime.fromtimestamp(mtime, datetime.timezone.utc)
        rows += [(name, i + 1, at, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, arrived_at timestamp, value string")


def stream_frame(spark, files):
    """Lines in the layout the landing stream delivers, in file order."""
    import datetime

    rows = []
    for name, mtime, lines in files:
        at = datetime.datetime.fromtimestamp(mtime, datetime.timezone.utc)
        rows += [(name, at, 0, v) for v in lines]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, split_start long, value string").coalesce(1)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_running_aggregates_match_batch(spark, scratch_dir):
    from revlens.operators import reports, words

    landing = os.path.join(scratch_dir, "landing")
    land(scratch_dir, FILES)
    kept = batch_ingest.kept_records(lines_frame(spark, FILES))
    out = os.path.join(scratch_dir, "yearly")
    stream = aggregates.kept_records_stream(spark, landing, max_files_per_trigger=1)
    aggregates.start_yearly_summary(stream, out, os.path.join(scratch_dir, "cp1")).awaitTermination()
    got = sorted_rows(aggregates.read_yearly_summary(spark, out))
    assert got == sorted_rows(reports.yearly_summary(kept))
    out = os.path.join(scratch_dir, "words")
    stream = aggregates.kept_records_stream(spark, landing, max_files_per_trigger=2)
    aggregates.start_word_frequencies(stream, out, os.path.join(scratch_dir, "cp2")).awaitTermination()
    assert sorted_rows(aggregates.read_latest(spark, out, ["word"])) == sorted_rows(words.word_frequencies(kept))


def test_daily_counts_drop_late_days(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(scratch_dir, FILES)
    out = os.path.join(scratch_dir, "daily")
    stream = aggregates.kept_records_stream(spark, landing, max_files_per_trigger=1)
    aggregates.start_daily_counts(stream, out, os.path.join(scratch_dir, "cp"), lateness="1 day").awaitTermination()
    days = {str(r["day"]): r["reviews"] for r in spark.read.parquet(out).collect()}
    # Days closed by the watermark are final; the newest day is still open.
    assert "2023-09-29" not in days
    assert days["2020-09-13"] == 1


@pytest.mark.parametrize("start", [
    aggregates.start_product_counts, aggregates.start_word_frequencies, aggregates.start_yearly_summary, aggregates.start_daily_counts,
])
def test_state_has_no_more_parts_than_cores(spark, scratch_dir, start):
    # Every part is stored again after each batch.
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "cp")
    land(scratch_dir, FILES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start(aggregates.kept_records_stream(spark, landing), os.path.join(scratch_dir, "out"), checkpoint).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for operator in ("0", "1"):
        parts = [p for p in os.listdir(os.path.join(checkpoint, "state", operator)) if p.isdigit()]
        assert len(parts) == spark.sparkContext.defaultParallelism


def test_local_checkpoints_are_written_without_shell_commands(spark, scratch_dir):
    from revlens.streaming import state

    seen = []

    class Writer:
        def start(self):
            seen.append(spark.conf.get(state.FILES, None))

    state.start_stateful(spark, Writer(), scratch_dir)
    assert seen == [state.RENAMED_FILES]
    assert spark.conf.get(state.FILES, None) is None
    assert spark._jvm.java.lang.Class.forName(state.RENAMED_FILES)
