import os

import pytest

from revlens.plans import saved_counts
from revlens.sources.files import read_lines, write_tuple_records
from revlens.sources.saved_counts import parse_word_count_records
from tests.oracle import assert_matches_sql

CASES = [
    (saved_counts.saved_word_counts, saved_counts.SAVED_WORD_COUNTS_SQL, False),
    (saved_counts.saved_counts_top_words, saved_counts.SAVED_COUNTS_TOP_WORDS_SQL, True),
    (saved_counts.saved_counts_top_words_merged, saved_counts.SAVED_COUNTS_TOP_WORDS_MERGED_SQL, True),
    (saved_counts.raw_line_word_count, saved_counts.RAW_LINE_WORD_COUNT_SQL, False),
    (saved_counts.raw_line_top_words, saved_counts.RAW_LINE_TOP_WORDS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, ordered=ordered)


def test_record_parsing_edge_cases(spark):
    lines = [
        ("p0", "('the', 7)"),
        ("p0", "('\"the', 3)"),
        ("p1", '("don\'t", 2)'),
        ("p1", "('a\\\\\"b\\'c', 1)"),
        ("p1", "('5.0,', 4)"),
        ("p1", "('\",', 9)"),
        ("p1", "('bad', 'x')"),
        ("p1", "not a tuple"),
        ("p1", "(None, 3)"),
        ("p1", "('neg', -3)"),
        ("p1", "('cut', 1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, value string")
    got = sorted((r["word"], r["trimmed_word"], r["count"]) for r in parse_word_count_records(df).collect())
    assert got == sorted([
        ("the", "the", 7),
        ('"the', "the", 3),
        ("don't", "don't", 2),
        ("a\\\"b'c", "a\\\"b'c", 1),
        ("5.0,", "5.0", 4),
        ('",', "", 9),
    ])


def test_tuple_records_round_trip(spark, scratch_dir):
    """Words written as Python tuple literals read back unchanged, whatever quotes they hold."""
    import ast

    rows = [("the", 5), ("don't", 2), ('say "hi"', 1), ("back\\slash", 3), ("it's \"both\"", 4), ("", 1)]
    df = spark.createDataFrame(rows, "word string, count bigint")
    out = os.path.join(scratch_dir, "counts")
    write_tuple_records(df, out)
    text = [r["value"] for r in read_lines(spark, out).collect()]
    assert sorted(ast.literal_eval(t) for t in text) == sorted(rows)
    back = parse_word_count_records(read_lines(spark, out).withColumn("file_name", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("x")))
    assert sorted((r["word"], r["count"]) for r in back.collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_tuple_records(df, out)


def test_tuple_literals_match_python_repr(spark):
    """Made-up words with control, format, private-use and unassigned characters."""
    from revlens.sources.files import python_tuple_literal

    words = ["the", "\x01x", "a\x7fb", "zero\u200bwidth", "soft\xadhyphen", "caf\xe9", "\U0001f44d", "it's",
             'say "hi"', "back\\slash", "it's \"both\"", "tag\U000e0001", "pua\ue000", "gap\u0378", "nel\x85",
             "ta\x00b", "line\u2028sep"]
    rows = [(w, i) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "word string, count bigint")
    got = [r[0] for r in df.select(python_tuple_literal()).collect()]
    assert got == [repr((w, i)) for w, i in rows]
