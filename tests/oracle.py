"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_matches_sql(df, base_dir: str, sql: str, ordered: bool = False):
    con = duck(base_dir)
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert df.columns == expected_cols, (df.columns, expected_cols)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        e = [tuple(_norm(x) for x in r) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
