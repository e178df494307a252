"""Landed-line ingestion checked against a brute-force Python judge built on the json module."""

import collections
import json
import math

import pyarrow.parquet as pq
import pytest

from revlens.plans import ingest
from revlens.schema import LEGACY_FIELD_NAMES, REVIEW_COLUMNS

WHITE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B)
}
STRINGS = {"asin", "parent_asin", "text", "title", "user_id"}
IMAGE_KEYS = ["attachment_type", "large_image_url", "medium_image_url", "small_image_url"]


def _reject_constant(name):
    raise ValueError(name)


def judge(value):
    """Reason for rejecting a line, or (None, parsed object)."""
    if all(ch in WHITE for ch in value):
        return "blank", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    if set(obj) & set(LEGACY_FIELD_NAMES):
        return "other_layout", None
    for f in REVIEW_COLUMNS:
        x = obj.get(f)
        if x is None:
            continue
        if f in STRINGS:
            ok = isinstance(x, str)
        elif f == "rating":
            ok = isinstance(x, (int, float)) and not isinstance(x, bool)
        elif f in ("helpful_vote", "timestamp"):
            ok = isinstance(x, int) and not isinstance(x, bool)
        elif f == "verified_purchase":
            ok = isinstance(x, bool)
        else:
            ok = isinstance(x, list) and all(
                e is None or (isinstance(e, dict) and all(m is None or isinstance(m, str) for m in e.values()))
                for e in x
            )
        if not ok:
            return "type_mismatch", None
    if not set(obj) & set(REVIEW_COLUMNS):
        return "no_review_fields", None
    return None, obj


def record(obj):
    out = []
    for f in REVIEW_COLUMNS:
        x = obj.get(f)
        if f == "rating" and x is not None:
            x = float(x)
        if f == "images" and x is not None:
            x = [None if e is None else tuple(e.get(k) for k in IMAGE_KEYS) for e in x]
        out.append(x)
    return out


def load_lines(base):
    return pq.read_table(f"{base}/review_lines.parquet").to_pylist()


def as_plain(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return [None if e is None else tuple(e) for e in v]
    return v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_and_rejects_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    lines = load_lines(base)
    expected_valid, expected_rejects = {}, {}
    for r in lines:
        reason, obj = judge(r["value"])
        key = (r["file_name"], r["line_number"])
        if reason is None:
            expected_valid[key] = record(obj)
        else:
            expected_rejects[key] = reason
    got_valid = {
        (r["file_name"], r["line_number"]): [as_plain(r[c]) for c in REVIEW_COLUMNS]
        for r in ingest.review_file_ingest(spark, base).collect()
    }
    got_rejects = {
        (r["file_name"], r["line_number"]): r["reason"] for r in ingest.review_ingest_rejects(spark, base).collect()
    }
    assert got_rejects == expected_rejects
    assert set(got_valid) == set(expected_valid)
    for k, v in expected_valid.items():
        assert got_valid[k] == [as_plain(x) for x in v], k
    assert len(got_valid) + len(got_rejects) == len(lines)
    assert set(expected_rejects.values()) >= {"not_object", "other_layout", "type_mismatch"}


def test_landed_file_summary(spark, odd):
    lines = load_lines(odd)
    order = sorted(lines, key=lambda r: (r["arrived_at"], r["file_name"], r["line_number"]))
    seen = set()
    exp = collections.defaultdict(collections.Counter)
    for r in order:
        reason, _ = judge(r["value"])
        c = exp[r["file_name"]]
        c["lines"] += 1
        if reason is None:
            c["valid"] += 1
            if r["value"] in seen:
                c["redelivered"] += 1
            seen.add(r["value"])
        else:
            c["rejected"] += 1
            c[reason] += 1
    got = {r["file_name"]: r for r in ingest.landed_file_summary(spark, odd).collect()}
    assert set(got) == set(exp)
    for f, c in exp.items():
        for col in ["lines", "valid", "rejected", "blank", "not_object", "other_layout", "type_mismatch",
                    "no_review_fields", "redelivered"]:
            assert got[f][col] == c[col], (f, col)
        assert got[f]["valid"] + got[f]["rejected"] == got[f]["lines"]


@pytest.mark.parametrize("days", [30, 5])
def test_late_arrivals(spark, odd, days):
    exp = collections.defaultdict(lambda: {"records": 0, "no_time": 0, "late": 0, "max": None})
    for r in load_lines(odd):
        reason, obj = judge(r["value"])
        if reason is not None:
            continue
        e = exp[r["file_name"]]
        e["records"] += 1
        ts = obj.get("timestamp")
        if ts is None:
            e["no_time"] += 1
            continue
        arrived = int(r["arrived_at"].timestamp() * 1000)
        late = arrived - ts
        e["late"] += late > days * 86400000
        e["max"] = late if e["max"] is None else max(e["max"], late)
    got = {r["file_name"]: r for r in ingest.late_review_arrivals(spark, odd, days=days).collect()}
    for f, e in exp.items():
        g = got[f]
        assert (g["records"], g["no_time"], g["late"]) == (e["records"], e["no_time"], e["late"])
        assert g["max_late_days"] == (None if e["max"] is None else e["max"] // 86400000)


def _brute_latest(lines):
    order = sorted(lines, key=lambda r: (r["arrived_at"], r["file_name"], r["line_number"]))
    latest, versions = {}, collections.Counter()
    for r in order:
        reason, obj = judge(r["value"])
        if reason is not None:
            continue
        key = (obj.get("user_id"), obj.get("asin"), obj.get("timestamp"))
        if None in key:
            continue
        latest[key] = (r["file_name"], r["line_number"], record(obj))
        versions[key] += 1
    return latest, versions


def test_latest_versions(spark, odd):
    latest, versions = _brute_latest(load_lines(odd))
    got = {(r["user_id"], r["asin"], r["timestamp"]): r for r in ingest.review_latest_versions(spark, odd).collect()}
    assert set(got) == set(latest)
    for k, (f, n, rec) in latest.items():
        g = got[k]
        assert (g["file_name"], g["line_number"], g["versions"]) == (f, n, versions[k])
        assert as_plain(g["text"]) == rec[REVIEW_COLUMNS.index("text")]
    assert any(v > 1 for v in versions.values())


def test_file_profile(spark, odd):
    lines = load_lines(odd)
    names, corrupt, rows = set(), False, 0
    for r in lines:
        v = r["value"]
        if all(ch in WHITE for ch in v):
            continue
        rows += 1
        try:
            obj = json.loads(v, parse_constant=_reject_constant)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            names |= set(obj)
        else:
            corrupt = True
    if corrupt:
        names.add("_corrupt_record")
    row = ingest.review_file_profile(spark, odd).collect()[0]
    assert row["row_count"] == rows
    assert row["column_names"] == sorted(names)
    assert row["column_count"] == len(names)
    assert "rating:string" in row["schema_text"]
    assert "timestamp:bigint" in row["schema_text"]
