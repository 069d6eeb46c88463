"""Reply parsing against a plain-Python reading of the same replies."""

import json
import os

import pytest

from tickerlake.operators.replies import reply_rejects, reply_status
from tickerlake.operators.reshape import explode_series, flatten_metadata
from tickerlake.schemas import META_FIELDS
from tickerlake.sources.payloads import distinct_replies, parse_replies


def python_reading(body):
    """(is_object, meta, series) with Python's JSON reader, where a
    repeated key keeps its last value."""
    if body is None:
        return False, None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None, None
    if not isinstance(doc, dict):
        return False, None, None
    return True, doc.get("Meta Data"), doc.get("Time Series (Daily)")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def payloads(request, spark):
    from tests.conftest import data_root

    return spark.read.parquet(os.path.join(data_root(), request.param, "price_payloads.parquet"))


@pytest.fixture(scope="module")
def replies(payloads):
    seen = {}
    for r in payloads.collect():
        seen[r.fetch_id] = r
    return seen


def test_series_explode(payloads, replies):
    got = sorted(tuple(r) for r in explode_series(parse_replies(distinct_replies(payloads)).where("has_series")).collect())
    want = []
    for fid, r in replies.items():
        ok, _, series = python_reading(r.body)
        if ok and isinstance(series, dict):
            for d, fields in series.items():
                for label, v in (fields or {}).items():
                    want.append((fid, r.ticker, d, label, v))
    assert got == sorted(want)


def test_metadata_flatten(payloads, replies):
    got = sorted(tuple(r) for r in flatten_metadata(parse_replies(distinct_replies(payloads)).where("has_meta")).collect())
    want = []
    for fid, r in replies.items():
        ok, meta, _ = python_reading(r.body)
        if ok and isinstance(meta, dict):
            want.append((fid, r.ticker, *[meta.get(k) for k in META_FIELDS]))
    assert got == sorted(want)


def test_status_and_rejects(payloads, replies):
    status = {r.fetch_id: r.status for r in reply_status(payloads).collect()}
    rejects = {r.fetch_id: r.reason for r in reply_rejects(payloads).collect()}
    for fid, r in replies.items():
        ok, meta, series = python_reading(r.body)
        has_m, has_s = ok and meta is not None, ok and series is not None
        want = "active" if has_m and has_s else ("inactive" if ok else "reject")
        assert status[fid] == want
        if has_m and has_s:
            assert fid not in rejects
        elif r.body is None:
            assert rejects[fid] == "transport_error"
        elif not ok:
            assert rejects[fid] == "unparsable"
        elif not has_m and not has_s:
            assert rejects[fid] == "notice"
        else:
            assert rejects[fid] == ("no_metadata" if not has_m else "no_series")
