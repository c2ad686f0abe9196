"""Web-API response jobs against a brute-force decoding with Python's json module."""

from __future__ import annotations

import collections
import json
import os
import urllib.parse

import pytest

from tests import brute
from tests.conftest import data_root
from tests.oracle import _norm
from wikilake.sources.api import fetch_responses


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """These checks run on the regular tables and on the small tables with odd rows."""
    return os.path.join(data_root(), request.param)


def rows(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


@pytest.fixture(scope="module")
def archive(sf001):
    return brute.load(sf001, "api_responses")


def loads(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def latest_by(rs, key):
    best = {}
    for r in rs:
        k = key(r)
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def _per_title(archive, kind):
    return latest_by([r for r in archive if r["kind"] == kind and r["title"] is not None], lambda r: r["title"])


def _top(archive):
    import datetime as dt

    tops = [r for r in archive if r["kind"] == "top"]
    out = []
    for _, r in latest_by(tops, lambda r: r["url"].rstrip("/").rsplit("/", 3)[-3:].__repr__()).items():
        y, m, d = r["url"].rstrip("/").rsplit("/", 3)[-3:]
        day = dt.date(int(y), int(m), int(d)).isoformat()
        data, ok = loads(r["body"])
        if r["status"] != 200 or not ok or not isinstance(data, dict) or not data.get("items"):
            continue
        for pos, a in enumerate(data["items"][0].get("articles") or [], start=1):
            out.append((day, pos, a.get("article"), a.get("views")))
    return out


def test_fetch_keeps_every_attempt(spark):
    # Made-up service for the test: one title fails twice with 503, one has no connection.
    calls = collections.Counter()

    def factory():
        def get(url):
            calls[url] += 1
            if "down" in url:
                raise ConnectionError("no route")
            if "flaky" in url and calls[url] <= 2:
                return 503, "busy"
            return 200, json.dumps({"items": [{"views": 1}]})

        return get

    reqs = spark.createDataFrame(
        [("ok", "pageviews", "https://svc.test/ok"), ("flaky", "pageviews", "https://svc.test/flaky"),
         ("down", "pageviews", "https://svc.test/down")],
        "title string, kind string, url string",
    )
    got = fetch_responses(reqs, factory, partitions=1, retries=2, backoff=0.0).collect()
    by_title = collections.defaultdict(list)
    for r in got:
        by_title[r["title"]].append((r["attempt"], r["status"], r["error"] is not None))
    assert sorted(by_title["ok"]) == [(1, 200, False)]
    assert sorted(by_title["flaky"]) == [(1, 503, False), (2, 503, False), (3, 200, False)]
    assert sorted(by_title["down"]) == [(1, None, True), (2, None, True), (3, None, True)]
