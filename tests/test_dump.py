"""Dump-page and XML-fragment jobs against brute-force Python versions and laws."""

from __future__ import annotations

import collections
import math
import os
import urllib.parse

import pytest

from tests import brute
from tests.conftest import data_root
from tests.oracle import _norm
from wikilake.plans import dump as D

NAMESPACES = ("Talk", "User", "Category", "File", "Template")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """These checks run on the regular tables and on the small tables with odd rows."""
    return os.path.join(data_root(), request.param)


def ns_of(title):
    if title is None or ":" not in title:
        return "main"
    head = title.split(":", 1)[0]
    return head if head in NAMESPACES else "main"


def rows(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


@pytest.fixture(scope="module")
def pages(sf001):
    return brute.load(sf001, "dump_pages")


def test_namespace_counts(spark, sf001, pages):
    by_id = collections.defaultdict(list)
    for p in pages:
        if p["id"] is not None:
            by_id[p["id"]].append(p)
    groups = collections.defaultdict(set)
    for pid, rs in by_id.items():
        top = brute.newest(rs)
        text = brute.rev(top, "text") if brute.rev(top, "id") is not None else None
        redirect = text is not None and brute.re.match(r"[ \t\n\r\f\v]*#redirect", text, brute.re.I) is not None
        groups[(ns_of(top["title"]), redirect)].add(pid)
    expected = sorted((k[0], k[1], len(v)) for k, v in groups.items())
    assert sorted(rows(D.namespace_counts(spark, sf001))) == expected


def _titles(pages):
    return {p["title"] for p in pages if p["title"] is not None}


def _redirects(pages):
    by_title = collections.defaultdict(list)
    for p in pages:
        if p["title"]:
            by_title[p["title"]].append(p)
    out = {}
    for t, rs in by_title.items():
        target = brute.redirect_of(brute.rev(brute.newest(rs), "text"))
        if target is not None:
            out[t] = target
    return out


def test_redirect_targets(spark, sf001, pages):
    known = _titles(pages)
    expected = sorted((t, g, g in known) for t, g in _redirects(pages).items())
    assert sorted(rows(D.redirect_targets(spark, sf001))) == expected


def test_resolve_redirect_chains(spark, sf001, pages):
    edges = _redirects(pages)
    expected = []
    for start in edges:
        seen, cur, hops = {start}, edges[start], 1
        while cur in edges:
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
            cur, hops = edges[cur], hops + 1
        expected.append((start, cur, hops))
    got = sorted(rows(D.resolve_redirect_chains(spark, sf001)), key=repr)
    assert got == sorted(expected, key=repr)
    assert any(h is None for _, _, h in expected), "the table promises redirect loops"


def test_wikitext_links_and_rank(spark, sf001, pages):
    by_title = collections.defaultdict(list)
    for p in pages:
        if p["title"]:
            by_title[p["title"]].append(p)
    known = _titles(pages)
    expected = []
    edges = set()
    for t, rs in by_title.items():
        text = brute.rev(brute.newest(rs), "text")
        counts = collections.Counter(x for x in brute.link_targets(text or "") if x != t)
        for target, c in counts.items():
            expected.append((t, target, c, target in known))
            if target in known:
                edges.add((t, target))
    assert sorted(rows(D.wikitext_links(spark, sf001))) == sorted(expected)

    ranks = brute.pagerank(set(by_title), sorted(edges))
    in_links = collections.Counter(t for _, t in edges)
    got = {r["title"]: (r["rank"], r["in_links"]) for r in D.link_rank(spark, sf001).collect()}
    assert set(got) == set(ranks)
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, rel_tol=1e-9)
    for t, r in ranks.items():
        assert math.isclose(got[t][0], r, rel_tol=1e-6), t
        assert got[t][1] == in_links.get(t, 0)


def test_title_collisions(spark, sf001, pages):
    groups = collections.defaultdict(set)
    ids = collections.defaultdict(set)
    for p in pages:
        if p["title"] is not None:
            groups[brute.fold(p["title"])].add(p["title"])
            if p["id"] is not None:
                ids[brute.fold(p["title"])].add(p["id"])
    expected = sorted(
        (f, tuple(sorted(ts)), tuple(sorted(ids[f]))) for f, ts in groups.items() if len(ts) >= 2
    )
    assert sorted(rows(D.title_collisions(spark, sf001))) == expected


def test_dump_text_stats(spark, sf001, pages):
    expected = []
    for p in pages:
        text = brute.rev(p, "text")
        if p["id"] is None or text is None:
            continue
        expected.append(
            (
                p["id"], p["title"], len(text), len(text.encode("utf-8")), len(text.split()),
                sum(1 for line in text.split("\n") if line.startswith("==")),
                text.count("<ref"), text.count("[["), text.count("{{"),
            )
        )
    assert sorted(rows(D.dump_text_stats(spark, sf001)), key=repr) == sorted(expected, key=repr)


def _reason(p):
    import datetime as dt

    if p["id"] is None:
        return "null_id"
    t = p["title"]
    if t is None or t == "" or t != t.strip():
        return "bad_title"
    if p["revision"] is None:
        return "no_revision"
    ts = brute.rev(p, "timestamp")
    ok = False
    if ts is not None and brute.re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", ts):
        try:
            dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ")
            ok = True
        except ValueError:
            ok = False
    if not ok:
        return "bad_timestamp"
    if brute.rev(p, "text") is None:
        return "no_text"
    return None


def test_validate_dump_pages(spark, sf001, pages):
    expected = sorted(((p["id"], p["title"], _reason(p)) for p in pages if _reason(p)), key=repr)
    assert sorted(rows(D.validate_dump_pages(spark, sf001)), key=repr) == expected


def test_duplicate_dump_pages(spark, sf001, pages):
    by_id = collections.defaultdict(list)
    for p in pages:
        if p["id"] is not None:
            by_id[p["id"]].append(p)
    expected = []
    for pid, rs in by_id.items():
        if len(rs) < 2:
            continue
        revs = {brute.rev(r, "id") for r in rs} - {None}
        titles = {r["title"] for r in rs} - {None}
        same = all(repr(r) == repr(rs[0]) for r in rs)
        expected.append((pid, len(rs), len(revs), len(titles), same))
    assert sorted(rows(D.duplicate_dump_pages(spark, sf001))) == sorted(expected)


def test_verify_dump_sha1(spark, sf001, pages):
    expected = []
    for p in pages:
        text = brute.rev(p, "text")
        if text is None:
            continue
        stored = brute.rev(p, "sha1")
        status = "missing" if stored is None else ("mismatch" if stored != brute.base36_sha1(text) else None)
        if status:
            expected.append((p["id"], p["title"], brute.rev(p, "id"), stored, status))
    assert sorted(rows(D.verify_dump_sha1(spark, sf001)), key=repr) == sorted(expected, key=repr)


def test_sample_dump_pages(spark, sf001, pages):
    sample = D.sample_dump_pages(spark, sf001)
    got = rows(sample)
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    population = {p["id"] for p in pages if p["id"] is not None}
    assert set(ids) <= population
    assert sorted(got) == sorted(rows(D.sample_dump_pages(spark, sf001)))
    bigger = rows(D.sample_dump_pages(spark, sf001, fraction=0.5))
    per_ns = collections.Counter(ns for _, ns in bigger)
    n = len(population)
    assert abs(len(bigger) - 0.5 * n) <= 3 * math.sqrt(0.25 * n) + 1
    assert set(per_ns) <= {"main", *NAMESPACES}


def test_build_api_requests_round_trip(spark, sf001, pages):
    got = D.build_api_requests(spark, sf001, views_base="https://v.example", query_base="https://q.example").collect()
    titles = {p["title"] for p in pages if p["title"]}
    assert {r["title"] for r in got} == titles
    assert collections.Counter(r["kind"] for r in got) == {k: len(titles) for k in ("pageviews", "categories", "revisions")}
    for r in got:
        url = r["url"]
        if r["kind"] == "pageviews":
            prefix = "https://v.example/metrics/pageviews/per-article/simple.wikipedia/all-access/all-agents/"
            assert url.startswith(prefix) and url.endswith("/monthly/20241201/20241231")
            part = url[len(prefix) : -len("/monthly/20241201/20241231")]
            assert urllib.parse.unquote(part) == r["title"].replace(" ", "_")
            assert urllib.parse.quote(r["title"].replace(" ", "_"), safe="") == part
        else:
            query = url.split("?", 1)[1]
            params = dict(urllib.parse.parse_qsl(query, keep_blank_values=True))
            assert params["titles"] == r["title"]
            assert params["prop"] == r["kind"]
            enc = query.split("titles=", 1)[1].split("&", 1)[0]
            assert enc == urllib.parse.quote_plus(r["title"], safe="")


def test_extract_titles(spark, sf001, pages, tmp_path):
    out = str(tmp_path / "extract")
    index = D.extract_titles(spark, sf001, output_dir=out)
    expected = sorted(((p["id"], p["title"], brute.rev(p, "timestamp")) for p in pages), key=repr)
    assert sorted(rows(index), key=repr) == expected
    lines = []
    for name in sorted(os.listdir(out + "/titles")):
        if name.startswith("part-"):
            with open(os.path.join(out, "titles", name), encoding="utf-8") as f:
                lines.extend(f.read().split("\n")[:-1])
    assert collections.Counter(lines) == collections.Counter(p["title"] for p in pages if p["title"] is not None)
    again = D.extract_titles(spark, sf001, output_dir=out)
    assert sorted(rows(again), key=repr) == expected


@pytest.fixture(scope="module")
def fragments(sf001):
    return brute.load(sf001, "dump_xml")


def _revision_fields(r):
    def text_of(tag):
        e = r.find(tag)
        return None if e is None else (e.text if e.text != "" else None)

    contributor = r.find("contributor")
    text = r.find("text")
    return {
        "rev_id": brute.whole(text_of("id")),
        "parent_id": brute.whole(text_of("parentid")),
        "timestamp": text_of("timestamp"),
        "username": None if contributor is None else (contributor.findtext("username") or None),
        "user_id": None if contributor is None else brute.whole(contributor.findtext("id")),
        "comment": text_of("comment"),
        "text": None if text is None else (text.text or None),
        "text_bytes": None if text is None else brute.whole(text.get("bytes")),
        "sha1": text_of("sha1"),
    }


def test_redirect_views_rollup(spark, sf001, pages):
    from tests.oracle import duck

    sql = """
    WITH usable AS (SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0),
    valid AS (
      SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
        SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                     ORDER BY loaded_at DESC, views DESC) AS rn FROM usable) WHERE rn = 1)
    SELECT replace(article, '_', ' '), sum(views) FROM valid
    WHERE project = 'en.wikipedia' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1
    """
    views = dict(duck(sf001).execute(sql).fetchall())
    edges = _redirects(pages)

    def final(start):
        seen, cur = {start}, edges[start]
        while cur in edges:
            if cur in seen:
                return None
            seen.add(cur)
            cur = edges[cur]
        return cur

    direct = collections.Counter()
    via = collections.Counter()
    present = set()
    for title, v in views.items():
        if title in edges:
            f = final(title)
            if f is not None:
                via[f] += int(v)
                present.add(f)
        else:
            direct[title] += int(v)
            present.add(title)
    expected = sorted((t, direct[t], via[t], direct[t] + via[t]) for t in present)
    assert sorted(rows(D.redirect_views_rollup(spark, sf001))) == expected
