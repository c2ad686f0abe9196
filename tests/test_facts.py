"""The daily fact table against plain Python, and the reports against the service's answers."""

from __future__ import annotations

import collections
from urllib.parse import unquote

import pytest

from tests import brute
from tests.test_reach import folder, walk, wiki_graph
from wikilake.plans import facts, reports, views

assert folder  # a fixture


def test_page_view_facts(spark, folder, tmp_path):
    ids = collections.defaultdict(list)
    for r in brute.load(folder, "dump_pages"):
        if r["title"] is not None:
            ids[r["title"]].append(r["id"])
    page = {t: min((i for i in found if i is not None), default=None) for t, found in ids.items()}
    redirects = wiki_graph(folder)[2]

    def owner(article: str):
        title = article.replace("_", " ")
        if title not in ids:
            title = unquote(article).replace("_", " ").strip(" \t\n\r\f\v")
            title = title[:1].upper() + title[1:]
        end = title
        if walk(title, redirects)[0] == "chain":
            while end in redirects:
                end = redirects[end]
        if end != title and page.get(end) is not None:
            return page[end], True
        return page.get(title), False

    expected, unmatched = collections.defaultdict(lambda: [0, 0]), collections.Counter()
    for r in brute.valid_views(folder):
        found, redirected = owner(r["article"])
        if found is None:
            unmatched[r["project"], r["article"]] += r["views"]
        else:
            row = expected[r["project"], found, str(r["hour"])[:10]]
            row[0] += r["views"]
            row[1] += r["views"] * redirected
    for _ in range(2):  # the second run replaces the first
        rows = facts.page_view_facts(spark, folder, str(tmp_path / "out")).collect()
    assert len(rows) == len(expected)
    assert {(r["project"], r["page_id"], str(r["day"])): [r["views"], r["redirected"]] for r in rows} == expected
    left = spark.read.parquet(str(tmp_path / "out/unmatched")).collect()
    assert {(r["project"], r["article"]): r["views"] for r in left} == unmatched


@pytest.mark.parametrize(
    "article,title",
    [("caf%C3%A9_au_lait", "Café au lait"), ("a+b", "A+b"), ("100%_sure_%2B1", "100% sure +1"), ("_x_", "X"), ("%zz", "%zz"), ("", "")],
)
def test_decoded_titles(spark, article, title):
    row = spark.createDataFrame([(article,)], "article string").select(facts.decoded_title(facts.F.col("article"))).first()
    assert row[0] == title
