"""Graph searches against plain ones, on made-up graphs with loops and on the tables."""

from __future__ import annotations

import collections
import random

import pytest

from tests import brute
from wikilake.operators import reach
from wikilake.plans import links


def graph(spark, edges, schema="child string, parent string"):
    return spark.createDataFrame(edges, schema)


def steps_from(start, edges) -> dict:
    """Fewest links from ``start`` to every node that can be reached."""
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    found, queue = {start: 0}, collections.deque([start])
    while queue:
        node = queue.popleft()
        for other in out[node] - found.keys():
            found[other] = found[node] + 1
            queue.append(other)
    return found


def closure(edges) -> set:
    return {(a, b, n) for a in {a for a, _ in edges} for b, n in steps_from(a, edges).items() if a != b}


def walk(node, edges) -> tuple[str, int]:
    seen = [node]
    while seen[-1] in edges:
        after = edges[seen[-1]]
        if after in seen:
            first = seen.index(after)
            return ("into_loop", first) if first else ("loop", len(seen))
        seen.append(after)
    return "chain", len(seen) - 1


@pytest.mark.parametrize("nodes,links_each", [(12, 1), (25, 2), (40, 1)])
def test_ancestors_of_graphs_with_loops(spark, nodes, links_each):
    draw = random.Random(nodes)
    edges = [(f"n{a}", f"n{draw.randrange(nodes)}") for a in range(nodes) for _ in range(links_each)]
    found = reach.ancestors(graph(spark, edges * 2)).collect()
    assert len(found) == len(closure(edges)) and {tuple(r) for r in found} == closure(edges)


def test_ancestors_of_nothing_and_of_a_node_that_leads_to_itself(spark):
    assert reach.ancestors(graph(spark, [("a", "a"), ("b", None)])).collect() == []


def test_distances_over_a_long_path(spark):
    edges = [(i, i + 1) for i in range(30)] + [(i, i // 2) for i in range(31)] + [(100, 101), (101, 3), (None, 1), (2, None)]
    start = spark.createDataFrame([(0,)], "node long")
    found = reach.distances(graph(spark, edges, "src long, dst long"), start).collect()
    assert {(r["node"], r["steps"]) for r in found} == {(i, i) for i in range(31)} and len(found) == 31


@pytest.mark.parametrize("seed", range(3))
def test_walks_into_and_around_loops(spark, seed):
    draw = random.Random(seed)
    edges = {i: draw.randrange(60) for i in range(50)}
    edges |= {100 + i: 100 + (i + 1) % 7 for i in range(7)} | {200: 200, 201: 200, 210: 211, 211: 210} | {i: i - 1 for i in range(301, 320)}
    found = reach.walk_lengths(graph(spark, list(edges.items()), "title long, target long")).collect()
    assert len(found) == len(edges)
    assert {r["node"]: (r["kind"], r["length"]) for r in found} == {n: walk(n, edges) for n in edges}


def test_no_loops_at_all(spark):
    found = reach.walk_lengths(graph(spark, [("a", "b"), ("b", "c")], "title string, target string")).collect()
    assert {tuple(r) for r in found} == {("a", "chain", 2), ("b", "chain", 1)}


@pytest.fixture(params=["clean", "odd"])
def folder(request):
    return request.getfixturevalue({"clean": "sf001", "odd": "odd_dir"}[request.param])


def canonical(category: str) -> str:
    category = category.strip()
    prefix = category[:9].lower() == "category:"
    name = (category[9:] if prefix else category).replace("_", " ")
    return ("Category:" if prefix else "") + name[:1].upper() + name[1:]


def tree_of(folder) -> set:
    rows = brute.load(folder, "category_parents")
    return closure({(canonical(r["category"]), canonical(r["parent"])) for r in rows if r["parent"] is not None})


def wiki_graph(folder):
    """Titles, the links of each title's newest row, and redirects."""
    rows = collections.defaultdict(list)
    for r in brute.load(folder, "dump_pages"):
        if r["title"]:
            rows[r["title"]].append(r)
    text = {t: brute.rev(brute.newest(rs), "text") for t, rs in rows.items()}
    found = {t: {x for x in brute.link_targets(s or "") if x != t} for t, s in text.items()}
    redirects = {t: brute.redirect_of(s) for t, s in text.items() if brute.redirect_of(s) is not None}
    return set(rows), found, redirects


def test_click_distance(spark, folder):
    titles, found, _ = wiki_graph(folder)
    steps = steps_from("Main Page", [(a, b) for a, targets in found.items() for b in targets if b in titles])
    expected = {(t, steps.get(t)) for t in titles}
    assert {tuple(r) for r in links.click_distance(spark, folder).collect()} == expected
    unknown = links.click_distance(spark, folder, start="No such page").collect()
    assert len(unknown) == len(titles) and all(r["clicks"] is None for r in unknown)


def space_of(title: str) -> str:
    prefix, colon, _ = title.partition(":")
    return prefix if colon and prefix in ("Talk", "User", "Category", "File", "Template") else "main"


def test_redirect_chain_lengths(spark, folder):
    _, _, redirects = wiki_graph(folder)
    expected = collections.Counter((space_of(t), *walk(t, redirects)) for t in redirects)
    assert {tuple(r) for r in links.redirect_chain_lengths(spark, folder).collect()} == {(*k, n) for k, n in expected.items()}


def test_upkeep_worklist(spark, folder):
    titles, found, redirects = wiki_graph(folder)
    filed = {r["title"] for r in brute.load(folder, "category_links") if r["category"] is not None}
    linked = {b for a, targets in found.items() if a not in redirects for b in targets}
    views = brute.title_views(folder, "en.wikipedia")
    expected = set()
    for t in titles - redirects.keys():
        broken = len(found[t] - titles)
        flags = (t not in filed, t not in linked, not found[t] & titles)
        if space_of(t) == "main" and (any(flags) or broken):
            expected.add((t, *flags, broken, views.get(t, 0)))
    rows = links.upkeep_worklist(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
