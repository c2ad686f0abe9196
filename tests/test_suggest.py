"""Suggestions and forecasts against plain versions over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import statistics

import pytest

from tests import brute
from wikilake.plans import forecast, suggest


def titles_and_redirects(folder):
    """All titles, and where each leads: itself, the end of its redirects, or None in a loop."""
    rows = collections.defaultdict(list)
    for r in brute.load(folder, "dump_pages"):
        if r["title"]:
            rows[r["title"]].append(r)
    newest = {t: brute.newest(rs) for t, rs in rows.items()}
    texts = {t: (r["revision"] or {}).get("text") for t, r in newest.items()}
    redirects = {t: to for t, text in texts.items() if (to := brute.redirect_of(text)) is not None}

    def end(title):
        seen = set()
        while title in redirects:
            if title in seen:
                return None
            seen.add(title)
            title = redirects[title]
        return title

    return texts, redirects, end


def category(raw):
    """``Category:Name``, whatever the case of the prefix."""
    raw = raw.strip(" \t\n\r\f\v").replace("_", " ")
    start = "Category:" if raw[:9].lower() == "category:" else ""
    return start + raw[len(start) :][:1].upper() + raw[len(start) + 1 :]


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_search_suggestions_against_all_titles(spark, folder):
    texts, _, end = titles_and_redirects(folder)
    leads = {t: end(t) for t in texts if end(t) in texts}
    viewed, views, typed = brute.title_views(folder, "en.wikipedia"), collections.Counter(), collections.defaultdict(set)
    for name, title in leads.items():
        views[title] += viewed[name]
        for n in range(1, len(name.lower()) + 1):
            typed[name.lower()[:n]].add(title)
    expected = {
        (text, rank, title, views[title])
        for text, found in typed.items()
        for rank, title in enumerate(sorted(found, key=lambda t: (-views[t], t))[:10], 1)
    }
    found = [tuple(r) for r in suggest.search_suggestions(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_category_suggestions_against_all_links(spark, folder):
    texts, redirects, end = titles_and_redirects(folder)
    spaces = ("Talk:", "User:", "Category:", "File:", "Template:")
    articles = {t for t in texts if t not in redirects and not t.startswith(spaces)}
    filed = collections.defaultdict(set)
    for r in brute.load(folder, "category_links"):
        if r["category"] is not None:
            filed[r["title"]].add(category(r["category"]))
    hidden = {
        category(r["category"])
        for r in brute.load(folder, "category_parents")
        if r["parent"] is not None and category(r["parent"]) == suggest.HIDDEN
    }
    near = collections.defaultdict(set)
    for source, text in texts.items():
        for target in brute.link_targets(text or ""):
            if source != target and (to := end(target)) != source and source in articles and to in articles:
                near[source].add(to)
                near[to].add(source)
    expected = set()
    for title in articles - filed.keys():
        support = collections.Counter(c for other in near[title] for c in filed.get(other, ()) if c not in hidden)
        ordered = sorted(support, key=lambda c: (-support[c], c))
        expected |= {(title, c, support[c], rank) for rank, c in enumerate(ordered, 1)}
    found = [tuple(r) for r in suggest.category_suggestions(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_forecast_is_the_median_day_and_beats_last_week(spark, sf001):
    start, past, later = dt.date(2025, 1, 1), collections.defaultdict(collections.Counter), collections.Counter()
    for r in brute.valid_views(sf001):
        day, key = r["hour"].date(), (r["project"], r["article"])
        if day < start:
            past[key][day] += r["views"]
        else:
            later[(*key, day)] += r["views"]
    found = {(r["project"], r["article"], r["day"]): r["forecast"] for r in forecast.views_forecast(spark, sf001).collect()}
    week = [start + dt.timedelta(days=n) for n in range(7)]
    last = [start - dt.timedelta(days=n) for n in range(1, 29)]
    assert found == {(*key, day): statistics.median(days[d] for d in last) for key, days in past.items() for day in week}
    error = sum(abs(value - later[key]) for key, value in found.items())
    naive = sum(abs(past[key[:2]][key[2] - dt.timedelta(days=7)] - later[key]) for key in found)
    assert error < 0.9 * naive
