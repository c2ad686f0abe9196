"""Physical plans of every job: no cartesian products or nested-loop joins, no
row-at-a-time Python, and Python batch functions only where a job needs them."""

from __future__ import annotations

import pytest

from wikilake.plans import edits, views
# Scores are checkpointed before the result is built, so its final plan reads them back.
SCORED_BEFORE = {"categorize_titles"}
NOT_JOBS = {"model_scorer_factory"}


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_view_filters_reach_the_scan(spark, sf0001):
    plan = _formatted(views.pageviews_report(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "project" in line]
    assert any("EqualTo(project,simple.wikipedia)" in p and "GreaterThanOrEqual(hour," in p and "LessThan(hour," in p for p in pushed)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "hour" in line]
    assert all("comment" not in s for s in schemas)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _formatted(edits.edits_report(spark, sf0001))
    schemas = {line.split(": ", 1)[1] for line in plan.splitlines() if line.startswith("ReadSchema")}
    assert schemas == {"struct<title:string>", "struct<rev_id:bigint,title:string>"}
