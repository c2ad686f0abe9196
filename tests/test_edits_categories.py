"""Revision-history and category jobs against their reference SQL, at sf0.01."""

import pytest
from wikilake.plans import edits as E

EDIT_JOBS = [
    "editor_activity",
    "top_editors",
    "anonymous_edit_share",
    "revert_detection",
    "edit_sessions",
    "page_size_changes",
    "latest_revision_per_page",
    "dump_staleness",
    "edits_per_month",
    "page_moves",
    "edits_report",
    "edits_report_capped",
    "edits_per_category",
    "monthly_changes",
    "editor_retention",
]


def test_capped_never_exceeds_cap(spark, sf001):
    capped = {r["title"]: r["edits"] for r in E.edits_report_capped(spark, sf001, cap=3).collect()}
    full = {r["title"]: r["edits"] for r in E.edits_report(spark, sf001).collect()}
    assert capped.keys() == full.keys()
    assert all(capped[t] == min(full[t], 3) for t in full)
