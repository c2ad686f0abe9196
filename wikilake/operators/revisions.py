"""Operators over the revision history (one row per revision, copies possible)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_revisions(revisions: DataFrame, *cols: str) -> DataFrame:
    """One row per ``rev_id`` with ``rev_id`` and ``cols``.

    Rows with the same ``rev_id`` are copies of one revision, so a distinct over the
    projected columns keeps one row per revision. It plans as a hash aggregate over the
    projected columns only, so the scan reads just those columns.
    """
    if not cols:
        return revisions.distinct()
    return revisions.select("rev_id", *[c for c in cols if c != "rev_id"]).distinct()
