"""Sketch jobs against exact answers within their allowed error; ingest and preview jobs
against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wikilake.plans import ingest as I
from wikilake.plans import reference_sql
from wikilake.plans import reports as P

VALID = """
WITH usable AS (SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0),
valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn FROM usable) WHERE rn = 1)
"""


def _within(est, exact, rel=0.03):
    return est == exact if exact < 100 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("name", ["ingest_pageviews", "ingest_revisions"])
def test_ingest(spark, sf001, name, tmp_path):
    job = getattr(I, name)
    assert_same(job(spark, sf001, output_dir=str(tmp_path / name)), reference_sql(name), sf001)


def test_ingest_pageviews_rerun_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "pv")
    first = I.ingest_pageviews(spark, sf001, output_dir=out).count()
    second = I.ingest_pageviews(spark, sf001, output_dir=out).count()
    assert first == second
    bad = spark.read.parquet(out + "/quarantine")
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"unknown_project", "null_article", "bad_views"} and reasons
    total = spark.read.parquet(f"{sf001}/pageviews.parquet").count()
    con = duck(sf001)
    good_rows = con.execute(
        "SELECT count(*) FROM pageviews WHERE project IN (SELECT project FROM wiki_projects) AND article IS NOT NULL AND views >= 0"
    ).fetchone()[0]
    assert bad.count() == total - good_rows


def test_report_preview(spark, sf001):
    assert_same(P.report_preview(spark, sf001), reference_sql("report_preview"), sf001)
