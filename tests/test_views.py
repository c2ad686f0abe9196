"""View-log jobs against their reference SQL, at sf0.01."""

import pytest
from pyspark.sql import functions as F
from wikilake.operators.views import daily_totals, latest_per_identity, usable_rows, valid_views
from wikilake.plans import views as V
from wikilake.sources.tables import read_table

JOBS = [
    "daily_views",
    "monthly_views",
    "project_daily_totals",
    "access_share",
    "hourly_profile",
    "top_articles",
    "top_articles_every_day",
    "rank_movers",
    "rolling_7day_views",
    "view_spikes",
    "late_arrivals",
    "pageviews_report",
    "pages_without_views",
    "views_missing_from_dump",
    "trending_report",
    "trending_report_exact",
    "trending_report_daily",
]


def test_top_articles_small_k(spark, sf001):
    top = V.top_articles(spark, sf001, k=5).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert all(a["views"] >= b["views"] for a, b in zip(top, top[1:]))


def test_trending_exact_is_subset(spark, sf001):
    exact = {tuple(r) for r in V.trending_report_exact(spark, sf001).collect()}
    loose = {tuple(r) for r in V.trending_report(spark, sf001).collect()}
    assert exact <= loose


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_totals_shuffle_the_log_once_and_do_not_fold_it_before(spark, sf001):
    plan = _plan(daily_totals(valid_views(read_table(spark, sf001, "pageviews"))))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_rows_of_a_day_lie_in_few_tasks_after_one_shuffle(spark, sf001):
    latest = latest_per_identity(usable_rows(read_table(spark, sf001, "pageviews")), day_files=2)
    assert _plan(latest).count("Exchange") == 1
    tasks = latest.select("day", F.spark_partition_id().alias("task")).distinct().groupBy("day").count()
    assert tasks.agg(F.max("count")).first()[0] <= 2


def test_a_long_log_is_dealt_out_over_more_tasks(spark, sf001, monkeypatch):
    log = read_table(spark, sf001, "pageviews")
    few = valid_views(log)
    monkeypatch.setattr("wikilake.operators.views.TASK_ROWS", -(-log.count() // 40))
    many = valid_views(log)
    assert few.rdd.getNumPartitions() <= 8 and many.rdd.getNumPartitions() == 40
    assert many.exceptAll(few).isEmpty() and few.count() == many.count()


def test_rank_movers_reads_stored_totals(spark, sf001):
    assert "pageviews.parquet" not in _plan(V.rank_movers(spark, sf001))
