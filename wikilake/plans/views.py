"""Jobs over the hourly view log: daily, monthly and per-project roll-ups, top lists,
ranks, rolling windows, spikes and the match of viewed articles against the dump.

Every job counts *valid* views (see ``wikilake.operators.views``): usable rows, each
delivery identity once by its latest load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikilake.functions.text import article_title
from wikilake.functions.time import as_date, utc_date, utc_hour_of_day
from wikilake.operators.dump import dump_titles
from wikilake.operators.joins import enrich_titles, keep_present
from wikilake.operators.topk import rank_in_groups, top_k, top_k_per_group
from wikilake.operators.views import MOBILE, daily_article_views, daily_totals, sum_where, valid_views
from wikilake.session import store
from wikilake.sources.tables import read_table

DEFAULT_TOP_PROJECT = "en.wikipedia"
DEFAULT_REPORT_PROJECT = "simple.wikipedia"
DECEMBER_2024 = ("2024-12-01", "2024-12-31")


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pageviews")


def daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per project, article and UTC day, with desktop, mobile and user splits."""
    valid = valid_views(_views(spark, tables_dir))
    return daily_article_views(valid).select("project", "article", "day", "views", "desktop", "mobile", "user_views")


def monthly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per project, title (``_`` as space) and month, with the number of raw
    article spellings merged into each title."""
    valid = valid_views(_views(spark, tables_dir))
    keyed = valid.select(
        "project", "article", "views", article_title("article").alias("title"), F.trunc("day", "month").alias("month")
    )
    return keyed.groupBy("project", "title", "month").agg(
        F.sum("views").alias("views"), F.count_distinct("article").alias("articles")
    )


def project_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct articles per project, UTC day and agent."""
    valid = valid_views(_views(spark, tables_dir))
    return valid.groupBy("project", "day", "agent").agg(
        F.sum("views").alias("views"), F.count_distinct("article").alias("articles")
    )


def access_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and article, total views and the share coming from mobile access."""
    valid = valid_views(_views(spark, tables_dir))
    totals = valid.groupBy("project", "article").agg(
        F.sum("views").alias("views"), sum_where(F.col("access").isin(*MOBILE)).alias("mobile")
    )
    return totals.where(F.col("views") > 0).select(
        "project", "article", "views", (F.col("mobile") / F.col("views")).cast("double").alias("mobile_share")
    )


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average views per UTC hour of day, per project and access method.

    The divisor is the number of UTC days that have any row in the log; it is one scalar,
    computed by a distinct count and passed as a literal.
    """
    views = _views(spark, tables_dir)
    n_days = views.select(utc_date("hour").alias("d")).distinct().count()
    valid = valid_views(views)
    prof = valid.groupBy("project", "access", utc_hour_of_day("hour").alias("hour_of_day")).agg(
        F.sum("views").alias("views")
    )
    return prof.withColumn("avg_views", (F.col("views") / F.lit(float(max(n_days, 1)))).cast("double"))


def top_articles(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_TOP_PROJECT,
    day: str = "2024-12-01",
    access: str | None = None,
    k: int = 1000,
) -> DataFrame:
    """The k most viewed articles of one project, access method (``None`` = all) and day."""
    valid = valid_views(_views(spark, tables_dir), project=project, first_day=day, last_day=day)
    if access is not None:
        valid = valid.where(F.col("access") == access)
    per_article = valid.groupBy("article").agg(F.sum("views").alias("views"))
    return top_k(per_article, k).select("rank", "article", "views")


def top_articles_every_day(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most viewed articles of every project, access method and UTC day, and of
    all access methods together (``all-access``).

    Both levels come from one grouping-sets aggregate; the ranking keeps k rows per group
    and task before its shuffle.
    """
    valid = valid_views(_views(spark, tables_dir))
    sums = valid.groupingSets(
        [["project", "access", "day", "article"], ["project", "day", "article"]],
        "project",
        "access",
        "day",
        "article",
    ).agg(F.sum("views").alias("views"), F.grouping("access").alias("_all"))
    sums = sums.withColumn("access", F.when(F.col("_all") == 1, F.lit("all-access")).otherwise(F.col("access")))
    top = top_k_per_group(sums, ["project", "access", "day"], k)
    return top.select("project", "access", "day", "rank", "article", "views")


def _daily_ranks(valid: DataFrame) -> DataFrame:
    # Ranking reads the totals several times, so they are stored instead of being summed anew each time.
    return rank_in_groups(store(daily_totals(valid)), ["project", "day"])


def rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, day and article ranked on that day and the day before: both ranks and
    the change (positive when the article rose)."""
    ranks = _daily_ranks(valid_views(_views(spark, tables_dir)))
    days = Window.partitionBy("project", "article").orderBy("day")
    ranks = ranks.select(
        "project",
        "day",
        "article",
        F.lag("day").over(days).alias("prev_day"),
        F.lag("rank").over(days).alias("prev_rank"),
        "rank",
    )
    moved = ranks.where(F.col("prev_day") == F.date_sub("day", 1)).drop("prev_day")
    return moved.withColumn("change", (F.col("prev_rank") - F.col("rank")).cast("int"))


def _day_number(col: str = "day"):
    return F.unix_date(F.col(col)).cast("long")


def rolling_7day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day view totals per project and article, for each day it has views.

    A range frame over the article's own daily rows (at most one per day), so days
    without views add nothing without being materialised.
    """
    daily = daily_totals(valid_views(_views(spark, tables_dir)))
    frame = Window.partitionBy("project", "article").orderBy(_day_number()).rangeBetween(-6, 0)
    return daily.select(
        "project",
        "article",
        "day",
        F.sum("views").over(frame).alias("views_7d"),
        F.count("views").over(frame).cast("int").alias("days_7d"),
    )


def view_spikes(spark: SparkSession, tables_dir: str, min_views: int = 100, factor: float = 5.0) -> DataFrame:
    """Article-days with at least ``min_views`` views and at least ``factor`` times the mean
    of the seven days before (missing days count 0). Only days whose whole trailing week
    lies inside the log qualify."""
    views = _views(spark, tables_dir)
    first_second = views.agg(F.min(F.unix_seconds("hour"))).first()[0]
    daily = daily_totals(valid_views(views))
    frame = Window.partitionBy("project", "article").orderBy(_day_number()).rangeBetween(-7, -1)
    with_base = daily.withColumn("base", (F.coalesce(F.sum("views").over(frame), F.lit(0)) / F.lit(7.0)).cast("double"))
    if first_second is None:
        return with_base.where(F.lit(False)).select("project", "article", "day", "views", "base")
    first_day = _dt.date(1970, 1, 1) + _dt.timedelta(days=first_second // 86400)
    spikes = with_base.where(
        (F.date_sub("day", 7) >= F.lit(first_day))
        & (F.col("views") >= min_views)
        & (F.col("views") >= F.lit(factor) * F.col("base"))
    )
    return spikes.select("project", "article", "day", "views", "base")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows arrive: per UTC day of the hour and delay bucket, rows and views.

    The delay is ``loaded_at`` minus the end of the row's hour. Every row counts, repeats
    included; views sums the non-negative views.
    """
    views = _views(spark, tables_dir)
    delay = (F.unix_micros("loaded_at") - F.unix_micros("hour")) / 1e6 - 3600
    bucket = (
        F.when(delay <= 3600, "within_1h")
        .when(delay <= 86400, "within_1d")
        .when(delay <= 172800, "within_2d")
        .otherwise("later")
    )
    return (
        views.select(utc_date("hour").alias("day"), bucket.alias("bucket"), "views")
        .groupBy("day", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(sum_where(F.col("views") >= 0), F.lit(0)).alias("views"))
    )


def pageviews_report(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_REPORT_PROJECT,
    first_day: str = DECEMBER_2024[0],
    last_day: str = DECEMBER_2024[1],
    access: str | None = None,
    agent: str | None = None,
) -> DataFrame:
    """Total views per dump title for one project and inclusive UTC day range (all
    access methods and agents unless given); NULL when no counted view matches the title
    (an article matches with ``_`` read as space)."""
    pages = read_table(spark, tables_dir, "dump_pages")
    valid = valid_views(_views(spark, tables_dir), project=project, first_day=first_day, last_day=last_day)
    if access is not None:
        valid = valid.where(F.col("access") == access)
    if agent is not None:
        valid = valid.where(F.col("agent") == agent)
    per_title = valid.groupBy(article_title("article").alias("title")).agg(F.sum("views").alias("views"))
    return enrich_titles(dump_titles(pages), per_title, "views").select("title", "views")


def pages_without_views(spark: SparkSession, tables_dir: str, project: str = DEFAULT_TOP_PROJECT) -> DataFrame:
    """Dump titles that no row of ``project`` with positive views names, with the smallest
    id of their dump rows."""
    pages = read_table(spark, tables_dir, "dump_pages")
    titles = (
        pages.where(F.col("title").isNotNull() & (F.col("title") != ""))
        .groupBy("title")
        .agg(F.min("id").alias("id"))
    )
    viewed = (
        _views(spark, tables_dir)
        .where((F.col("project") == project) & F.col("article").isNotNull() & (F.col("views") > 0))
        .select(article_title("article").alias("title"))
        .distinct()
    )
    return titles.join(viewed, "title", "left_anti").select("title", "id")


def views_missing_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per project and title (``_`` as space) for titles the dump lacks."""
    pages = read_table(spark, tables_dir, "dump_pages")
    valid = valid_views(_views(spark, tables_dir))
    per_title = valid.groupBy("project", article_title("article").alias("title")).agg(F.sum("views").alias("views"))
    known = pages.select("title").where(F.col("title").isNotNull()).distinct()
    return per_title.join(known, "title", "left_anti").select("project", "title", "views")


def trending_report(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_TOP_PROJECT,
    day: str = "2024-12-01",
    k: int = 1000,
) -> DataFrame:
    """Which of one day's k most viewed articles are dump titles (``_`` read as space).

    The top list is built first and then filtered, so ranks keep their gaps.
    """
    top = top_articles(spark, tables_dir, project=project, day=day, k=k)
    top = top.withColumn("title", article_title("article"))
    pages = read_table(spark, tables_dir, "dump_pages").where(F.col("title").isNotNull())
    return keep_present(top, "title", pages).select("rank", "title", "views")


def trending_report_exact(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_TOP_PROJECT,
    day: str = "2024-12-01",
    k: int = 1000,
) -> DataFrame:
    """The trending report with exact matching: the article text must equal a dump title,
    underscores included."""
    top = top_articles(spark, tables_dir, project=project, day=day, k=k)
    pages = read_table(spark, tables_dir, "dump_pages").where(F.col("title").isNotNull())
    return keep_present(top, "article", pages).select("rank", F.col("article").alias("title"), "views")


def trending_report_daily(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_TOP_PROJECT,
    first_day: str = DECEMBER_2024[0],
    last_day: str = DECEMBER_2024[1],
    k: int = 1000,
) -> DataFrame:
    """The trending report for every day of a range: each day's top k articles that are
    dump titles. The per-day lists hold at most k rows per day, which bounds the
    broadcast side of the match."""
    valid = valid_views(_views(spark, tables_dir), project=project, first_day=first_day, last_day=last_day)
    per_day = valid.groupBy("day", "article").agg(F.sum("views").alias("views"))
    top = top_k_per_group(per_day, ["day"], k).withColumn("title", article_title("article"))
    pages = read_table(spark, tables_dir, "dump_pages").where(F.col("title").isNotNull())
    return keep_present(top, "title", pages).select("day", "rank", "title", "views")


def day_range(first_day, last_day) -> list[_dt.date]:
    first, last = as_date(first_day), as_date(last_day)
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
