"""Cleaning and rolling up the hourly view log.

The log has one row per (collector, hour, project, article, access, agent) delivery;
re-loads repeat a row and restatements deliver the same identity again with new views
and a later ``loaded_at``. ``valid_views`` keeps, per identity, the latest delivery.

Plan shape: nearly every row of the log is an identity of its own, so folding rows before
the shuffle would fill a task's memory and save little. Rows are therefore shuffled first,
by project, article and UTC day, and de-duplicated behind it. Daily totals per article need
no further shuffle; other roll-ups sum within the de-duplicated partitions before theirs. A long
log is dealt out over more tasks, so that each sorts about as many rows as with a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilake.functions.time import in_utc_days, utc_date

IDENTITY = ("collector", "hour", "project", "article", "access", "agent")
MOBILE = ("mobile-web", "mobile-app")

#: Rows that a task de-duplicates, about; sorting them takes some 300 bytes each.
TASK_ROWS = 1_000_000


def usable_rows(pageviews: DataFrame) -> DataFrame:
    """Rows that can count: non-NULL article and non-NULL, non-negative views."""
    return pageviews.where(F.col("article").isNotNull() & (F.col("views") >= 0))


def task_count(rows: DataFrame) -> int | None:
    """Number of tasks for ``rows`` at ``TASK_ROWS`` each; None if the session's shuffle partitions are enough.

    Counts the rows, for which a table without filters reads no column.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return tasks if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def latest_per_identity(rows: DataFrame, day_files: int | None = None, tasks: int | None = None) -> DataFrame:
    """One row per delivery identity, with its UTC ``day``: the latest ``loaded_at``, larger views on a tie.

    A single ``max`` behind one shuffle; as it compares structs, Spark sorts the rows for it and
    holds no table of identities. Rows need non-NULL, non-negative views. With ``day_files``, the rows of a day lie in at most that many tasks,
    so that they can be written as a folder per day without another shuffle. ``tasks`` is the number of tasks behind the shuffle,
    by default that of the session.
    """
    day = utc_date("hour")
    dealt = {"project": F.col("project"), "article": F.col("article"), "day": day}
    if day_files:
        dealt = {"day": day, "_file": F.pmod(F.xxhash64("project", "article"), F.lit(day_files))}
    # Only columns of the log are shuffled; what derives from them is added behind the shuffle.
    rows = rows.select(*IDENTITY, "views", "loaded_at")
    rows = (rows.repartition(tasks, *dealt.values()) if tasks else rows.repartition(*dealt.values())).withColumns(dealt)
    # Hours first: as numbers they are the quickest to sort by.
    keys = dict.fromkeys(["hour", "article", *IDENTITY, *dealt])
    best = rows.groupBy(*keys).agg(F.max(F.struct("loaded_at", "views")).alias("_latest"))
    return best.select(*IDENTITY, "_latest.views", "_latest.loaded_at", "day")


def valid_views(
    pageviews: DataFrame,
    project: str | None = None,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """Counted views: usable rows, each identity once by its latest delivery.

    ``project`` and the inclusive UTC day range select rows before de-duplication; both are
    part of the identity, so this equals filtering afterwards, and the filters reach the
    parquet scan. The result has the identity columns, ``views``, ``loaded_at`` and ``day``.
    """
    rows = pageviews
    if project is not None:
        rows = rows.where(F.col("project") == F.lit(project))
    if first_day is not None:
        rows = rows.where(in_utc_days("hour", first_day, last_day if last_day is not None else first_day))
    return latest_per_identity(usable_rows(rows), tasks=task_count(rows))


def sum_where(cond: Column, value: str = "views") -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def daily_article_views(valid: DataFrame) -> DataFrame:
    """Views per (project, article, day) with access and agent splits."""
    return valid.groupBy("project", "article", "day").agg(
        F.sum("views").alias("views"),
        sum_where(F.col("access") == "desktop").alias("desktop"),
        sum_where(F.col("access").isin(*MOBILE)).alias("mobile"),
        sum_where(F.col("agent") == "user").alias("user_views"),
    )


def daily_totals(valid: DataFrame) -> DataFrame:
    """Views per (project, article, day)."""
    return valid.groupBy("project", "article", "day").agg(F.sum("views").alias("views"))
