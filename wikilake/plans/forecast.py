"""Forecasts from the view log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.functions.time import as_date, day_start
from wikilake.operators.views import daily_totals, valid_views
from wikilake.sources.tables import read_table


def views_forecast(
    spark: SparkSession, tables_dir: str, first_day: str = "2025-01-01", days: int = 7, history: int = 28
) -> DataFrame:
    """Expected views of every article on each of the ``days`` from ``first_day`` on, from earlier views only.

    The forecast is the article's median day of the last ``history`` days, days without views
    included, or of the days since the log began if these are fewer. A median has the least
    absolute error and is not moved by single days in the news.
    """
    start = as_date(first_day)
    log = read_table(spark, tables_dir, "pageviews").where(F.col("hour") < F.lit(day_start(start)))
    daily = daily_totals(valid_views(log))
    begin = log.agg(F.min(F.unix_micros("hour"))).first()[0]
    known = history if begin is None else min(history, (start - dt.date(1970, 1, 1)).days - begin // 86_400_000_000)

    recent = F.when(F.col("day") >= F.lit(start - dt.timedelta(days=known)), F.col("views"))
    articles = daily.groupBy("project", "article").agg(F.collect_list(recent).alias("seen"))  # at most one value a day
    values = F.array_sort(F.concat("seen", F.array_repeat(F.lit(0).cast("long"), F.lit(known) - F.size("seen"))))
    articles = articles.select("project", "article", values.alias("values"))
    median = (F.get("values", F.lit((known - 1) // 2)) + F.get("values", F.lit(known // 2))) / F.lit(2.0)
    ahead = F.explode(F.array(*[F.lit(start + dt.timedelta(days=n)) for n in range(days)]))
    return articles.select("project", "article", median.alias("forecast"), ahead.alias("day")).select(
        "project", "article", "day", "forecast"
    )
