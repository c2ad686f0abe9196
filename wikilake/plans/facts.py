"""The view log as a daily fact table over dump pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.functions.text import article_title, trim_space, upper_first
from wikilake.operators.graph import resolve_chains
from wikilake.operators.views import daily_totals, valid_views
from wikilake.session import fresh_dir, store
from wikilake.sources.tables import read_table

from wikilake.plans.dump import redirect_edges


def decoded_title(article: Column) -> Column:
    """Title of a percent-encoded article: decoded as UTF-8, ``_`` as space, trimmed, first character upper-case.

    A ``+`` and percent signs without two digits stay as they are.
    """
    form = F.replace(F.regexp_replace(article, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    return upper_first(trim_space(F.replace(F.url_decode(form), F.lit("_"), F.lit(" "))))


def match_articles(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """The dump page that each ``article`` names: ``page_id`` and whether a redirect leads there.

    The article as written is tried first, then its decoded title. A title's page is the smallest id of its
    rows; a redirect's is the page at the end of its chain, or its own if there is none. Articles
    without a page are left out.
    """
    titles = store(pages.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("id").alias("own_id")))
    ends = resolve_chains(redirect_edges(pages)).where(F.col("final").isNotNull()).select("title", "final")
    ends = ends.join(titles.toDF("final", "final_id"), "final").select("title", "final_id")
    owners = titles.join(ends, "title", "left").select(
        "title", F.coalesce("final_id", "own_id").alias("page_id"), F.col("final_id").isNotNull().alias("redirected")
    )
    written = articles.withColumn("title", article_title("article"))
    written = written.join(titles.select("title", F.lit(True).alias("known")), "title", "left")
    named = written.select("article", F.when(F.col("known"), F.col("title")).otherwise(decoded_title(F.col("article"))).alias("title"))
    return named.join(owners.where(F.col("page_id").isNotNull()), "title").select("article", "page_id", "redirected")


def page_view_facts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily views of every dump page and project, whatever spelling or redirect readers came by.

    Writes the table to ``facts`` under ``output_dir``, partitioned by day, and the views of articles without
    a page to ``unmatched``, each replaced on every run. Together they hold all valid views.
    """
    out = output_dir or fresh_dir(spark, "page_view_facts")
    # Summed by day before the match, so that a much-read article is a few rows per day.
    daily = store(daily_totals(valid_views(read_table(spark, tables_dir, "pageviews"))))
    found = store(match_articles(daily.select("article").distinct(), read_table(spark, tables_dir, "dump_pages")))
    unmatched = daily.join(found, "article", "left_anti").groupBy("project", "article").agg(F.sum("views").alias("views"))
    unmatched.write.mode("overwrite").parquet(f"{out}/unmatched")
    facts = daily.join(found, "article").groupBy("project", "page_id", "day").agg(
        F.sum("views").alias("views"), F.sum(F.when(F.col("redirected"), F.col("views")).otherwise(0)).alias("redirected")
    )
    # Dealt out by day and page, so that a day is a few files and no task writes a whole day.
    facts = facts.repartition("day", F.pmod(F.xxhash64("page_id"), F.lit(DAY_FILES)))
    facts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{out}/facts")
    return spark.read.schema(facts.schema).parquet(f"{out}/facts").select(facts.columns)


#: Files per day of the fact table, at most.
DAY_FILES = 16
