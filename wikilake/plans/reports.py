"""Reports side by side: views, categories and edits of the first dump titles, and the reports
from tables against the answers of the web service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.functions.text import article_title, canonical_category
from wikilake.operators.dump import dump_titles
from wikilake.operators.revisions import distinct_revisions
from wikilake.operators.views import valid_views
from wikilake.sources.tables import read_table

from wikilake.plans.categories import _sorted_report, categories_report
from wikilake.plans.edits import edits_report_capped
from wikilake.plans.responses import categories_from_responses, edits_from_responses, pageviews_from_responses
from wikilake.plans.views import DECEMBER_2024, DEFAULT_REPORT_PROJECT, pageviews_report


def report_preview(
    spark: SparkSession,
    tables_dir: str,
    n: int = 100,
    project: str = DEFAULT_REPORT_PROJECT,
    first_day: str = DECEMBER_2024[0],
    last_day: str = DECEMBER_2024[1],
) -> DataFrame:
    """Views, printed categories and edits of the ``n`` smallest dump titles.

    The n titles (a bounded list) are broadcast and every source is semi-joined against
    them first, so only their rows are aggregated.
    """
    titles = dump_titles(read_table(spark, tables_dir, "dump_pages")).orderBy("title").limit(n)
    keys = F.broadcast(titles)
    # The title is derived from the article, part of the delivery identity, so the
    # semi-join can run before de-duplication.
    raw = read_table(spark, tables_dir, "pageviews")
    raw = raw.join(keys, article_title(raw["article"]) == keys["title"], "left_semi")
    valid = valid_views(raw, project=project, first_day=first_day, last_day=last_day)
    views = valid.groupBy(article_title("article").alias("title")).agg(F.sum("views").alias("views"))
    links = (
        read_table(spark, tables_dir, "category_links")
        .where(F.col("category").isNotNull() & F.col("title").isNotNull())
        .join(keys, "title", "left_semi")
        .select("title", canonical_category("category").alias("category"))
    )
    cats = _sorted_report(titles, links).select("title", "categories_text")
    revs = distinct_revisions(read_table(spark, tables_dir, "revisions").join(keys, "title", "left_semi"), "title")
    edits = revs.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    return (
        titles.join(views, "title", "left")
        .join(cats, "title", "left")
        .join(edits, "title", "left")
        .select("title", "views", "categories_text", F.coalesce("n", F.lit(0)).cast("long").alias("edits"))
    )


def reports_against_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, edits and categories per title as the tables (``own``) and the archived answers (``service``) have them.

    Titles without a readable answer of a kind have no row for it. Categories ``agrees`` by name, though only their
    numbers are shown; titles without counted views have 0.
    """
    views = pageviews_report(spark, tables_dir).select("title", F.coalesce("views", F.lit(0)).alias("own"))
    edits = edits_report_capped(spark, tables_dir).select("title", F.col("edits").alias("own"))
    served_views = pageviews_from_responses(spark, tables_dir).select("title", F.col("views").alias("service"))
    served_edits = edits_from_responses(spark, tables_dir).select("title", F.col("edits").alias("service"))
    categories = categories_report(spark, tables_dir).select("title", F.col("categories").alias("here"))
    served = F.array_sort(F.array_distinct("categories"))
    served_categories = categories_from_responses(spark, tables_dir).select("title", served.alias("there"))

    counts = [
        own.join(service.where(F.col("service").isNotNull()), "title").select("title", F.lit(kind).alias("kind"), "own", "service")
        for kind, own, service in (("pageviews", views, served_views), ("revisions", edits, served_edits))
    ]
    same = F.col("own") == F.col("service")
    counted = counts[0].unionByName(counts[1]).select("title", "kind", F.col("own").cast("long"), F.col("service").cast("long"), same.alias("agrees"))
    sets = categories.join(served_categories.where(F.col("there").isNotNull()), "title")
    size = lambda names: F.size(names).cast("long")
    named = sets.select(
        "title", F.lit("categories").alias("kind"), size("here").alias("own"), size("there").alias("service"),
        F.col("here").eqNullSafe(F.col("there")).alias("agrees"),
    )
    return counted.unionByName(named)
