"""Jobs over the dump's link graph: how far pages are from the front page, how long redirect
walks are, and which articles need upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.functions.text import article_title, namespace
from wikilake.functions.wikitext import redirect_target, wiki_links
from wikilake.operators.dump import dump_titles, newest_row_value
from wikilake.operators.reach import distances, walk_lengths
from wikilake.operators.views import valid_views
from wikilake.session import store
from wikilake.sources.tables import read_table

from wikilake.plans.categories import canonical_links
from wikilake.plans.dump import redirect_edges, wikitext_links
from wikilake.plans.views import DEFAULT_TOP_PROJECT


def click_distance(spark: SparkSession, tables_dir: str, start: str = "Main Page") -> DataFrame:
    """The fewest clicks from the page ``start`` to every dump title; NULL where no links lead.

    Redirects are pages like others, and following one is a click.
    """
    titles = dump_titles(read_table(spark, tables_dir, "dump_pages"))
    links = wikitext_links(spark, tables_dir).where("target_exists")
    found = distances(links, titles.where(F.col("title") == start).select(F.col("title").alias("node")), "source", "target")
    return titles.join(found.select(F.col("node").alias("title"), F.col("steps").alias("clicks")), "title", "left")


def redirect_chain_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect titles per namespace, ``kind`` of walk and its ``length``: chains by the redirects to
    follow, loops by their size, and walks into a loop by the redirects before it."""
    walks = walk_lengths(redirect_edges(read_table(spark, tables_dir, "dump_pages")))
    return walks.groupBy(namespace("node").alias("namespace"), "kind", "length").agg(F.count("*").alias("titles"))


def upkeep_worklist(spark: SparkSession, tables_dir: str, project: str = DEFAULT_TOP_PROJECT) -> DataFrame:
    """Articles that have no category, no links from or to other pages, or broken links, with their views.

    Articles are titles of the main namespace that are no redirects. Links of redirects do not save an article
    from being an ``orphan``. A title's text is parsed once, for its links and as a redirect; all tests read
    the links found.
    """
    pages = read_table(spark, tables_dir, "dump_pages").where(F.col("title") != "")
    text = F.col("revision.text")
    parsed = newest_row_value(pages, "title", F.struct(wiki_links(text).alias("links"), redirect_target(text).alias("target")))
    parsed = store(parsed.select("title", F.array_distinct("value.links").alias("links"), F.col("value.target").isNotNull().alias("redirect")))

    links = parsed.select("title", "redirect", F.explode("links").alias("target")).where("title != target")
    known = parsed.select(F.col("title").alias("target"), F.lit(True).alias("exists"))
    links = store(links.join(known, "target", "left").withColumn("exists", F.col("exists").isNotNull()))
    outgoing = links.groupBy("title").agg(F.bool_or("exists").alias("leads_on"), F.count_if(~F.col("exists")).alias("broken_links"))
    linked = links.where("exists and not redirect").select(F.col("target").alias("title"), F.lit(True).alias("linked")).distinct()

    filed = canonical_links(read_table(spark, tables_dir, "category_links")).select("title", F.lit(True).alias("filed")).distinct()
    views = valid_views(read_table(spark, tables_dir, "pageviews"), project=project)
    views = views.groupBy(article_title("article").alias("title")).agg(F.sum("views").alias("views"))

    articles = parsed.where(~F.col("redirect") & (namespace("title") == "main")).select("title")
    for found in (outgoing, linked, filed):
        articles = articles.join(found, "title", "left")
    worklist = articles.select(
        "title",
        F.col("filed").isNull().alias("no_category"),
        F.col("linked").isNull().alias("orphan"),
        (~F.coalesce("leads_on", F.lit(False))).alias("dead_end"),
        F.coalesce("broken_links", F.lit(0)).alias("broken_links"),
    ).where("no_category or orphan or dead_end or broken_links > 0")
    return worklist.join(views, "title", "left").withColumn("views", F.coalesce("views", F.lit(0)))
