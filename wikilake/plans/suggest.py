"""Suggestions for readers and editors: titles while a reader types, and categories for articles without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.functions.text import article_title, canonical_category, namespace
from wikilake.operators.dump import dump_titles
from wikilake.operators.graph import resolve_chains
from wikilake.operators.topk import rank_in_groups, top_k_per_group
from wikilake.operators.views import valid_views
from wikilake.session import store
from wikilake.sources.tables import read_table

from wikilake.plans.categories import canonical_links
from wikilake.plans.dump import redirect_edges, wikitext_links
from wikilake.plans.views import DEFAULT_TOP_PROJECT

HIDDEN = "Category:Hidden categories"


def search_suggestions(spark: SparkSession, tables_dir: str, project: str = DEFAULT_TOP_PROJECT, k: int = 10) -> DataFrame:
    """For every beginning of a title or redirect, in lower case, the k most viewed pages it may lead to.

    A page counts once, with the views of all its redirects, however many of its names begin so.
    Each task keeps its own k best pages of a beginning, so short ones that most titles share
    do not gather in one task.
    """
    pages = read_table(spark, tables_dir, "dump_pages")
    titles = store(dump_titles(pages))
    chains = resolve_chains(redirect_edges(pages)).select("title", "final", F.lit(True).alias("redirect"))
    names = titles.join(chains, "title", "left").select(
        F.col("title").alias("name"), F.when(F.col("redirect"), F.col("final")).otherwise(F.col("title")).alias("title")
    )
    names = store(names.join(titles, "title", "left_semi"))

    views = valid_views(read_table(spark, tables_dir, "pageviews"), project=project)
    views = views.groupBy(article_title("article").alias("name")).agg(F.sum("views").alias("views"))
    views = names.join(views, "name", "left").groupBy("title").agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"))

    typed = names.select("title", F.lower("name").alias("name")).distinct()
    beginnings = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda n: F.substring("name", F.lit(1), n))
    typed = typed.join(views, "title").select("title", "views", F.explode(beginnings).alias("typed")).distinct()
    return top_k_per_group(typed, ["typed"], k, key="title").select("typed", "rank", "title", "views")


def category_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories for articles without any: those of the articles they link to or are linked from.

    ``support`` counts the linked articles that have the category, and ``rank`` orders an article's
    suggestions by it. Links to redirects count for the page they lead to. Hidden categories, which serve
    upkeep, are never suggested.
    """
    pages = read_table(spark, tables_dir, "dump_pages")
    edges = store(redirect_edges(pages))
    articles = dump_titles(pages).where(namespace("title") == "main").join(edges, "title", "left_anti")

    filed = canonical_links(read_table(spark, tables_dir, "category_links")).select("title", "category").distinct()
    filed = store(filed.join(articles, "title", "left_semi"))
    unfiled = store(articles.join(filed, "title", "left_anti"))
    parents = read_table(spark, tables_dir, "category_parents").where(canonical_category("parent") == HIDDEN)
    shown = filed.join(parents.select(canonical_category("category").alias("category")), "category", "left_anti")

    chains = resolve_chains(edges).select(F.col("title").alias("target"), "final", F.lit(True).alias("redirect"))
    end = F.when(F.col("redirect"), F.col("final")).otherwise(F.col("target"))
    links = store(wikitext_links(spark, tables_dir).join(chains, "target", "left").select("source", end.alias("target")))
    # Only links of articles that need a category take part, in either direction.
    pairs = links.toDF("title", "other").union(links.select("target", "source")).where("title != other")
    pairs = pairs.join(unfiled, "title", "left_semi").distinct()
    found = pairs.join(shown.withColumnRenamed("title", "other"), "other")
    found = found.groupBy("title", "category").agg(F.count("*").alias("support"))
    return rank_in_groups(store(found), ["title"], value="support", key="category").select("title", "category", "support", "rank")
