"""Jobs over parsed dump pages: the title export, namespaces, redirects, links and link
rank, text statistics, validation, duplicates, hash checks, sampling and the web-API
request list."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wikilake.functions.hashing import sha1_base36
from wikilake.functions.text import article_title, namespace, percent_encode
from wikilake.functions.time import parse_iso_instant
from wikilake.functions.wikitext import redirect_target, starts_as_redirect, wiki_links
from wikilake.operators.dump import dump_titles, newest_row_value, page_index, page_titles
from wikilake.operators.graph import pagerank, resolve_chains
from wikilake.operators.views import valid_views
from wikilake.session import fresh_dir, store
from wikilake.sources.dump import PAGE_SCHEMA, read_dump, write_titles
from wikilake.sources.tables import read_table, table_path

from wikilake.plans.views import DECEMBER_2024, DEFAULT_REPORT_PROJECT, DEFAULT_TOP_PROJECT

# Service addresses of the public web APIs the request builder targets.
VIEWS_API_BASE = "https://wikimedia.org/api/rest_v1"
QUERY_API_BASE = "https://en.wikipedia.org"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_pages")


def extract_titles(
    spark: SparkSession, tables_dir: str | None, output_dir: str | None = None, dump_files: str | None = None
) -> DataFrame:
    """Read dump pages, write the page index and a plain title
    file (one title per line, NULL titles skipped), and return the page index.

    The pages come from the XML dump files that the path or pattern ``dump_files`` names, such
    as ``chunks/*.xml.bz2``, or else from the parsed pages in ``tables_dir``.

    Both outputs are written with Spark's overwrite mode: files become visible only when
    the write job commits, so a rerun after a stop leaves one complete copy of each.
    """
    out = output_dir or fresh_dir(spark, "extract_titles")
    if dump_files:
        pages = read_dump(spark, dump_files, fields=("id", "title", "revision.timestamp"))
    else:
        pages = spark.read.schema(PAGE_SCHEMA).parquet(table_path(tables_dir, "dump_pages"))
    index = page_index(pages)
    index.write.mode("overwrite").parquet(f"{out}/page_index")
    written = spark.read.parquet(f"{out}/page_index")
    write_titles(page_titles(written), f"{out}/titles")
    return written


def namespace_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages (distinct ids) per namespace, redirects apart.

    The newest row of a page tells its namespace, and whether it is a redirect: its text
    then starts with ``#redirect``.
    """
    redirect = F.col("revision.id").isNotNull() & starts_as_redirect("revision.text")
    space = F.struct(namespace("title").alias("namespace"), redirect.alias("redirect"))
    spaces = newest_row_value(_pages(spark, tables_dir), "id", space).select("value.namespace", "value.redirect")
    return spaces.groupBy("namespace", "redirect").agg(F.count(F.lit(1)).alias("pages"))


def redirect_edges(pages: DataFrame) -> DataFrame:
    """The ``target`` of every ``title`` whose newest row is a redirect."""
    targets = newest_row_value(pages.where(F.col("title") != ""), "title", redirect_target("revision.text"))
    return targets.select("title", F.col("value").alias("target")).where(F.col("target").isNotNull())


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every redirect page with the title it points to and whether that title exists."""
    pages = _pages(spark, tables_dir)
    edges = redirect_edges(pages)
    known = pages.where(F.col("title").isNotNull()).select(F.col("title").alias("target")).distinct()
    known = known.withColumn("target_exists", F.lit(True))
    return edges.join(known, "target", "left").select(
        "title", "target", F.coalesce("target_exists", F.lit(False)).alias("target_exists")
    )


def resolve_redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every redirect, the first non-redirect title reached by following redirects and
    the hops taken; NULL for both when the walk runs into a loop."""
    return resolve_chains(redirect_edges(_pages(spark, tables_dir)))


def redirect_views_rollup(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_TOP_PROJECT,
    first_day: str = DECEMBER_2024[0],
    last_day: str = DECEMBER_2024[1],
) -> DataFrame:
    """Views of redirect titles credited to the page their chain ends at, beside each
    page's own views, for one project and day range. Views of looping redirects count for
    no page."""
    chains = resolve_chains(redirect_edges(_pages(spark, tables_dir)))
    valid = valid_views(read_table(spark, tables_dir, "pageviews"), project=project, first_day=first_day, last_day=last_day)
    per_title = valid.groupBy(article_title("article").alias("title")).agg(F.sum("views").alias("views"))
    direct = per_title.join(chains.select("title"), "title", "left_anti").select(
        "title", F.col("views").alias("direct")
    )
    via = (
        per_title.join(chains.where(F.col("final").isNotNull()), "title")
        .groupBy(F.col("final").alias("title"))
        .agg(F.sum("views").alias("via_redirects"))
    )
    both = direct.join(via, "title", "full")
    d = F.coalesce("direct", F.lit(0)).cast("long")
    v = F.coalesce("via_redirects", F.lit(0)).cast("long")
    return both.select("title", d.alias("direct"), v.alias("via_redirects"), (d + v).alias("total"))


@F.pandas_udf(StringType())
def _fold_title(titles: pd.Series) -> pd.Series:
    import re

    def fold(t):
        if t is None:
            return None
        t = re.sub(" +", " ", t.strip().replace("_", " "))
        return unicodedata.normalize("NFC", t).lower()

    return titles.map(fold)


def _fold_ascii(title: F.Column) -> F.Column:
    """The title fold for printable-ASCII titles, natively: NFC changes nothing there and
    ASCII lower-casing is the same in every Unicode mapping."""
    trimmed = F.regexp_replace(title, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(F.replace(trimmed, F.lit("_"), F.lit(" ")), " +", " "))


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that differ only in case, padding, underscores or Unicode composition.

    The fold is trim, ``_`` to space, collapse spaces, NFC, full lower case. Printable-ASCII
    titles fold natively; only the others go through the Python fold, once per distinct
    title and in Arrow batches.
    """
    pages = _pages(spark, tables_dir).where(F.col("title").isNotNull())
    distinct = pages.select("title").distinct()
    # Printable ASCII only: there Java's and Python's notions of white space agree too.
    ascii_only = F.col("title").rlike(r"^[ -~]*$")
    folded = distinct.where(ascii_only).withColumn("folded", _fold_ascii(F.col("title"))).unionByName(
        distinct.where(~ascii_only).withColumn("folded", _fold_title("title"))
    )
    clashing = (
        folded.groupBy("folded")
        .agg(F.array_sort(F.collect_list("title")).alias("titles"))
        .where(F.size("titles") >= 2)
    )
    ids = (
        pages.where(F.col("id").isNotNull())
        .select("title", "id")
        .distinct()
        .join(folded, "title")
        .join(clashing.select("folded"), "folded", "left_semi")
        .select("folded", "id")
        .distinct()
        .groupBy("folded")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    return clashing.join(ids, "folded", "left").select(
        "folded", "titles", F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids")
    )


def wikitext_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-link graph of the dump from ``[[...]]`` markup of each title's newest row:
    (source, target, occurrences, whether the target is a dump title)."""
    pages = _pages(spark, tables_dir)
    latest = newest_row_value(pages.where(F.col("title") != ""), "title", wiki_links("revision.text"))
    links = latest.select(F.col("title").alias("source"), F.explode("value").alias("target"))
    counted = links.where(F.col("source") != F.col("target")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("count")
    )
    known = pages.where(F.col("title").isNotNull()).select(F.col("title").alias("target")).distinct()
    known = known.withColumn("target_exists", F.lit(True))
    return counted.join(known, "target", "left").select(
        "source", "target", "count", F.coalesce("target_exists", F.lit(False)).alias("target_exists")
    )


def link_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of dump titles over the wikitext link graph, with in-link counts."""
    nodes = dump_titles(_pages(spark, tables_dir))
    links = wikitext_links(spark, tables_dir).where(F.col("target_exists"))
    # Read by the degrees, the rounds and the in-link counts. Links are one row per pair already.
    edges = store(links.select(F.col("source").alias("src"), F.col("target").alias("dst")))
    ranks = pagerank(nodes, edges, damping=damping)
    in_links = edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_links"))
    return ranks.join(in_links, "title", "left").select(
        "title", "rank", F.coalesce("in_links", F.lit(0)).alias("in_links")
    )


def dump_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump row with text: characters, UTF-8 bytes, words, section headings, refs,
    links and templates."""
    pages = _pages(spark, tables_dir).where(F.col("id").isNotNull() & F.col("revision.text").isNotNull())
    text = F.col("revision.text")
    return pages.select(
        "id",
        "title",
        F.char_length(text).cast("long").alias("chars"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.regexp_count(text, F.lit(r"(?U)\S+")).cast("long").alias("words"),
        F.regexp_count(text, F.lit(r"(?md)^==")).cast("long").alias("sections"),
        F.regexp_count(text, F.lit(r"<ref")).cast("long").alias("refs"),
        F.regexp_count(text, F.lit(r"\[\[")).cast("long").alias("links"),
        F.regexp_count(text, F.lit(r"\{\{")).cast("long").alias("templates"),
    )


def _first_failure() -> F.Column:
    title = F.col("title")
    ts = F.col("revision.timestamp")
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(title.isNull() | (title == "") | title.rlike(r"(?U)^\s|\s$"), "bad_title")
        .when(F.col("revision").isNull(), "no_revision")
        .when(ts.isNull() | parse_iso_instant(ts).isNull(), "bad_timestamp")
        .when(F.col("revision.text").isNull(), "no_text")
    )


def validate_dump_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dump rows that break a basic rule, each with the first rule broken.

    Rules in order: ``null_id``, ``bad_title`` (NULL, empty or padded), ``no_revision``,
    ``bad_timestamp`` (not a real ``YYYY-MM-DDTHH:MM:SSZ`` instant), ``no_text``. Passing
    rows are written as the clean page table and failing rows as quarantine under
    ``output_dir``.
    """
    out = output_dir or fresh_dir(spark, "validate_dump_pages")
    checked = _pages(spark, tables_dir).withColumn("reason", _first_failure())
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("id", "title", "reason")


def duplicate_dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids held by several dump rows: copies, distinct revisions and titles, and
    whether all copies are identical in every field."""
    pages = _pages(spark, tables_dir).where(F.col("id").isNotNull())
    whole = F.struct(*[F.col(c) for c in pages.columns])
    # Found by id alone, so that only repeated pages are compared with their texts.
    repeated = store(pages.groupBy("id").count().where("count >= 2").select("id"))
    return (
        pages.join(repeated, "id", "left_semi")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("revision.id").alias("revisions"),
            F.count_distinct("title").alias("titles"),
            F.count_distinct(whole).alias("_variants"),
        )
        .select("id", "copies", "revisions", "titles", (F.col("_variants") == 1).alias("identical"))
    )


def verify_dump_sha1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows whose stored base-36 SHA-1 is missing or does not match their text."""
    pages = _pages(spark, tables_dir).where(F.col("revision.text").isNotNull())
    stored = F.col("revision.sha1")
    checked = pages.select(
        "id", "title", F.col("revision.id").alias("rev_id"), stored.alias("stored"),
        sha1_base36("revision.text").alias("expected"),
    )
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("stored") != F.col("expected"), "mismatch")
    return checked.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "id", "title", "rev_id", "stored", "status"
    )


def sample_dump_pages(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of dump pages (distinct ids) with their namespace.

    Each id is kept when a seeded hash of it falls below ``fraction``, so the sample does
    not depend on partitioning or on the order of rows, and equal seeds give equal
    samples.
    """
    pages = _pages(spark, tables_dir).where(F.col("id").isNotNull())
    newest = pages.groupBy("id").agg(
        F.min(F.struct(F.col("revision.id").isNull().alias("k0"), (-F.col("revision.id")).alias("k1"),
                       F.col("title").isNull().alias("k2"), F.col("title").alias("title"))).alias("_t")
    )
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(scale))
    kept = newest.where(u < F.lit(int(fraction * scale)))
    return kept.select("id", namespace("_t.title").alias("namespace"))


def top_list_url(
    project: str = DEFAULT_TOP_PROJECT, access: str = "all-access", day: str = "2024-12-01", views_base: str = VIEWS_API_BASE
) -> str:
    """URL of the service's daily top-articles list for one project, access method and day."""
    y, m, d = day.split("-")
    return f"{views_base}/metrics/pageviews/top/{project}/{access}/{y}/{m}/{d}"


def build_api_requests(
    spark: SparkSession,
    tables_dir: str,
    views_base: str = VIEWS_API_BASE,
    query_base: str = QUERY_API_BASE,
    project: str = DEFAULT_REPORT_PROJECT,
    start: str = "20241201",
    end: str = "20241231",
) -> DataFrame:
    """Views, categories and revisions request URLs for every dump title.

    Titles are percent-encoded (UTF-8, upper-case hex): in the views path a space is
    first written ``_``; in the query string it becomes ``+``.
    """
    titles = dump_titles(_pages(spark, tables_dir))
    path_title = percent_encode(F.replace(F.col("title"), F.lit(" "), F.lit("_")))
    query_title = percent_encode(F.col("title"), space_as_plus=True)
    views = F.concat(
        F.lit(f"{views_base}/metrics/pageviews/per-article/{project}/all-access/all-agents/"),
        path_title,
        F.lit(f"/monthly/{start}/{end}"),
    )
    query = f"{query_base}/w/api.php?action=query&format=json&prop="
    cats = F.concat(F.lit(query + "categories&titles="), query_title, F.lit("&cllimit=max"))
    revs = F.concat(F.lit(query + "revisions&titles="), query_title, F.lit("&rvlimit=max"))
    kinds = F.array(
        F.struct(F.lit("pageviews").alias("kind"), views.alias("url")),
        F.struct(F.lit("categories").alias("kind"), cats.alias("url")),
        F.struct(F.lit("revisions").alias("kind"), revs.alias("url")),
    )
    return titles.select("title", F.inline(kinds))

