"""Jobs over the revision history: editors, sessions, reverts, sizes, staleness and edit
counts per title, month and category.

The history holds copies of revisions; every job first keeps one row per ``rev_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikilake.functions.text import canonical_category
from wikilake.functions.time import day_start, in_utc_days, utc_month
from wikilake.operators.dump import dump_titles
from wikilake.operators.joins import enrich_titles
from wikilake.operators.revisions import distinct_revisions
from wikilake.operators.sequence import sequence_lag, sequence_running_sum
from wikilake.operators.topk import top_k
from wikilake.sources.tables import read_table

BOT_USER_ID = 2
SERVICE_REVISION_LIMIT = 500


def _revisions(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return distinct_revisions(read_table(spark, tables_dir, "revisions"), *cols)


def _share(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)) / F.count(F.lit(1))


def editor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per editor name (IP addresses included): edits, pages, active period, minor edits,
    and whether the editor never used an account."""
    revs = _revisions(spark, tables_dir, "user_name", "user_id", "page_id", "ts", "minor")
    revs = revs.where(F.col("user_name").isNotNull())
    return revs.groupBy("user_name").agg(
        F.bool_and(F.col("user_id").isNull()).alias("anonymous"),
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("page_id").alias("pages"),
        F.min("ts").alias("first_edit"),
        F.max("ts").alias("last_edit"),
        F.count(F.when(F.col("minor"), 1)).alias("minor_edits"),
    )


def top_editors(
    spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01", last_day: str = "2024-12-31", k: int = 100
) -> DataFrame:
    """The k registered editors with the most edits in a UTC day range, with the name on
    their latest revision of the range."""
    revs = _revisions(spark, tables_dir, "ts", "user_id", "user_name", "page_id").where(
        F.col("ts").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("user_name").isNotNull()
        & in_utc_days("ts", first_day, last_day)
    )
    per_user = revs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("page_id").alias("pages"),
        F.max(F.struct("ts", "rev_id", "user_name")).alias("_last"),
    )
    per_user = per_user.select("user_id", F.col("_last.user_name").alias("user_name"), "edits", "pages")
    return top_k(per_user, k, value="edits", key="user_id").select("rank", "user_id", "user_name", "edits", "pages")


def anonymous_edit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the share of edits made without an account and by the maintenance bot."""
    revs = _revisions(spark, tables_dir, "page_id", "user_id", "user_name")
    return revs.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("edits"),
        _share(F.col("user_id").isNull() & F.col("user_name").isNotNull()).cast("double").alias("anon_share"),
        _share(F.col("user_id") == BOT_USER_ID).cast("double").alias("bot_share"),
    )


# Revision ids are unique, so a rev_id range of this width holds at most this many rows
# of one page; the order of a page's history is cut into such ranges.
REV_ID_BUCKET = 1 << 20
# Edits of one editor are cut into hours of time for the session walk.
SESSION_BUCKET_MICROS = 3600 * 1_000_000


def revert_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions that restore an earlier content hash of their page.

    In rev_id order per page, a revision reverts when the one just before it has another
    (or no) hash and an earlier revision has its hash; the latest such earlier revision is
    the restored one, and the revisions strictly between them are undone. Positions and
    previous rows come from bucketed sequence windows, so a page with a huge history is
    spread over many tasks.
    """
    revs = _revisions(spark, tables_dir, "page_id", "sha1", "user_name")
    bucket = F.floor(F.col("rev_id") / REV_ID_BUCKET)
    revs = sequence_lag(revs, ["page_id"], ["rev_id"], bucket, ["sha1"], prefix="prev_", position="pos")
    hashed = revs.where(F.col("sha1").isNotNull())
    hashed = sequence_lag(hashed, ["page_id", "sha1"], ["rev_id"], bucket, ["rev_id", "pos"], prefix="restored_")
    reverts = hashed.where(
        F.col("restored_rev_id").isNotNull() & (F.col("prev_sha1").isNull() | (F.col("prev_sha1") != F.col("sha1")))
    )
    return reverts.select(
        "rev_id",
        "page_id",
        "restored_rev_id",
        (F.col("pos") - F.col("restored_pos") - 1).cast("long").alias("undone"),
        F.col("user_name").alias("reverter"),
    )


def edit_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Each editor's edits grouped into sessions split by more than ``gap_minutes`` idle.

    The walk over an editor's edits runs per (editor, hour) with the previous edit and the
    session count carried across hours, so a bot with millions of edits is not one task.
    """
    revs = _revisions(spark, tables_dir, "user_name", "ts", "page_id")
    revs = revs.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
    bucket = F.floor(F.unix_micros("ts") / SESSION_BUCKET_MICROS)
    order = ["ts", "rev_id"]
    walked = sequence_lag(revs, ["user_name"], order, bucket, ["ts"], prefix="prev_")
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    walked = walked.withColumn(
        "_new", F.when(F.col("prev_ts").isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000)), 1).otherwise(0)
    )
    numbered = sequence_running_sum(walked, ["user_name"], order, bucket, "_new", "session")
    return numbered.groupBy("user_name", F.col("session").cast("int").alias("session")).agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("page_id").alias("pages"),
    )


def page_size_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each revision adds or removes relative to its parent revision.

    First revisions (parent 0) skip the join, so the many rows sharing parent id 0 never
    meet in one join partition; the others join their parent by its unique rev_id.
    """
    revs = _revisions(spark, tables_dir, "page_id", "parent_id", "size_bytes")
    firsts = revs.where(F.col("parent_id") == 0).select(
        "rev_id", "page_id", "size_bytes", F.col("size_bytes").alias("delta")
    )
    parents = revs.select(F.col("rev_id").alias("parent_id"), F.col("size_bytes").alias("parent_size"))
    others = (
        revs.where(F.col("parent_id") != 0)
        .join(parents, "parent_id", "left")
        .select("rev_id", "page_id", "size_bytes", (F.col("size_bytes") - F.col("parent_size")).alias("delta"))
    )
    return firsts.unionByName(others)


def latest_revision_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current (largest rev_id) revision of every page and the page's revision count."""
    revs = _revisions(spark, tables_dir, "page_id", "title", "ts", "user_name", "size_bytes")
    latest = F.max(F.struct("rev_id", "title", "ts", "user_name", "size_bytes")).alias("_l")
    return revs.groupBy("page_id").agg(latest, F.count(F.lit(1)).alias("revisions")).select(
        "page_id", "_l.rev_id", "_l.title", "_l.ts", "_l.user_name", "_l.size_bytes", "revisions"
    )


def dump_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pages whose kept revision is older than the history's newest, with how many
    history revisions are newer.

    The dump side is one row per id; the join keeps only history rows newer than the
    dump's revision, and the aggregate has a map-side partial step for busy pages.
    """
    pages = read_table(spark, tables_dir, "dump_pages")
    dump = (
        pages.where(F.col("id").isNotNull() & F.col("revision.id").isNotNull())
        .groupBy("id")
        .agg(F.max("revision.id").alias("dump_rev_id"))
    )
    revs = _revisions(spark, tables_dir, "page_id").select(F.col("page_id").alias("id"), "rev_id")
    newer = revs.join(dump, "id").where(F.col("rev_id") > F.col("dump_rev_id"))
    return newer.groupBy("id", "dump_rev_id").agg(
        F.max("rev_id").alias("latest_rev_id"), F.count(F.lit(1)).alias("behind")
    ).select("id", "dump_rev_id", "latest_rev_id", "behind")


def edits_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly edits split into bot, anonymous and registered, with editors and new pages."""
    revs = _revisions(spark, tables_dir, "ts", "user_id", "user_name", "parent_id").where(F.col("ts").isNotNull())
    bot = F.col("user_id") == BOT_USER_ID
    anon = F.col("user_id").isNull()
    return revs.groupBy(utc_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count(F.when(bot, 1)).alias("bot"),
        F.count(F.when(anon, 1)).alias("anonymous"),
        F.count(F.when(~anon & ~bot, 1)).alias("registered"),
        F.count_distinct("user_name").alias("editors"),
        F.count(F.when(F.col("parent_id") == 0, 1)).alias("new_pages"),
    )


def page_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose history shows two or more titles: the titles used and the current one.

    Titles are de-duplicated per page before they are gathered, so each page collects
    only its distinct titles.
    """
    revs = _revisions(spark, tables_dir, "page_id", "title")
    titles = revs.select("page_id", "title").distinct().groupBy("page_id").agg(
        F.array_sort(F.collect_list("title")).alias("titles")
    )
    current = revs.groupBy("page_id").agg(F.max(F.struct("rev_id", "title")).alias("_c"))
    moved = titles.where(F.size("titles") >= 2)
    return moved.join(current, "page_id").select("page_id", "titles", F.col("_c.title").alias("current"))


def edits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per dump title: distinct revisions whose title equals it exactly; 0 when none."""
    return _edits_per_title(spark, tables_dir, cap=None)


def edits_report_capped(spark: SparkSession, tables_dir: str, cap: int = SERVICE_REVISION_LIMIT) -> DataFrame:
    """Edits per dump title capped at the web service's per-response limit."""
    return _edits_per_title(spark, tables_dir, cap=cap)


def _edits_per_title(spark: SparkSession, tables_dir: str, cap: int | None) -> DataFrame:
    pages = read_table(spark, tables_dir, "dump_pages")
    counts = _revisions(spark, tables_dir, "title").groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    joined = enrich_titles(dump_titles(pages), counts, "n", default=0)
    edits = F.col("n").cast("long")
    if cap is not None:
        edits = F.least(edits, F.lit(cap).cast("long"))
    return joined.select("title", edits.alias("edits"))


def edits_per_category(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Per canonical category: linked pages, and edits and editors of those pages in a year.

    Revisions are first reduced to per-page edit counts and distinct (page, editor) pairs,
    so the join with the links moves pre-aggregated rows, not raw history.
    """
    links = (
        read_table(spark, tables_dir, "category_links")
        .where(F.col("category").isNotNull())
        .select("page_id", canonical_category("category").alias("category"))
        .distinct()
    )
    revs = _revisions(spark, tables_dir, "page_id", "ts", "user_name").where(
        F.col("ts").isNotNull() & in_utc_days("ts", f"{year}-01-01", f"{year}-12-31")
    )
    page_edits = revs.groupBy("page_id").agg(F.count(F.lit(1)).alias("page_edits"))
    page_editors = revs.where(F.col("user_name").isNotNull()).select("page_id", "user_name").distinct()
    counts = (
        links.join(page_edits, "page_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("page_edits"), F.lit(0)).alias("edits"))
    )
    editors = links.join(page_editors, "page_id").groupBy("category").agg(
        F.count_distinct("user_name").alias("editors")
    )
    return counts.join(editors, "category", "left").select(
        "category", "pages", F.col("edits").cast("long").alias("edits"), F.coalesce("editors", F.lit(0)).alias("editors")
    )


def monthly_changes(spark: SparkSession, tables_dir: str, month: str = "2024-12") -> DataFrame:
    """What a UTC month changed on every page edited in it.

    Compares the page's last revision of the month with its last one before: whether the page
    is new, its titles, the change in size (NULL when a size is unknown) and whether the
    content is back to what it was (``restored``); with the month's edits and named editors.
    One aggregate per page, summed up in part before the shuffle.
    """
    columns = ["page_id", "ts", "title", "user_name", "size_bytes", "sha1"]
    start = F.lit(day_start(f"{month}-01"))
    revs = _revisions(spark, tables_dir, *columns).where(F.col("ts") < start + F.expr("INTERVAL 1 MONTH"))
    inside = F.col("ts") >= start
    state = F.struct("ts", "rev_id", "title", "size_bytes", "sha1")
    pages = revs.groupBy("page_id").agg(
        F.max(F.when(~inside, state)).alias("before"),
        F.max(F.when(inside, state)).alias("after"),
        F.count(F.when(inside, 1)).alias("edits"),
        F.count_distinct(F.when(inside, F.col("user_name"))).alias("editors"),
    )
    created = F.col("before").isNull()
    size_before = F.when(created, 0).otherwise(F.col("before.size_bytes"))
    return pages.where(F.col("after").isNotNull()).select(
        "page_id",
        created.alias("created"),
        F.col("before.title").alias("title_before"),
        F.col("after.title").alias("title_after"),
        "edits",
        "editors",
        (F.col("after.size_bytes") - size_before).cast("long").alias("size_change"),
        F.coalesce(F.col("before.sha1") == F.col("after.sha1"), F.lit(False)).alias("restored"),
    )


def editor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many editors of each monthly cohort edit again in later months.

    An editor's cohort is the UTC month of the first edit with the account; edits without an
    account don't count. ``share`` is the part of the cohort that is active ``months_later``
    months on. The history is reduced to one row per editor and month before anything else.
    """
    revs = _revisions(spark, tables_dir, "user_id", "ts").where("user_id is not null and ts is not null")
    months = revs.select("user_id", utc_month("ts").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    active = months.withColumn("cohort", cohort).groupBy("cohort", later).agg(F.count(F.lit(1)).alias("active"))
    # All editors of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("active") / F.col("cohort_size"))
