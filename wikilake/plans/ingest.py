"""Ingest jobs: validated, de-duplicated tables written for downstream use, with bad
rows kept in a quarantine instead of being dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.operators.revisions import distinct_revisions
from wikilake.operators.views import IDENTITY, latest_per_identity, task_count
from wikilake.session import fresh_dir
from wikilake.sources.tables import read_table


def ingest_pageviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate the view log.

    A row is bad when its project is not a known project code, its article is NULL, or
    its views are NULL or negative (first reason wins); bad rows go to ``quarantine``.
    Good rows keep one row per delivery identity (latest load, larger views on a tie) and
    are written partitioned by project and day, replacing only the partitions they hold.
    """
    out = output_dir or fresh_dir(spark, "ingest_pageviews")
    views = read_table(spark, tables_dir, "pageviews")
    projects = read_table(spark, tables_dir, "wiki_projects").select("project").distinct()
    known = projects.withColumn("_known", F.lit(True))
    tagged = views.join(known, "project", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), "unknown_project")
        .when(F.col("article").isNull(), "null_article")
        .when(F.col("views").isNull() | (F.col("views") < 0), "bad_views"),
    ).drop("_known")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    good = latest_per_identity(tagged.where(F.col("reason").isNull()), tasks=task_count(views))
    clean = good.select(
        "hour", "day", "project", "article", "access", "agent", "collector", "views", "loaded_at"
    )
    # Rebalanced by (project, day): adaptive execution packs small partitions into few
    # files and splits a hot one, such as the front page's busiest day, across tasks.
    (
        clean.hint("rebalance", "project", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("project", "day")
        .parquet(f"{out}/clean")
    )
    stored = spark.read.parquet(f"{out}/clean")
    return stored.select("hour", "day", "project", "article", "access", "agent", "collector", "views", "loaded_at")


def ingest_revisions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The revision history once per rev_id with two checks: ``parent_ok`` (parent 0 for
    the page's first revision, or an earlier revision of the same page) and ``has_ts``.
    Written as the de-duplicated revision table when ``output_dir`` is given.

    First revisions are checked against the page's smallest rev_id; other revisions join
    their parent by (page_id, rev_id), a unique key, so no page's rows meet in one task.
    """
    revs = distinct_revisions(read_table(spark, tables_dir, "revisions"))
    firsts = revs.groupBy("page_id").agg(F.min("rev_id").alias("first_rev"))
    parents = revs.select("page_id", F.col("rev_id").alias("parent_id"), F.lit(True).alias("_parent"))
    zero = revs.where(F.col("parent_id") == 0).join(firsts, "page_id", "left").withColumn(
        "parent_ok", F.coalesce(F.col("rev_id") == F.col("first_rev"), F.lit(False))
    ).drop("first_rev")
    other = revs.where(F.col("parent_id") != 0).join(parents, ["page_id", "parent_id"], "left").withColumn(
        "parent_ok", F.coalesce(F.col("_parent") & (F.col("parent_id") < F.col("rev_id")), F.lit(False))
    ).drop("_parent")
    cols = ["rev_id", "page_id", "title", "parent_id", "ts", "user_id", "user_name", "comment", "minor", "size_bytes", "sha1"]
    checked = zero.select(*cols, "parent_ok").unionByName(other.select(*cols, "parent_ok"))
    checked = checked.withColumn("has_ts", F.col("ts").isNotNull())
    out = output_dir or fresh_dir(spark, "ingest_revisions")
    checked.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
