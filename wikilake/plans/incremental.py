"""Jobs that keep stored tables current across runs: daily views updated from newly
loaded rows, a page index merged from dump batches, and topic labels for new titles.

Each job has a one-run function that a scheduler calls with the new input, and a job
function that replays the whole input as a sequence of runs and returns the final table,
which equals one run over everything.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.operators.stores import append_log, new_run, read_log
from wikilake.operators.views import IDENTITY, latest_per_identity, task_count, usable_rows
from wikilake.functions.time import utc_date
from wikilake.session import fresh_dir
from wikilake.session import store as table
from wikilake.sources.tables import read_table

# ---------------------------------------------------------------- daily views

#: Files per day that a run writes its deliveries to, at most.
DAY_FILES = 16


def update_daily_views(spark: SparkSession, store: str, new_rows: DataFrame, mark: _dt.datetime | None = None) -> None:
    """Fold view-log rows loaded after the store's high mark into the stored tables.

    The store keeps every counted delivery (``deliveries``, one row per identity, the
    latest load) and the daily totals (``daily``). A run writes the days touched by new rows
    anew, so late rows correct their own day and restatements replace the earlier count. The
    log then tells, with the new high mark, which run holds each day.
    """
    log = read_log(spark, store)
    last = None if log is None else log.agg(F.max("mark")).first()[0]
    rows = new_rows if last is None else new_rows.where(F.col("loaded_at") > F.lit(last))
    if mark is not None:
        rows = rows.where(F.col("loaded_at") <= F.lit(mark))
    rows = usable_rows(rows).select(*IDENTITY, "views", "loaded_at")
    mark = mark or rows.agg(F.max("loaded_at")).first()[0]
    if mark is None:
        return
    touched = table(rows.select(utc_date("hour").alias("day")).distinct())
    if log is not None:
        rows = rows.unionByName(read_days(spark, store, "deliveries").join(touched, "day", "left_semi").select(*rows.columns))
    run = new_run()
    merged = latest_per_identity(rows, day_files=DAY_FILES, tasks=task_count(rows))
    merged.write.partitionBy("day").parquet(f"{store}/deliveries/run={run}")
    merged = spark.read.schema(merged.schema).parquet(f"{store}/deliveries/run={run}")
    daily = merged.groupBy("project", "article", "day").agg(F.sum("views").alias("views"))
    daily.hint("rebalance", "day").write.partitionBy("day").parquet(f"{store}/daily/run={run}")
    entry = spark.createDataFrame([(run, mark)], "run string, mark timestamp")
    append_log(entry.join(touched, F.lit(True), "left"), store)


def read_days(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Each day of a stored table from the last finished run that wrote it."""
    live = read_log(spark, store).where("day is not null").groupBy("day").agg(F.max_by("run", "mark").alias("run"))
    return spark.read.parquet(f"{store}/{table}").join(live, ["run", "day"], "left_semi").drop("run")


def incremental_daily_views(
    spark: SparkSession, tables_dir: str, runs: int = 4, store: str | None = None
) -> DataFrame:
    """Daily views per project and article kept by incremental runs over the view log.

    The log is replayed in ``runs`` runs cut at evenly spaced ``loaded_at`` marks; each run
    processes only rows loaded since the previous mark.
    """
    store = store or fresh_dir(spark, "incremental_daily_views")
    views = read_table(spark, tables_dir, "pageviews")
    bounds = views.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    if bounds[0] is not None:
        lo, hi = bounds
        cuts = [lo + (hi - lo) * (i + 1) // runs for i in range(runs)]
        cuts[-1] = hi
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        for cut in cuts:
            update_daily_views(spark, store, views, mark=epoch + _dt.timedelta(microseconds=cut))
    log = read_log(spark, store)
    if log is None or log.where("day is not null").isEmpty():
        return spark.createDataFrame([], "project string, article string, day date, views bigint")
    return read_days(spark, store, "daily").select("project", "article", "day", "views")


# ---------------------------------------------------------------- page index


def _index_rows(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("id").isNotNull()).select(
        "id",
        "title",
        F.col("revision.id").alias("rev_id"),
        F.col("revision.timestamp").alias("timestamp"),
    )


def best_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the largest rev_id (NULL lowest), then a non-NULL title, the
    smaller title, the smaller timestamp text. The order is total, so merging is
    associative and commutative: any batching gives the same index."""
    key = F.struct(
        F.col("rev_id").isNull().alias("k0"),
        (-F.col("rev_id")).alias("k1"),
        F.col("title").isNull().alias("k2"),
        F.col("title").alias("title"),
        F.col("timestamp").isNull().alias("k3"),
        F.col("timestamp").alias("timestamp"),
        F.col("rev_id").alias("rev_id"),
    )
    best = rows.groupBy("id").agg(F.min(key).alias("_b"))
    return best.select("id", "_b.title", "_b.rev_id", "_b.timestamp")


def merge_page_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of dump page rows into the stored page index.

    Each merge writes a new snapshot of the index and then records it with the batch id in
    the store's log. A batch already merged is skipped, and a merge stopped before it is
    recorded leaves the previous snapshot current, so rerunning it is safe.
    """
    log = read_log(spark, store)
    if log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty():
        return
    merged = best_per_id(_index_rows(batch))
    if log is not None:
        merged = best_per_id(merged.unionByName(read_page_index(spark, store)))
    number = 1 if log is None else log.agg(F.max("number")).first()[0] + 1
    run = new_run()
    merged.write.parquet(f"{store}/index/{run}")
    append_log(spark.createDataFrame([(number, batch_id, run)], "number long, batch_id string, run string"), store)


def read_page_index(spark: SparkSession, store: str) -> DataFrame:
    """The page index as the last finished merge left it."""
    run = read_log(spark, store).agg(F.max_by("run", "number")).first()[0]
    return spark.read.parquet(f"{store}/index/{run}").select("id", "title", "rev_id", "timestamp")


def merge_page_index(spark: SparkSession, tables_dir: str, batches: int = 4, store: str | None = None) -> DataFrame:
    """The page index after merging all dump rows, fed as ``batches`` batches split by a
    hash of the whole row."""
    store = store or fresh_dir(spark, "merge_page_index")
    pages = read_table(spark, tables_dir, "dump_pages")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in pages.columns]), F.lit(batches))
    for b in range(batches):
        merge_page_batch(spark, store, pages.where(bucket == b), f"batch-{b}")
    return read_page_index(spark, store)


# ---------------------------------------------------------------- topic labels


def label_new_titles(spark: SparkSession, store: str, title_lines: DataFrame, topic_words: DataFrame, run_id: str) -> None:
    """Label the distinct non-empty titles of ``title_lines`` that the store lacks; a run id
    that the store's log already holds is skipped."""
    from wikilake.plans.topics import lexicon_labels, title_file_lines

    log = read_log(spark, store)
    titles = title_file_lines(title_lines).distinct()
    if log is not None:
        if not log.where(F.col("run_id") == run_id).isEmpty():
            return
        titles = titles.join(read_labels(spark, store).select("title"), "title", "left_anti")
    run = new_run()
    lexicon_labels(titles, topic_words).select("title", "category").write.parquet(f"{store}/labels/run={run}")
    append_log(spark.createDataFrame([(run_id, run)], "run_id string, run string"), store)


def read_labels(spark: SparkSession, store: str) -> DataFrame:
    """Title and category from all finished runs."""
    runs = read_log(spark, store).select("run")
    return spark.read.parquet(f"{store}/labels").join(runs, "run", "left_semi").select("title", "category")


def incremental_categorize_titles(
    spark: SparkSession, tables_dir: str, runs: int = 4, store: str | None = None
) -> DataFrame:
    """The label table after ``runs`` runs, each over title files that arrived since the last
    one; only titles not labelled before are labelled."""
    store = store or fresh_dir(spark, "incremental_categorize_titles")
    lines = read_table(spark, tables_dir, "title_lines")
    words = read_table(spark, tables_dir, "topic_words")
    for k in range(runs):
        arrived = F.pmod(F.xxhash64("file"), F.lit(runs)) == k
        label_new_titles(spark, store, lines.where(arrived), words, f"run-{k:05d}")
    return read_labels(spark, store)
