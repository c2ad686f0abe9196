"""Structured Streaming jobs over the view log read as a stream of files.

Rows arrive in ``loaded_at`` order. Lateness is judged per row against its own deadline
(``loaded_at`` at most L after the end of its UTC day or hour), so the result does not
depend on how the stream is cut into micro-batches. Late rows go to a file sink of their
own.

Each micro-batch writes the latest on-time delivery of every identity it brings to its own
folder of an update log (idempotent when a batch is replayed after a restart). The final
table is folded from the log, again by the latest delivery, so a restatement replaces the
earlier count in whichever batch it comes. As the log holds all there is to know about
earlier batches, the stream keeps no identities in memory between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.operators.stores import read_or_none
from wikilake.operators.topk import top_k_per_group
from wikilake.operators.views import IDENTITY, daily_totals, latest_per_identity, task_count, usable_rows
from wikilake.functions.time import SECONDS_PER_DAY
from wikilake.session import fresh_dir
from wikilake.sources.tables import stream_table


def _deadline_by_day(lateness_hours: int) -> F.Column:
    day_end = (F.floor(F.unix_seconds("hour") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    return F.timestamp_seconds(day_end + F.lit(lateness_hours * 3600))


def _deadline_by_hour(lateness_hours: int) -> F.Column:
    return F.timestamp_seconds(F.unix_seconds("hour") + F.lit(3600 + lateness_hours * 3600))


def _run_identity_stream(stream: DataFrame, deadline: F.Column, out: str, available_now: bool = True) -> None:
    """Split late rows off and log the latest delivery per identity of each micro-batch."""
    on_time = F.col("loaded_at") <= deadline
    late = (
        stream.withColumn("deadline", deadline)
        .where(~on_time)
        .writeStream.format("parquet")
        .option("path", f"{out}/late")
        .option("checkpointLocation", f"{out}/_checkpoints/late")
    )

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_identity(batch).drop("day")
        latest.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    updates = (
        usable_rows(stream.where(on_time))
        .writeStream.foreachBatch(log_batch)
        .option("checkpointLocation", f"{out}/_checkpoints/updates")
    )
    if available_now:
        late, updates = late.trigger(availableNow=True), updates.trigger(availableNow=True)
    queries = [late.start(), updates.start()]
    for q in queries:
        q.awaitTermination()


def _folded(spark: SparkSession, out: str) -> DataFrame:
    """The latest delivery per identity over the whole update log."""
    log = read_or_none(spark, f"{out}/updates")
    if log is None:
        schema = "collector string, hour timestamp, project string, article string, access string, agent string, "
        return spark.createDataFrame([], schema + "views bigint, loaded_at timestamp, day date")
    return latest_per_identity(log.select(*IDENTITY, "loaded_at", "views"), tasks=task_count(log))


def stream_daily_views(
    spark: SparkSession,
    tables_dir: str,
    lateness_hours: int = 48,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily views per project and article from the view log read as a stream; rows
    loaded more than ``lateness_hours`` after the end of their UTC day go to
    ``<output_dir>/late``. Running it again with the same ``output_dir`` resumes from the
    checkpoints and only reads new files."""
    out = output_dir or fresh_dir(spark, "stream_daily_views")
    stream = stream_table(spark, tables_dir, "pageviews", max_files_per_trigger)
    _run_identity_stream(stream, _deadline_by_day(lateness_hours), out)
    return daily_totals(_folded(spark, out))


def stream_hourly_top(
    spark: SparkSession,
    tables_dir: str,
    lateness_hours: int = 6,
    k: int = 10,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The k most viewed articles per project and hour from the view log read as a
    stream; rows loaded more than ``lateness_hours`` after the end of their hour do not
    count."""
    out = output_dir or fresh_dir(spark, "stream_hourly_top")
    stream = stream_table(spark, tables_dir, "pageviews", max_files_per_trigger)
    _run_identity_stream(stream, _deadline_by_hour(lateness_hours), out)
    # The log is dealt out by day; with the day among the keys, it need not be shuffled again.
    per_hour = _folded(spark, out).groupBy("project", "hour", "article", "day").agg(F.sum("views").alias("views"))
    return top_k_per_group(per_hour, ["project", "hour"], k).select("project", "hour", "rank", "article", "views")
