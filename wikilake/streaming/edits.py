"""Edit counts per page and day from the revision history read as a stream.

Copies of a revision may arrive in any later micro-batch, so revisions are
de-duplicated on ``rev_id`` in streaming state (without expiry: a copy can come at any
time). The de-duplicated stream is counted per (page, day, editor) in update mode; each
micro-batch logs the counts it changed to its own folder, and the final table sums the
latest counts per page and day. Distinct editors are the (page, day, editor) keys, so no
distinct count is needed in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.functions.time import utc_date
from wikilake.operators.stores import read_or_none
from wikilake.session import fresh_dir
from wikilake.sources.tables import stream_table

BOT_USER_ID = 2


def stream_edit_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Edits, distinct editors and bot edits per page and UTC day, from revisions read as
    a stream. Running it again with the same ``output_dir`` resumes from its checkpoint."""
    out = output_dir or fresh_dir(spark, "stream_edit_counts")
    stream = stream_table(spark, tables_dir, "revisions", max_files_per_trigger)
    revs = stream.where(F.col("ts").isNotNull()).dropDuplicates(["rev_id"])
    counts = revs.groupBy("page_id", utc_date("ts").alias("day"), "user_name").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count(F.when(F.col("user_id") == BOT_USER_ID, 1)).alias("bot_edits"),
    )

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(log_batch)
        .option("checkpointLocation", f"{out}/_checkpoints/counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = read_or_none(spark, f"{out}/updates")
    if log is None:
        return spark.createDataFrame([], "page_id bigint, day date, edits bigint, editors bigint, bot_edits bigint")
    # Counts only grow, so the largest logged value per key is its final value.
    final = log.groupBy("page_id", "day", "user_name").agg(
        F.max("edits").alias("edits"), F.max("bot_edits").alias("bot_edits")
    )
    return final.groupBy("page_id", "day").agg(
        F.sum("edits").alias("edits"),
        F.count("user_name").alias("editors"),
        F.sum("bot_edits").alias("bot_edits"),
    )
