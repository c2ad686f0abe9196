"""Ordered-sequence operators (previous row, position, running sum) that stay balanced
when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
Here the order is also cut into buckets by a monotone bucket expression (a rev_id range,
an hour of time), so each window partition is one (key, bucket) pair and holds a
bounded number of rows. One summary row per (key, bucket) carries what crosses bucket
borders (the bucket's last row, its row count, its sum); a window over those few
summary rows per key gives the previous bucket's values, and a join on (key, bucket)
brings them back. Keys must be non-NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_windows(keys: list[str], order: list[str]):
    within = Window.partitionBy(*keys, "_bk").orderBy(*order)
    across = Window.partitionBy(*keys).orderBy("_bk")
    return within, across


def sequence_lag(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str],
    prefix: str = "prev_",
    position: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the
    same key in ``order`` (NULL on the key's first row). With ``position``, also add the
    1-based position of the row within its key. ``bucket`` must not decrease along
    ``order`` within a key."""
    within, across = _bucket_windows(keys, order)
    marked = df.withColumn("_bk", bucket).withColumn("_rn", F.row_number().over(within))
    for c in carry:
        marked = marked.withColumn(f"_lag_{c}", F.lag(c).over(within))
    last = F.max(
        F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"_c_{c}") for c in carry])
    )
    summary = marked.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    summary = summary.select(
        *keys,
        "_bk",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(across).alias("_prev_last"),
    )
    out = marked.join(summary, [*keys, "_bk"])
    for c in carry:
        out = out.withColumn(
            prefix + c, F.when(F.col("_rn") == 1, F.col("_prev_last")[f"_c_{c}"]).otherwise(F.col(f"_lag_{c}"))
        )
    if position:
        out = out.withColumn(position, (F.col("_before") + F.col("_rn")).cast("long"))
    return out.drop("_bk", "_rn", "_before", "_prev_last", *[f"_lag_{c}" for c in carry])


def sequence_running_sum(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the key's rows up to and including this
    one in ``order``."""
    within, across = _bucket_windows(keys, order)
    marked = df.withColumn("_bk", bucket).withColumn(
        "_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = marked.groupBy(*keys, "_bk").agg(F.sum(value).alias("_s"))
    summary = summary.select(
        *keys,
        "_bk",
        F.coalesce(F.sum("_s").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    out = marked.join(summary, [*keys, "_bk"])
    return out.withColumn(out_col, F.col("_before") + F.col("_run")).drop("_bk", "_run", "_before")
