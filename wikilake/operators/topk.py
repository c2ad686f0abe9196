"""Top-k lists.

A single list uses ``orderBy().limit()``, which plans as ``TakeOrderedAndProject``: each
task keeps its own k best rows and only those reach the final merge. Per-group lists use
``row_number()`` filtered to ``<= k``, which Spark plans with a group limit before the
shuffle (``WindowGroupLimit``), so only k rows per group and task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, value: str = "views", key: str = "article") -> DataFrame:
    """The k rows with the largest ``value``, ties by ``key`` ascending, with ``rank`` 1..k."""
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    # At most k rows, so a window without partitions is a single small task.
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, value: str = "views", key: str = "article") -> DataFrame:
    """Per group, the k rows with the largest ``value`` (ties by ``key``), with ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = df.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)


def rank_in_groups(df: DataFrame, group: list[str], value: str = "views", key: str = "article", prefix: int = 2) -> DataFrame:
    """Add ``rank``: the 1-based position in ``group`` by ``value`` descending, then ``key``
    ascending, for every row (not only the top), without one task per group.

    rank = (rows of the group with a larger value) + (position among rows with the same
    value, by key). The first term comes from a window over the group's distinct values,
    far fewer than its rows; the second from the bucketed sequence operator with the
    first ``prefix`` characters of the key as buckets, so even a huge tie (all articles
    with one view) is spread over many tasks. ``key`` must be unique within a group.
    """
    from wikilake.operators.sequence import sequence_lag

    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy(*group).orderBy(F.col(value).desc())
    counts = counts.select(
        *group,
        value,
        F.coalesce(F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above"),
    )
    placed = sequence_lag(df, [*group, value], [key], F.substring(F.col(key), 1, prefix), [], position="_pos")
    ranked = placed.join(counts, [*group, value])
    return ranked.withColumn("rank", (F.col("_above") + F.col("_pos")).cast("int")).drop("_above", "_pos")
