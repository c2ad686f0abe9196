"""Join helpers with explicit size bounds for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilake.session import cut_lineage

def keep_present(rows: DataFrame, key: str, titles: DataFrame, title_col: str = "title") -> DataFrame:
    """Rows of a bounded list (a top-k list) whose ``key`` equals some title of ``titles``.

    A semi-join in two steps that never shuffles the big title table: the bounded list's
    distinct keys are broadcast and the titles are semi-joined against them in place;
    the matches, at most as many as the list's keys, then filter the list. Callers pass
    lists whose size is bounded by a parameter (k rows per day), never data-sized sets.
    Repeated titles do not repeat rows.
    """
    # The list is small and used twice below: materialise it once.
    rows = cut_lineage(rows)
    keys = rows.select(F.col(key).alias("_key")).distinct()
    present = (
        titles.select(F.col(title_col).alias("_key"))
        .join(F.broadcast(keys), "_key", "left_semi")
        .distinct()
    )
    return rows.join(F.broadcast(present), rows[key] == present["_key"], "left_semi")


def enrich_titles(titles: DataFrame, metric: DataFrame, column: str, default=None, key: str = "title") -> DataFrame:
    """Left lookup of ``metric`` (unique per ``key``) for every title: one row per input
    title, ``default`` where the lookup finds nothing (NULL when ``default`` is None)."""
    joined = titles.join(metric.select(key, column), key, "left")
    if default is None:
        return joined
    return joined.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
