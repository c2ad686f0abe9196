"""Operators over parsed dump pages (one row per ``<page>`` record)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilake.session import store


def page_index(pages: DataFrame) -> DataFrame:
    """``id, title, timestamp``: the revision timestamp lifted to the top level, as text."""
    return pages.select(
        F.col("id").cast("long").alias("id"),
        F.col("title"),
        F.col("revision.timestamp").alias("timestamp"),
    )


def page_titles(pages: DataFrame) -> DataFrame:
    """The ``title`` of every page row, repeats and NULLs kept."""
    return pages.select("title")


def drop_empty_titles(titles: DataFrame) -> DataFrame:
    """Titles other than the empty string; NULL goes too, a blank ``" "`` stays."""
    return titles.where(F.col("title") != "")


def dump_titles(pages: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty titles of the dump (a blank title is a title)."""
    return pages.select("title").where(F.col("title").isNotNull() & (F.col("title") != "")).distinct()


def newest_row_value(pages: DataFrame, key: str, value: Column) -> DataFrame:
    """Per non-NULL ``key`` (``id`` or ``title``), ``value`` of its row with the largest ``revision.id``.

    Ties go to the smaller text by code point, then to the smaller title; NULL revision ids
    and texts rank last. ``value`` is an expression over the page row. It is computed before
    the shuffle, which carries a hash in place of the text. Only keys whose newest revision
    comes with different texts are read a second time, with their texts.
    """
    text = F.col("revision.text")
    age = [
        F.col("revision.id").isNull().alias("k0"),
        (-F.col("revision.id")).alias("k1"),
        text.isNull().alias("k2"),
    ]
    rest = [F.col("title").isNull().alias("k3"), F.col("title").alias("k4"), value.alias("value")]
    mark = F.xxhash64(text)
    keyed = pages.where(F.col(key).isNotNull())
    rows = keyed.select(
        key,
        F.struct(*age, mark.alias("mark"), *rest).alias("low"),
        F.struct(*age, F.bitwise_not(mark).alias("mark")).alias("high"),
    )
    newest = rows.groupBy(key).agg(F.min("low").alias("low"), F.min("high").alias("high"))
    newest = store(
        newest.select(key, "low.value", (F.col("low.mark") != F.bitwise_not(F.col("high.mark"))).alias("tied"))
    )
    # Stored by themselves, so that Spark knows their size when it plans the join.
    tied = store(newest.where("tied").select(key))
    again = keyed.join(tied, key, "left_semi").select(key, F.struct(*age, text.alias("text"), *rest).alias("row"))
    settled = again.groupBy(key).agg(F.min("row").alias("row")).select(key, "row.value")
    return newest.where("not tied").select(key, "value").unionByName(settled)
