"""Parquet tables of a data folder, read in batch or as a stream.

A data folder holds one parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Readers return plain DataFrames, so column pruning and filter
pushdown reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "dump_pages",
    "dump_xml",
    "pageviews",
    "revisions",
    "category_links",
    "category_parents",
    "api_responses",
    "title_lines",
    "wiki_projects",
    "topic_words",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: each new part file becomes new input.

    The schema is taken from the table as it is now. A table stored as a single file is
    streamed through a name filter on its folder, because a file stream needs a folder.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)
