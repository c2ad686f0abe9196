"""Small helpers for jobs that keep a stored table across runs.

Every run writes its data to a folder of its own and then appends one file to the store's
log, which names what the run has finished. Readers only see what the log names, and nothing
written earlier is replaced. So a run that stops at any point leaves the store as it was,
and running it again gives the full result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def new_run() -> str:
    """A name for a run's own folders."""
    return uuid.uuid4().hex


def read_log(spark: SparkSession, store: str) -> DataFrame | None:
    """What finished runs have recorded, or None before the first one."""
    return read_or_none(spark, f"{store}/_log")


def append_log(entries: DataFrame, store: str) -> None:
    """Record a finished run; its rows go into one file, so they appear together."""
    entries.coalesce(1).write.mode("append").parquet(f"{store}/_log")
