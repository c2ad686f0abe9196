"""Session helpers: a tuned builder and the shared work folder for side outputs.

Jobs that write side outputs, checkpoints or incremental stores put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point to
shared storage; only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_ROOT_KEY = "wikilake.work.root"


def build_session(app_name: str = "wikilake", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time and
    splits skewed join partitions; the session time zone is UTC so that printed
    timestamps match the UTC days the jobs compute.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder for side outputs and checkpoints, read from ``spark.checkpoint.dir``.

    A local session without that setting gets one temporary folder per session, which is
    also registered as the checkpoint folder. A cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    cached = spark.conf.get(_WORK_ROOT_KEY, None)
    if cached:
        return cached
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for side outputs and checkpoints")
        root = tempfile.mkdtemp(prefix="wikilake-")
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    spark.conf.set(_WORK_ROOT_KEY, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later plans start from it.

    Used by iterative jobs (graph walks, rank iteration) whose plans would otherwise grow
    with every round. The data is written to the reliable checkpoint folder, so it
    survives the loss of executors.
    """
    work_root(df.sparkSession)
    # Cached first, so the checkpoint write reads the rows instead of computing them again.
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def store(df):
    """Write ``df`` to the work folder as a table of its own and read it from there.

    Like :func:`cut_lineage`, but as compressed columns and without holding rows in executor
    memory; the partitioning of ``df`` is lost.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
