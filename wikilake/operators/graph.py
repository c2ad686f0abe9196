"""Iterative graph operators on DataFrames: redirect chain resolution and PageRank.

Both loop on the driver over small scalars only (a row count, a sum, a maximum); the
graph stays distributed. Each round's table is checkpointed to the reliable checkpoint
folder, so plans stay flat and a lost executor costs one round, not the whole lineage.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilake.session import cut_lineage, store


def resolve_chains(edges: DataFrame, src: str = "title", dst: str = "target") -> DataFrame:
    """Follow single-successor edges (each ``src`` at most once) to their end.

    Returns one row per ``src``: ``final``, the first node reached that has no edge, and
    ``hops``, the edges followed; both NULL when the walk enters a loop.

    Pointer doubling: in every round the walks that are still under way jump on by the jump
    of the node they have reached, so their length doubles. Walks that have ended take no
    further part but to be looked up. As every chain holds walks of all shorter lengths, a
    round in which no walk ends leaves only those caught in loops.
    """
    jump = cut_lineage(edges.select(F.col(src).alias("node"), F.col(dst).alias("to"), F.lit(1).cast("long").alias("hops")))
    nodes = jump.select(F.col("node").alias("key"))
    ended = F.col("key").isNull().alias("ended")
    jump = cut_lineage(jump.join(nodes, jump["to"] == nodes["key"], "left").select("node", "to", "hops", ended))
    done, walking = jump.where("ended"), jump.where("not ended")
    before, left = None, walking.count()
    while left and left != before:
        step = done.unionByName(walking).toDF("mid", "to2", "hops2", "ended2")
        jump = cut_lineage(
            walking.join(step, F.col("to") == F.col("mid")).select(
                "node",
                F.col("to2").alias("to"),
                (F.col("hops") + F.col("hops2")).alias("hops"),
                F.col("ended2").alias("ended"),
            )
        )
        done, walking = done.unionByName(jump.where("ended")), jump.where("not ended")
        before, left = left, walking.count()
    looped = walking.select("node", F.lit(None).cast("string").alias("to"), F.lit(None).cast("long").alias("hops"))
    return (
        done.drop("ended")
        .unionByName(looped)
        .select(F.col("node").alias(src), F.col("to").alias("final"), F.col("hops").cast("int").alias("hops"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 1000,
    node: str = "title",
    rounds_per_job: int = 16,
) -> DataFrame:
    """PageRank with uniform teleport; the rank of pages without out-links is spread over
    all pages. ``edges`` are distinct (src, dst) pairs between nodes.

    The ranks r solve r = (1-d)/N + d (M r + s(r)/N), where s(r) is the rank held by pages
    without out-links, a scalar. That makes r proportional to the solution x of
    x = (1-d)/N + d M x, so the rounds iterate x with no global scalar at all and r is x
    divided by its sum at the end.

    Nodes are numbered once, so the rounds join and shuffle numbers instead of names. The edge
    table, with one weight-0 self row per node that carries the old value, is
    built once, partitioned by source and cached. A round is one join with the current
    values and one sum by target. ``rounds_per_job`` rounds run as one job and are
    checkpointed together; then one small aggregate returns the largest relative change
    of the last round, and iteration stops below ``tol``.
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that every later read sees the same numbers.
    names = store(nodes.select(F.col(node).alias("name")).distinct().withColumn("v", F.monotonically_increasing_id()))
    vertices = names.select("v")
    n = vertices.count()
    if n == 0:
        return names.select(F.col("name").alias(node), F.lit(0.0).alias("rank"))
    for end in ("src", "dst"):
        edges = edges.join(names.select(F.col("name").alias(end), F.col("v").alias("_v")), end).drop(end).withColumnRenamed("_v", end)
    edges = store(edges.select("src", "dst"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"), F.lit(False).alias("self"))
    selves = vertices.select(
        F.col("v").alias("src"), F.col("v").alias("dst"), F.lit(0.0).alias("w"), F.lit(True).alias("self")
    )
    graph = links.unionByName(selves).repartition(parts, "src").cache()
    base = (1.0 - damping) / n
    x = cut_lineage(vertices.select("v", F.lit(1.0 / n).alias("x")).repartition(parts, "v"))
    with _static_plans(spark):
        x = _iterate(graph, x, base, damping, tol, max_iter, rounds_per_job)
    graph.unpersist()
    total = x.agg(F.sum("x")).first()[0]
    return x.join(names, "v").select(F.col("name").alias(node), (F.col("x") / F.lit(total)).alias("rank"))


@contextlib.contextmanager
def _static_plans(spark):
    """Run the rounds without adaptive re-planning, then restore the session setting.

    Every round joins the edge table, partitioned by source, with values partitioned by
    node into the same number of partitions, so the join needs no shuffle; adaptive
    coalescing would break that co-partitioning and re-plan each of the many small
    stages.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _iterate(
    graph: DataFrame, x: DataFrame, base: float, damping: float, tol: float, max_iter: int, per_job: int
) -> DataFrame:
    """Rounds of x = base + d M x, ``per_job`` rounds per checkpointed job, until the
    largest relative change of the last round is below ``tol``."""
    done = 0
    while done < max_iter:
        for _ in range(min(per_job, max_iter - done)):
            msgs = graph.join(x.select(F.col("v").alias("src"), "x"), "src").select(
                F.col("dst").alias("v"),
                (F.col("x") * F.col("w")).alias("c"),
                F.when(F.col("self"), F.col("x")).alias("old"),
            )
            x = msgs.groupBy("v").agg(F.sum("c").alias("c"), F.max("old").alias("old")).select(
                "v", (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"), "old"
            )
            done += 1
        x = cut_lineage(x)
        change = x.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        if change is None or change < tol:
            return x
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")
