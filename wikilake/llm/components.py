"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilake.session import store


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest reachable node of every node: columns ``node`` and ``component``.

    Nodes are numbers. In turns, every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows, until nothing changes; the links then form stars
    around the smallest node of each component. The number of rounds grows with the
    logarithm of the component size. A hub's links are aggregated before they are joined
    and never gathered into one row, and each round is written to the checkpoint folder.
    Null nodes and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    edges = store(edges.distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _to_smallest(both, F.col("v") > F.col("u")).distinct()
        edges = store(_to_smallest(edges, F.lit(True)).distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(edges: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours of each node, and the node itself, to the smallest of them all."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = edges.where(moved).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return linked.union(own).where("u != v")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
