"""What can be reached over the links of a graph: ancestors, distances, and loops.

Each loop of rounds ends by itself, whatever loops the graph has. A round works on what the one
before has newly found and writes its result to the work folder, so plans stay short. The driver
sees counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilake.operators.graph import resolve_chains
from wikilake.session import store


def ancestors(links: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All nodes above each node: ``child``, ``ancestor`` and ``depth``, the fewest links that lead there.

    A node may have many parents, and links may form loops, whose nodes are then ancestors of each
    other. No node is its own ancestor; links to itself and repeated links change nothing.

    Round n joins the pairs found at depth n - 1 with the links above them. Pairs whose ancestor has no parents,
    such as those of the top node, which everything leads to, are left out of it.
    """
    links = links.select(F.col(child).alias("child"), F.col(parent).alias("ancestor")).where("child != ancestor").distinct()
    links = store(links)
    inner = links.select(F.col("child").alias("ancestor"), F.lit(True).alias("goes_on")).distinct()
    links = store(links.join(inner, "ancestor", "left").select("child", "ancestor", F.coalesce("goes_on", F.lit(False)).alias("goes_on")))
    up = links.toDF("middle", "above", "above_goes_on")
    depth, found = 1, links.withColumn("depth", F.lit(1))
    newest = found
    while True:
        depth += 1
        step = newest.where("goes_on").join(up, F.col("ancestor") == F.col("middle")).where("child != above")
        step = step.select("child", F.col("above").alias("ancestor"), F.col("above_goes_on").alias("goes_on"))
        step = step.dropDuplicates(["child", "ancestor"]).join(found, ["child", "ancestor"], "left_anti")
        newest = store(step.withColumn("depth", F.lit(depth)))
        if newest.isEmpty():
            return found.select("child", "ancestor", "depth")
        found = found.unionByName(newest)


def distances(links: DataFrame, start: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every node that can be reached from the ``node`` rows of ``start``, with ``steps``, the fewest links to it.

    Links into nodes that have been reached are dropped as the search goes on, so each round only
    reads what may still lead to a new one.
    """
    newest = store(start.select("node", F.lit(0).alias("steps")).distinct())
    left = links.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src is not null and dst is not null")
    steps, found = 0, newest
    while True:
        steps += 1
        left = store(left.join(newest.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))
        reached = left.join(newest.select(F.col("node").alias("src")), "src", "left_semi")
        newest = store(reached.select(F.col("dst").alias("node"), F.lit(steps).alias("steps")).distinct())
        if newest.isEmpty():
            return found
        found = found.unionByName(newest)


def walk_lengths(edges: DataFrame, src: str = "title", dst: str = "target") -> DataFrame:
    """How the walk from each node ends if every node has one edge at most: ``kind`` and ``length``.

    ``chain``: it ends at a node without an edge, after ``length`` edges. ``loop``: it comes back to the
    node itself, on a loop of ``length`` nodes. ``into_loop``: it enters a loop after ``length`` edges.
    """
    edges = edges.select(F.col(src).alias("node"), F.col(dst).alias("to"))
    walks = store(resolve_chains(edges, "node", "to"))
    chains = walks.where("final is not null").select("node", F.lit("chain").alias("kind"), F.col("hops").alias("length"))
    caught = store(edges.join(walks.where("final is null"), "node", "left_semi"))

    # Jumps of doubling length lead ever fewer nodes away from their loops. Once the nodes they lead to
    # stay as many, these lead to each other, so they are those of the loops.
    jumps, before = caught, None
    while (count := jumps.select("to").distinct().count()) != before:
        before = count
        jumps = store(jumps.join(jumps.toDF("to", "next"), "to").select("node", F.col("next").alias("to")))
    rings = store(caught.join(jumps.select(F.col("to").alias("node")).distinct(), "node", "left_semi"))

    # Within a loop, every node learns the least node of a stretch ahead, which doubles until it is the whole loop.
    marks, changed = rings.select("node", "to", F.col("node").alias("least")), count
    while changed:
        ahead = marks.toDF("to", "next", "ahead")
        marks = marks.join(ahead, "to").select(
            "node", F.col("next").alias("to"), F.least("least", "ahead").alias("least"), (F.col("ahead") < F.col("least")).alias("new")
        )
        marks = store(marks)
        changed = marks.where("new").count()
        marks = marks.drop("new")
    sizes = marks.groupBy("least").agg(F.count("*").cast("int").alias("length"))
    loops = marks.join(sizes, "least").select("node", F.lit("loop").alias("kind"), "length")

    tails = resolve_chains(caught.join(rings, "node", "left_anti"), "node", "to")
    return chains.unionByName(loops).unionByName(tails.select("node", F.lit("into_loop").alias("kind"), F.col("hops").alias("length")))
