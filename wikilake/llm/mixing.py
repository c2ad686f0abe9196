"""Mixing sources of text to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks of equally many words. Sources get whole numbers of blocks by
the highest quotients of their targets (target / 1, / 3, / 5, ...), and so do the shards of a
source by their sizes. Each shard lays its documents in a seeded random order, cuts the line
into blocks and takes its quota of consecutive blocks from a seeded start, going round again
where the quota exceeds the shard. No task needs more than one shard, however large a source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikilake.session import store
from wikilake.sources.tables import read_table

#: Most times that the mix repeats a text.
MAX_REPEATS = 3

#: Words a shard of a source holds, about.
SHARD_WORDS = 5_000_000

#: Documents a shard of a source holds, at most about.
SHARD_ROWS = 10_000


def word_count(text):
    """Column of the number of words (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float) -> np.ndarray:
    """Share ``total`` by weight, no target above ``MAX_REPEATS`` times its size.

    What a capped source cannot take is shared again among the others by weight.
    """
    caps = MAX_REPEATS * np.asarray(sizes, dtype=float)
    weights = np.asarray(weights, dtype=float)
    full = caps <= 0
    while True:
        free = ~full
        rest = total - caps[full].sum()
        share = np.where(free, weights * rest / max(weights[free].sum(), 1e-300), caps)
        over = free & (share > caps)
        if not over.any():
            return share
        full |= over


def apportion(votes: Sequence[float], seats: int, limits: Sequence[int]) -> np.ndarray:
    """Sainte-Lague: give each of ``seats`` to the highest quotient ``votes / (2 * own + 1)``.

    No party gets more than its limit. Equal quotients go to the earlier party. Most seats
    follow from the lowest quotient that still wins one, which is found by bisection; the
    few that remain are given out one by one.
    """
    votes, limits = np.asarray(votes, dtype=float), np.asarray(limits, dtype=np.int64)
    limits = np.where(votes > 0, limits, 0)
    seats = min(int(seats), int(limits.sum()))
    won = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0:
        return won

    def winners(quotient: float) -> np.ndarray:
        return np.minimum(limits, np.minimum((votes / quotient + 1) // 2, 2.0**62).astype(np.int64))

    low, high = votes[votes > 0].min() / (2.0 * seats + 3), votes.max() * 2  # too many seats; none
    for _ in range(200):
        middle = (low + high) / 2
        if winners(middle).sum() <= seats:
            high = middle
        else:
            low = middle
    won = winners(high)
    for _ in range(seats - int(won.sum())):
        won[np.argmax(np.where(won < limits, votes / (2 * won + 1), -1))] += 1
    return won


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    source: str = "source",
    size: str = "size",
    order: str = "doc_id",
    block_words: int = 16,
    seed: int = 17,
) -> DataFrame:
    """Add what a mix of the same total size takes of each document.

    Sources in code point order, null last, have the given weights, repeated as often as
    needed. Added columns: ``source_size`` and ``target`` of the document's source in words;
    ``taken``, the words taken of the document, repeats counted; ``parts``, the ranges
    ``[start, end)`` of its words that were taken. A shard takes whole blocks of
    ``block_words``, so a source misses its target by about one block at most. Empty
    documents take nothing. Equal input gives equal output, whatever its order.

    The sources are a short list: one row per source passes through the driver.
    """
    found = docs.groupBy(source).agg(F.sum(size).alias("n"), F.count("*").alias("rows")).collect()
    found = sorted(found, key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [(r[0], int(r["n"] or 0)) for r in found] or [(None, 0)]
    # Many short documents need many shards as well.
    shards = [max(n // SHARD_WORDS, r["rows"] // SHARD_ROWS) + 1 for (_, n), r in zip(sizes, found)] or [1]
    total = sum(n for _, n in sizes)
    targets = capped_targets([n for _, n in sizes], [weights[i % len(weights)] for i in range(len(sizes))], total)
    quotas = apportion(targets, total // block_words, [MAX_REPEATS * n // block_words for _, n in sizes])
    table = docs.sparkSession.createDataFrame(
        [(s, n, float(t), int(q), k) for (s, n), t, q, k in zip(sizes, targets, quotas, shards)],
        "_source string, source_size long, target double, _quota long, _shards long",
    )
    sharded = docs.drop("source_size", "target").join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")))
    # Rows without an id are told apart by their size.
    draw = F.xxhash64(F.lit(seed), F.col(order), F.when(F.col(order).isNull(), F.col(size)))
    sharded = sharded.withColumn("_draw", draw).withColumn("_shard", F.pmod("_draw", "_shards"))

    def shard_quotas(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_shard")
        words = np.asarray(rows["_words"])
        blocks = apportion(words, rows["_quota"][0].as_py(), MAX_REPEATS * words // block_words)
        return rows.drop_columns("_quota").append_column("_blocks", pa.array(blocks, pa.int64()))

    shards = sharded.groupBy("_source", "_shard", "_quota").agg(F.sum(size).alias("_words"))
    shards = shards.groupBy("_source").applyInArrow(
        shard_quotas, "_source string, _shard long, _words long, _blocks long"
    )
    shards = shards.select(F.col("_source").alias("_s"), F.col("_shard").alias("_k"), "_words", "_blocks")
    laid = sharded.join(shards, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")))

    line = Window.partitionBy("_source", "_shard").orderBy("_draw", order, size)
    end = F.sum(size).over(line.rowsBetween(Window.unboundedPreceding, 0))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest("_words", F.lit(1)))
    start = start - start % block_words
    laid = laid.withColumns({"_at": end - F.col(size), "_from": start, "_to": start + F.col("_blocks") * block_words})

    def part(round_: int):
        at = F.col("_at") + round_ * F.col("_words")
        return F.struct(
            F.greatest(F.lit(0), F.col("_from") - at).cast("bigint").alias("start"),
            F.least(F.col(size), F.col("_to") - at).cast("bigint").alias("end"),
        )

    parts = F.filter(F.array(*[part(i) for i in range(MAX_REPEATS + 1)]), lambda p: p["start"] < p["end"])
    laid = laid.withColumn("parts", parts)
    taken = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return laid.withColumn("taken", taken).drop(
        "_source", "_quota", "_shards", "_draw", "_shard", "_s", "_k", "_words", "_blocks", "_at", "_from", "_to"
    )


def take_mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: one row per part that :func:`mix_sources` takes of a document.

    ``text`` is the part's text, as it is if the part is the whole document, else its words
    joined by spaces; ``part`` numbers the parts of a document and ``taken`` counts a part's words.
    Both replace columns of these names; all other columns stay.
    """
    keys = {options.get("source", "source"), options.get("order", "doc_id")}
    row = F.struct(*docs.drop("part", "taken").columns).alias("_row")  # apart from the columns that mixing adds
    mixed = mix_sources(docs.select(row, *sorted(keys), word_count(text).alias("_size")), size="_size", **options)
    mixed = mixed.select("_row.*", "_size", F.posexplode("parts").alias("part", "_part"))
    length = F.col("_part.end") - F.col("_part.start")
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"))
    piece = F.array_join(F.slice(words, (F.col("_part.start") + 1).cast("int"), length.cast("int")), " ")
    whole = length == F.col("_size")
    return mixed.withColumns({text: F.when(whole, F.col(text)).otherwise(piece), "taken": length}).drop("_size", "_part")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(store(docs)).select("doc_id", "size", "source_size", "target", "taken")
