"""A prefix trie over conversations: which beginnings they share, and what reusing them saves.

Conversations that begin with the same turns meet in the same node. A node's key is a digest of
all turns up to it, so equal beginnings find each other by a plain aggregation. Totals over
subtrees are rolled up in bands of a fixed number of turns. Within a band every node adds to each
ancestor up to the band's top; then only the tops pass their finished totals on, band by band
from the deepest. A long conversation thus causes neither a row for each pair of its turns nor a
round for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilake.session import store

#: Turns that a band is high.
BAND_HEIGHT = 32

#: Conversation ids, at most, that are joined into one text before they are digested.
_IDS_AT_ONCE = 4096

_ROOT = hashlib.blake2b(digest_size=16).digest()
_PATH = "key binary, depth int, above array<binary>, conv_id long, words long, last boolean"


def conversation_paths(turns: DataFrame, band_height: int = BAND_HEIGHT) -> DataFrame:
    """For every conversation, a row for the root and for each of its turns.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``. The result has the node's ``key`` and ``depth``, the
    keys ``above`` it from its band's top down to its parent, the ``words`` of the turn's text, and
    whether it is the conversation's ``last``. A row without a position adds no turn. So a conversation without turns
    can have a row too. Null roles and texts are empty; turns with the same position are
    ordered by their content's digest, and rows without ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "position",
        F.when(F.col("position").isNotNull(), F.unhex(F.sha2(content, 256))).alias("turn"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long").alias("words"),
    )
    # Digests travel in place of texts.
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position", "turn")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple | None = None
        for batch in batches:
            out = []
            for conv, turn, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "words"))):
                if waiting is None or waiting[3] != conv:
                    if waiting is not None:
                        out.append((*waiting, True))
                    waiting = (_ROOT, 0, [], conv, 0)
                if turn is not None:
                    out.append((*waiting, False))
                    key, depth, above = waiting[:3]
                    above = [key] if depth % band_height == 0 else [*above, key]
                    key = hashlib.blake2b(key + turn, digest_size=16).digest()
                    waiting = (key, depth + 1, above, conv, words)
            if out:
                yield _path_batch(out)
        if waiting is not None:
            yield _path_batch([(*waiting, True)])

    return rows.select("conv_id", "turn", "words").mapInArrow(follow, _PATH)


def _path_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {
        "key": pa.binary(), "depth": pa.int32(), "above": pa.list_(pa.binary()),
        "conv_id": pa.int64(), "words": pa.int64(), "last": pa.bool_(),
    }
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def prefix_trie(paths: DataFrame, band_height: int = BAND_HEIGHT) -> DataFrame:
    """The nodes of the trie over :func:`conversation_paths` of the same band height.

    A node has its ``key``, ``depth`` and ``parent`` key (null at the root), ``conv_id``, the smallest conversation that begins
    with it, and ``parent_conv_id``, that of its parent. ``n_convs`` counts these conversations and ``n_children`` the
    nodes right below it. Over the node and all below it, ``n_leaves`` counts the nodes without children, and ``saved_tokens``
    the words that need no second reading if every node is read once. No conversations, no nodes.
    """
    nodes = store(
        paths.groupBy("key").agg(
            F.min("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("words").alias("words"),
            F.first("above").alias("above"),
        )
    )
    nodes = nodes.withColumn("parent", F.try_element_at("above", F.lit(-1)))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = store(
        nodes.withColumns(
            {
                "n_leaves": (F.col("n_children") == 0).cast("long"),
                "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
                "is_top": F.col("depth") % band_height == 0,
            }
        )
    )
    within = store(_sum_above(nodes.where("not is_top")))
    tops = _finish_tops(_add(nodes.where("is_top"), within), band_height)
    # The tops of other bands add to the band above them; no node is in two bands but as a top.
    passed = _sum_above(tops)
    totals = _add(_add(nodes.where("not is_top"), within), passed).unionByName(tops)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return store(totals).join(store(parents), "parent", "left").select(
        "key", "depth", "parent", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


_SUMS = ("n_leaves", "saved_tokens")


def _sum_above(nodes: DataFrame, above: str = "explode(above)") -> DataFrame:
    """What nodes add to those above them, by key."""
    return nodes.select(F.expr(above).alias("key"), *_SUMS).groupBy("key").agg(*[F.sum(c).alias(f"more_{c}") for c in _SUMS])


def _add(nodes: DataFrame, sums: DataFrame) -> DataFrame:
    joined = nodes.join(sums, "key", "left")
    more = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in _SUMS}
    return joined.withColumns(more).drop(*[f"more_{c}" for c in _SUMS])


def _finish_tops(tops: DataFrame, band_height: int) -> DataFrame:
    """Totals of the nodes at the top of a band, from those within their bands."""
    tops = store(tops)
    deepest = tops.agg(F.max("depth")).first()[0] or 0
    done = level = tops.where(F.col("depth") == deepest)
    for depth in range(deepest - band_height, -1, -band_height):
        # A top is above the next ones as the first of the keys above them.
        level = store(_add(tops.where(F.col("depth") == depth), _sum_above(level, "above[0]")))
        done = done.unionByName(level)
    return done


def conversation_ends(paths: DataFrame) -> DataFrame:
    """For each node (``key``) where conversations end, the SHA-256 digest of their ids, ascending and joined by commas."""
    ends = paths.where("last").select("key", "conv_id", F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("part"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("key", "part").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = hashlib.sha256(), None
        for batch in batches:
            out = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key == last:
                    state.update(b",")
                else:
                    if last is not None:
                        out.append((last, state.hexdigest()))
                    state, last = hashlib.sha256(), key
                state.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["key", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    placed = parts.repartition("key").sortWithinPartitions("key", "part")
    return placed.select("key", "ids").mapInArrow(digest, "key binary, ends_sha256 string")


def trie_report(turns: DataFrame, band_height: int = BAND_HEIGHT) -> DataFrame:
    """All nodes of the trie over ``turns``, with a digest of the conversations that end in each."""
    paths = store(conversation_paths(turns, band_height))
    found = prefix_trie(paths, band_height).join(conversation_ends(paths), "key", "left")
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", ends.alias("ends_sha256"),
    )
