"""Exact search for the largest inner products, with vectors grouped by length.

A product is at most the product of the lengths, so a query needs no more of a group whose
vectors are too short to beat its k-th best result so far. In the other groups that result
is a threshold on the cosine: a high one allows only vectors whose largest coordinates are
close to the query's, a low one is tested on the lengths alone. What passes is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikilake.session import store
from wikilake.sources.tables import read_table

#: Vectors of a group.
BUCKET_ROWS = 4096

#: Queries that one pass over the vectors answers; this bounds what is sent to all tasks.
QUERY_ROWS = 8192

#: Cosine from which the vectors of a group are tested by coordinates, not only by length.
COORDINATE_COSINE = 0.5

_SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    values = np.asarray(column.flatten(), dtype=np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


class _Best:
    """The best ``k`` products of one query so far, ties to the smaller id."""

    def __init__(self, own: int, vector: np.ndarray, k: int):
        self.own, self.k = own, k
        self.vector = vector
        self.length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        self.unit = vector / self.length if self.length else vector.astype(float)
        self.focus = np.argsort(-np.abs(self.unit), kind="stable")[:2]
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    def scan(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, units: np.ndarray) -> None:
        """Take in a group; ``lengths`` fall. Products equal to the k-th best still count, for their ids."""
        rows = slice(None)
        if len(self.scores) == self.k and self.scores[-1] > 0:
            needed = self.scores[-1] / self.length * (1 - _SLACK)
            long_enough = int(np.searchsorted(-lengths, -needed, side="right"))
            if not long_enough:
                return
            rows = slice(0, long_enough)
            cosine = min(1.0, needed / lengths[0])
            if cosine >= COORDINATE_COSINE:
                near = np.ones(long_enough, dtype=bool)
                for f in self.focus:
                    q = self.unit[f]
                    spread = np.sqrt(max(0.0, 1 - q * q) * (1 - cosine * cosine)) + _SLACK
                    high = q * cosine + spread if q < cosine else 1 + _SLACK
                    low = q * cosine - spread if q > -cosine else -1 - _SLACK
                    near &= (units[rows, f] >= low) & (units[rows, f] <= high)
                rows = np.flatnonzero(near)
        ids, scores = ids[rows], vectors[rows] @ self.vector
        other = ids != self.own
        ids = np.concatenate((self.ids, ids[other]))
        scores = np.concatenate((self.scores, scores[other].astype(np.int64)))
        if len(scores) > 4 * self.k:
            keep = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[keep], scores[keep]
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


def top_products(
    queries: DataFrame, rows: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, fewer if there are fewer rows.

    Both tables hold an id and an array of integers whose products fit 64 bits. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A query's
    own id is no result for it. Rows with a null id or vector take no part. An id asked for twice is one
    query, with the smaller vector; rows that share an id are results of their own.
    """
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x.cast("double")))
    rows = rows.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<bigint>").alias("v"), length.alias("length"))
    rows = rows.where("id is not null and v is not null")
    # Ranges of lengths; the hash spreads vectors of one length over several ranges.
    rows = rows.repartitionByRange(F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length"))
    rows = store(rows)
    asked = queries.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<bigint>").alias("v"))
    asked = store(asked.where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v")))
    blocks = asked.count() // QUERY_ROWS + 1
    found = None
    for block in range(blocks):
        part = _search(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow(), rows, k)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(queries: pa.Table, rows: DataFrame, k: int) -> DataFrame:
    """The best rows of every partition for each query."""
    queries = queries.combine_chunks()
    ids = np.asarray(queries["id"], dtype=np.int64)
    vectors = _matrix(pa.concat_arrays(queries["v"].chunks)) if len(queries) else np.empty((0, 0), np.int64)
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors))  # QUERY_ROWS rows

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        best = None
        for batch in batches:
            # A task reads several stored files, so lengths can rise again within a batch.
            batch = batch.sort_by([("length", "descending")])
            for at in range(0, len(batch), BUCKET_ROWS):
                bucket = batch.slice(at, BUCKET_ROWS)
                rows = _matrix(bucket["v"])
                width = max(rows.shape[1], vectors.shape[1])
                if best is None or width > vectors.shape[1]:
                    vectors = _widen(vectors, width)
                    old = best
                    best = [_Best(int(i), v, k) for i, v in zip(ids, vectors)]
                    for new, was in zip(best, old or []):
                        new.ids, new.scores = was.ids, was.scores
                rows = _widen(rows, width)
                lengths = np.asarray(bucket["length"], dtype=float)
                units = rows / np.maximum(lengths, 1e-300)[:, None]
                peak = max((int(np.abs(x).max(initial=0)) for x in (rows, vectors)), default=0)
                exact = rows.astype(float) if peak * peak * width < 2**53 else rows  # floats multiply faster
                for query in best:
                    query.scan(np.asarray(bucket["id"]), exact, lengths, units)
        for query in best or []:
            if len(query.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query.ids), query.own)), pa.array(query.ids), pa.array(query.scores)],
                    names=["query_id", "vec_id", "score"],
                )

    found = store(rows.mapInArrow(scan, "query_id long, vec_id long, score long"))
    shared.destroy()  # so that one block of queries is in memory at a time
    return found


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where(finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 256)).alias("vector"))
    return top_products(rows.where("vec_id % 50 = 0"), rows)
