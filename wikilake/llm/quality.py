"""Selection of documents that read like a target by importance resampling.

Two generative models of hashed word n-grams are counted: one over text of the wanted kind,
one over all documents. The ratio of the probabilities they give a document is its importance
weight, and adding Gumbel noise to the logarithm and taking the highest values draws documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.llm.words import NOT_SPACE, Words, ngrams, word_slices
from wikilake.session import store
from wikilake.sources.tables import read_table

#: Counters of each model.
BUCKETS = 1 << 16

#: Documents of the wanted kind that the target model learns from, at most.
TARGET_DOCS = 20_000


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single words and word pairs, and the text each belongs to."""
    doc = words.doc_of_word()
    pairs, first = ngrams(words, 2)
    hashes = np.concatenate((words.hashes, pairs)) % np.uint64(BUCKETS)
    return hashes.astype(np.int64), np.concatenate((doc, doc[first]))


def fit_importance(docs: DataFrame, is_target: str = "is_target", text: str = "text") -> np.ndarray:
    """Logarithm of target over raw probability per bucket, counted in one pass over all documents.

    ``is_target`` marks the rows that the target model learns from; null counts as no. The
    result has a fixed size. Without target rows every weight is 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            wanted = np.asarray(batch["wanted"]).astype(bool)
            for row, end, words in word_slices(batch["t"], NOT_SPACE, fold=False):
                buckets, doc = _features(words)
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[wanted[row:end][doc]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(raw[used]), pa.array(target[used])], names=["bucket", "raw", "target"]
        )

    rows = docs.select(F.col(text).alias("t"), F.coalesce(is_target, F.lit(False)).alias("wanted"))
    counts = rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket")
    found = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[found["bucket"]] += found["raw"]
    target[found["bucket"]] += found["target"]
    if not found["target"].sum():
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def importance(spark: SparkSession, weights: np.ndarray, text, mean: bool = False) -> F.Column:
    """Column of the log ratio of the two models for a text: the sum, or ``mean``, over its n-grams.

    It is 0 for a text without words.
    """
    shared = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = np.zeros(len(column))
            for row, end, words in word_slices(column, NOT_SPACE, fold=False):
                buckets, doc = _features(words)
                size = end - row
                total = np.bincount(doc, weights=shared.value[buckets], minlength=size)
                out[row:end] = total / np.maximum(np.bincount(doc, minlength=size), 1) if mean else total
            yield pa.array(out)

    return F.arrow_udf(score, "double")(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value of a column, from counts in ever narrower ranges.

    Only a histogram reaches the driver in each round. NULL and NaN must not occur.
    """
    low, high, above = *rows.agg(F.min(column), F.max(column)).first(), 0
    while low < high:
        width = (high - low) / 1024
        slot = F.least(F.lit(1023), F.floor((F.col(column) - low) / width))
        inside = rows.where(F.col(column).between(float(low), float(high)))
        found = inside.groupBy(slot.alias("s")).agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b"))
        for part in sorted(found.collect(), key=lambda r: -r["s"]):
            if above + part["n"] >= k:
                low, high = part["a"], part["b"]
                break
            above += part["n"]
    return high


def resample(
    docs: DataFrame, weights: np.ndarray, share: float = 0.9, strength: float | None = None, text: str = "text",
    doc_id: str = "doc_id", seed: int = 11,
) -> DataFrame:
    """Draw a ``share`` of the documents by Gumbel top-k; adds ``log_weight``, ``draw`` and ``selected``.

    ``log_weight`` is the log ratio of the two models for the whole text. With ``strength`` it is the mean over the
    text's n-grams times that number instead, for corpora in which length must not decide. The noise depends on the seed, the id and the text, so reruns agree.
    Documents that tie with the last one drawn are drawn too.
    """
    noise = F.xxhash64(F.lit(seed), doc_id, text)
    uniform = (F.shiftrightunsigned(noise, 11).cast("double") + 0.5) / float(1 << 53)
    ratio = importance(docs.sparkSession, weights, F.col(text), mean=strength is not None)
    scored = docs.withColumns(
        {"log_weight": ratio * (1.0 if strength is None else strength), "draw": -F.log(-F.log(uniform))}
    )
    scored = store(scored.drop(text).withColumn("draw", F.col("log_weight") + F.col("draw")))
    k = round(scored.count() * share)
    least = kth_largest(scored, "draw", k) if k else float("inf")
    return scored.withColumn("selected", F.col("draw") >= F.lit(least))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document towards those labelled as good, and whether it is drawn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCS)
    marked = docs.join(F.broadcast(good.withColumn("is_target", F.lit(True))), "doc_id", "left")
    return resample(docs, fit_importance(marked))
