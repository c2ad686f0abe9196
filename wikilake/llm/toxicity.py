"""Severity of toxic text by cumulative-link ordinal regression.

Severity has ordered grades from 0, harmless. One weight per text feature gives a document a
single score, and ordered thresholds on that score separate the grades: the probability of a
grade above j is the logistic function of score minus threshold j. All thresholds share the
weights, so mild and severe cases teach the same vocabulary. The expected grade is the output.

Features are the words a text holds and the beginnings of its words, which also catch
compounds. An L1 penalty leaves only those that matter, so long texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wikilake.llm.words import Words, hash_ranges, word_slices
from wikilake.session import store
from wikilake.sources.tables import read_table

#: Hashed features.
FEATURES = 1 << 20

#: Bytes of the word beginnings that are features.
PREFIXES = (4, 5, 6)

#: Labelled documents per grade that the model learns from, at most.
DOCS_PER_GRADE = 3000

#: Standard errors by which a feature's share in the documents below and from a grade on must differ to get a weight.
MIN_DIFFERENCE = 3.0

#: Probability from which on a toxic document is severe.
CERTAIN = 0.99


class SeverityModel(NamedTuple):
    """Feature numbers in rising order, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def text_features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each text, as text number and feature, in this order.

    ``wanted`` marks the features to look for; by default these are all.
    """
    doc = words.doc_of_word()
    found = [words.hashes % np.uint64(FEATURES)]
    docs = [doc]
    for size in PREFIXES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        found.append((hash_ranges(words.data, starts, starts + size) + np.uint64(size)) % np.uint64(FEATURES))
        docs.append(doc[longer])
    doc, feature = np.concatenate(docs), np.concatenate(found).astype(np.int64)
    if wanted is not None:
        hits = np.flatnonzero(wanted[feature])
        doc, feature = doc[hits], feature[hits]
    keys = np.unique(doc * FEATURES + feature)
    return keys // FEATURES, keys % FEATURES


def fit_severity(labelled: DataFrame, grade: str = "grade", text: str = "text", penalty: float = 0.002) -> SeverityModel:
    """Learn from labelled documents; grades are whole numbers from 0.

    At most ``DOCS_PER_GRADE`` documents of each grade are used, those with the lowest text
    hashes; only their features reach the driver. Null texts and null grades are left out. With
    fewer than two grades the model gives 0 for every text.
    """
    rows = labelled.select(F.col(grade).cast("int").alias("g"), F.col(text).alias("t")).where("g >= 0 and t is not null")
    first = Window.partitionBy("g").orderBy("h")
    chosen = rows.select("g", F.xxhash64("t").alias("h")).distinct()
    chosen = chosen.withColumn("k", F.row_number().over(first)).where(F.col("k") <= DOCS_PER_GRADE)
    rows = rows.withColumn("h", F.xxhash64("t")).join(F.broadcast(chosen.drop("k")), ["g", "h"], "left_semi")

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = []
            for row, end, words in word_slices(column):
                doc, feature = text_features(words)
                cuts = np.searchsorted(doc, np.arange(end - row + 1))
                out += [feature[a:b].astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.array(out, pa.list_(pa.int32()))

    kind = T.ArrayType(T.IntegerType())
    sample = rows.select("g", "h", F.arrow_udf(extract, kind)("t").alias("f")).dropDuplicates(["g", "h"]).toArrow()
    grades = np.asarray(sample["g"], dtype=np.int64)
    lists = sample["f"].combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    doc = np.repeat(np.arange(len(grades)), np.asarray(lists.value_lengths(), dtype=np.int64))
    return fit_grades(grades, doc, np.asarray(lists.flatten(), dtype=np.int64), penalty)


def fit_grades(
    grades: np.ndarray, doc: np.ndarray, feature: np.ndarray, penalty: float = 0.002, rounds: int = 300
) -> SeverityModel:
    """Maximise the likelihood of the grades less an L1 penalty by accelerated proximal gradient steps.

    ``doc`` and ``feature`` list the features that each document, numbered as in ``grades``, has.
    """
    top = int(grades.max(initial=0))
    if len(np.unique(grades)) < 2:
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.full(max(top, 1), 1e3))
    telling = np.zeros(FEATURES, dtype=bool)
    for grade in range(1, top + 1):
        sides = [grades < grade, grades >= grade]
        n0, n1 = (max(1, side.sum()) for side in sides)
        c0, c1 = (np.bincount(feature[side[doc]], minlength=FEATURES) for side in sides)
        share = (c0 + c1 + 1) / (n0 + n1 + 2)
        error = np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
        telling |= np.abs(c1 / n1 - c0 / n0) > MIN_DIFFERENCE * error
    kept = telling[feature]
    names, column = np.unique(feature[kept], return_inverse=True)
    doc = doc[kept]
    # Every grade weighs the same, however many documents it has.
    share = 1 / np.bincount(grades, minlength=top + 1)[grades]
    share /= share.sum()
    below, reached = (grades[:, None] == np.arange(top) + i for i in (0, 1))
    # The first threshold, then the logarithms of the gaps, which keeps thresholds in order.
    weights, cuts = np.zeros(len(names)), np.zeros(top)
    ahead, momentum, step = (weights, cuts), 1.0, 0.5
    for _ in range(rounds):
        gaps = np.concatenate(([1.0], np.exp(ahead[1][1:])))
        now = SeverityModel(names, ahead[0], _thresholds(ahead[1]))
        above = now.exceeds(np.bincount(doc, weights=ahead[0][column], minlength=len(grades)))
        # A grade's probability is the difference of two neighbouring logistic values.
        edges = np.column_stack((np.ones(len(grades)), above, np.zeros(len(grades))))
        upper, lower = (np.take_along_axis(edges, grades[:, None] + i, 1)[:, 0] for i in (0, 1))
        slope = np.bincount(column, weights=((upper + lower - 1) * share)[doc], minlength=len(names))
        pull = above * (1 - above) * (share / np.maximum(upper - lower, 1e-12))[:, None]
        shift = (pull * reached - pull * below).sum(0)
        new = ahead[0] - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_cuts = ahead[1] - step * gaps * np.cumsum(shift[::-1])[::-1]
        new_cuts[1:] = np.maximum(new_cuts[1:], -10)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        on = (momentum - 1) / following
        ahead = new + on * (new - weights), new_cuts + on * (new_cuts - cuts)
        weights, cuts, momentum = new, new_cuts, following
    used = np.flatnonzero(weights)
    return SeverityModel(names[used], weights[used], _thresholds(cuts))


def _thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))


def expected_severity(spark: SparkSession, model: SeverityModel, text) -> F.Column:
    """Column of the expected grade of a text; null and empty texts have the grade of a text without features."""
    shared = spark.sparkContext.broadcast(tuple(model))  # at most FEATURES weights

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SeverityModel(*shared.value)
        table = np.zeros(FEATURES)
        table[model.features] = model.weights
        for column in batches:
            out = np.zeros(len(column))
            for row, end, words in word_slices(column):
                doc, feature = text_features(words, table != 0)
                total = np.bincount(doc, weights=table[feature], minlength=end - row)
                out[row:end] = model.exceeds(total).sum(1)
            yield pa.array(out)

    return F.arrow_udf(score, "double")(text)


def grade_by_certainty(labelled: DataFrame, is_toxic: str = "toxic", text: str = "text") -> DataFrame:
    """Turn yes/no labels into grades: 0 harmless, 1 toxic, 2 toxic beyond doubt.

    Each half of the documents is judged by a model that has learned from the other half only, so
    no model grades what it has seen; equal texts are in the same half. The column ``grade`` is null
    where the label is.
    """
    half = F.pmod(F.xxhash64(text), F.lit(2))
    first, second = (fit_severity(labelled.where(half == i), is_toxic, text) for i in (0, 1))
    judge = [expected_severity(labelled.sparkSession, model, F.col(text)) for model in (first, second)]
    certain = F.when(half == 0, judge[1]).otherwise(judge[0]) > CERTAIN
    return labelled.withColumn("grade", F.when(F.col(is_toxic) == 1, F.when(certain, 2).otherwise(1)).when(F.col(is_toxic) == 0, 0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, from 0 to 2, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("doc_id is not null and toxic is not null")
    # A bounded draw of the labels finds its documents without a shuffle of texts.
    draw = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    labels = labels.select("doc_id", "toxic").distinct().withColumn("k", F.row_number().over(draw))
    labels = labels.where(F.col("k") <= 2 * DOCS_PER_GRADE).drop("k")
    labelled = store(docs.join(F.broadcast(labels), "doc_id"))
    model = fit_severity(grade_by_certainty(labelled))
    severity = expected_severity(spark, model, F.col("text"))
    return docs.select("doc_id", severity.alias("severity")).withColumn("toxic", F.col("severity") >= 0.5)
