"""Topic labelling of titles against a fixed list of candidate labels.

Two scorers produce one logit per label, in label order:

* the **word-list scorer**, a deterministic stand-in: a label's logit is the number of
  its words among the lower-cased title's ``a-z`` pieces. It is a native expression:
  the label word lists become array literals, so scoring is a per-row projection with
  no join and no shuffle.
* a **pluggable model scorer** (zero-shot classification by entailment: the title is the
  premise and each label a hypothesis), run through ``mapInPandas``. The scorer is built
  once per task and fed Arrow batches; a batch that fails is retried row by row and only
  the rows that still fail get no scores.

Scores are the softmax of the logits, computed natively; the best label is the one with
the highest score, ties to the earlier label.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate topic labels, in the order that sets their positions 1-26.
DEFAULT_LABELS = (
    "technology", "science", "history", "art", "sports", "politics", "education",
    "medicine", "business", "culture", "literature", "health", "finance", "law",
    "music", "engineering", "mathematics", "environment", "philosophy", "economics",
    "media", "psychology", "geography", "agriculture", "space", "sociology",
)

UNCATEGORIZED = "uncategorized"


def title_pieces(title: Column | str) -> Column:
    """Distinct pieces of the lower-cased title split at runs of characters outside a-z."""
    col = F.col(title) if isinstance(title, str) else title
    return F.array_distinct(F.split(F.lower(col), "[^a-z]+"))


def label_word_lists(topic_words: DataFrame, n_labels: int = len(DEFAULT_LABELS)) -> list[list[str]]:
    """Word lists per label position 1..n. The table is a setting, kept by hand, so it is read whole."""
    lists: list[list[str]] = [[] for _ in range(n_labels)]
    for r in topic_words.select("label_pos", "word").distinct().collect():
        if not 1 <= r["label_pos"] <= n_labels:
            raise ValueError(f"word {r['word']!r} belongs to label {r['label_pos']} of {n_labels}")
        lists[r["label_pos"] - 1].append(r["word"])
    return [sorted(ws) for ws in lists]


def lexicon_logits(title: Column | str, word_lists: Sequence[Sequence[str]]) -> Column:
    """Array of per-label logits: distinct label words among the title's pieces."""
    pieces = title_pieces(title)
    per_label = [
        F.size(F.array_intersect(pieces, F.array(*[F.lit(w) for w in ws]).cast("array<string>")))
        if ws
        else F.lit(0)
        for ws in word_lists
    ]
    return F.array(*[c.cast("double") for c in per_label])


def softmax(logits: Column | str) -> Column:
    """Softmax of an array of logits (max-shifted); NULL stays NULL."""
    col = F.col(logits) if isinstance(logits, str) else logits
    top = F.array_max(col)
    exps = F.transform(col, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda e: e / total)


def best_index(scores: Column | str) -> Column:
    """1-based position of the highest score; the first on ties."""
    col = F.col(scores) if isinstance(scores, str) else scores
    return F.array_position(col, F.array_max(col)).cast("int")


def format_category(label: Column, score: Column) -> Column:
    """``label (s.ss)``, the score rounded to two decimals half-to-even from its binary
    value; ``uncategorized`` when there is no score."""
    text = F.concat(label, F.lit(" ("), F.format_number(score, 2), F.lit(")"))
    return F.coalesce(text, F.lit(UNCATEGORIZED))


def labelled(df: DataFrame, logits: Column, labels: Sequence[str] = DEFAULT_LABELS) -> DataFrame:
    """Add ``scores``, ``best`` (label), ``score``, ``hits`` (largest logit) and ``category``."""
    label_arr = F.array(*[F.lit(x) for x in labels])
    out = df.withColumn("_logits", logits).withColumn("scores", softmax("_logits"))
    idx = best_index("scores")
    out = out.withColumn("_best", idx)
    return (
        out.withColumn("best", F.when(F.col("_best") > 0, F.element_at(label_arr, F.col("_best"))))
        .withColumn("score", F.when(F.col("_best") > 0, F.element_at(F.col("scores"), F.col("_best"))))
        .withColumn("hits", F.array_max("_logits").cast("int"))
        .withColumn("category", format_category(F.col("best"), F.col("score")))
        .drop("_logits", "_best")
    )


# A scorer maps (titles, labels) to a len(titles) x len(labels) matrix of logits.
Scorer = Callable[[list[str], Sequence[str]], np.ndarray]


class WordListScorer:
    """The word-list stand-in as a Python scorer, for the pluggable path and its tests."""

    def __init__(self, word_lists: Sequence[Sequence[str]]):
        self.sets = [set(ws) for ws in word_lists]

    def __call__(self, titles: list[str], labels: Sequence[str]) -> np.ndarray:
        import re

        out = np.zeros((len(titles), len(labels)))
        for i, t in enumerate(titles):
            pieces = set(re.split("[^a-z]+", t.lower()))
            out[i] = [len(pieces & s) for s in self.sets[: len(labels)]]
        return out


class OnnxNliScorer:
    """Zero-shot scorer over a natural-language-inference model exported to ONNX.

    For each title and label the premise is the title and the hypothesis
    ``template.format(label)``, encoded whole; the logit of the entailment class is the
    label's logit. ``files`` holds the contents of ``model.onnx``, ``tokenizer.json`` and,
    if there is one, ``config.json``, which names the entailment class and the padding.
    """

    def __init__(self, files: dict[str, bytes], template: str = "This example is {}."):
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(files.get("config.json", b"{}"))
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark runs one task per core
        self.session = onnxruntime.InferenceSession(files["model.onnx"], options)
        self.tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
        self.tokenizer.no_truncation()
        self.tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))
        self.template = template
        self.entailment = {k.lower(): v for k, v in config.get("label2id", {}).items()}.get("entailment", 2)
        self.inputs = {i.name for i in self.session.get_inputs()}

    def __call__(self, titles: list[str], labels: Sequence[str]) -> np.ndarray:
        return np.stack([self._logits(t, labels) for t in titles])

    def _logits(self, title: str, labels: Sequence[str]) -> np.ndarray:
        """The title's pairs make one batch, so other titles cannot change its result."""
        encoded = self.tokenizer.encode_batch([(title, self.template.format(label)) for label in labels])
        feed = {"input_ids": np.array([e.ids for e in encoded], dtype=np.int64)}
        if "attention_mask" in self.inputs:
            feed["attention_mask"] = np.array([e.attention_mask for e in encoded], dtype=np.int64)
        return self.session.run(None, feed)[0][:, self.entailment]


def read_model_files(model_dir: str) -> dict[str, bytes]:
    """The files of a model folder that :class:`OnnxNliScorer` needs."""
    names = ("model.onnx", "tokenizer.json", "config.json")
    return {n: Path(model_dir, n).read_bytes() for n in names if n != "config.json" or Path(model_dir, n).exists()}


def _score_batches(
    batches: Iterator[pd.DataFrame], factory: Callable[[], Scorer], labels: Sequence[str]
) -> Iterator[pd.DataFrame]:
    scorer = factory()
    for batch in batches:
        titles = batch["title"].tolist()
        try:
            rows = [list(map(float, r)) for r in scorer(titles, labels)]
        except Exception:
            rows = []
            for t in titles:
                try:
                    rows.append(list(map(float, scorer([t], labels)[0])))
                except Exception:  # this title alone fails: it gets no scores
                    rows.append(None)
        yield pd.DataFrame({"title": titles, "logits": rows})


def score_labels(
    titles: DataFrame,
    scorer_factory: Callable[[], Scorer],
    labels: Sequence[str] = DEFAULT_LABELS,
    tasks: int | None = None,
) -> DataFrame:
    """Logits per distinct title from a pluggable scorer, one scorer per task.

    Scoring is the slow part however few bytes the titles have, so they are dealt out to
    ``tasks`` tasks, by default as many as the cluster runs at once.
    """
    tasks = tasks or titles.sparkSession.sparkContext.defaultParallelism
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("logits", T.ArrayType(T.DoubleType()))])
    labels = tuple(labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _score_batches(batches, scorer_factory, labels)

    return titles.select("title").distinct().repartition(tasks).mapInPandas(run, schema)
