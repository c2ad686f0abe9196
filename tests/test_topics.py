"""Topic labelling against a brute-force Python scorer, and the CSV export."""

from __future__ import annotations

import collections
import glob
import math
import math
import os
import re

import pytest

from tests import brute
from tests.conftest import data_root
from tests.oracle import _norm
from wikilake.operators.classify import DEFAULT_LABELS, format_category
from wikilake.plans import topics as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """These checks run on the regular tables and on the small tables with odd rows."""
    return os.path.join(data_root(), request.param)


def rows(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


@pytest.fixture(scope="module")
def words(sf001):
    lists = collections.defaultdict(set)
    for r in brute.load(sf001, "topic_words"):
        lists[r["label_pos"]].add(r["word"])
    return lists


def score(title, words):
    pieces = set(re.split("[^a-z]+", title.lower()))
    logits = [len(pieces & words[i + 1]) for i in range(26)]
    m = max(logits)
    exps = [math.exp(x - m) for x in logits]
    total = sum(exps)
    scores = [e / total for e in exps]
    best = max(range(26), key=lambda i: (scores[i], -i))
    return scores, DEFAULT_LABELS[best], max(logits), f"{DEFAULT_LABELS[best]} ({scores[best]:.2f})"


def test_label_scores_lexicon(spark, sf001, words):
    titles = {p["title"] for p in brute.load(sf001, "dump_pages") if p["title"]}
    got = {r[0]: r for r in rows(P.label_scores_lexicon(spark, sf001))}
    assert set(got) == titles
    for t in titles:
        scores, best, hits, _ = score(t, words)
        assert got[t][2] == best and got[t][3] == hits, t
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[t][1], scores))
        assert math.isclose(sum(got[t][1]), 1.0, rel_tol=1e-7)


def test_topic_label_counts(spark, sf001, words):
    titles = {p["title"] for p in brute.load(sf001, "dump_pages") if p["title"]}
    expected = collections.Counter((score(t, words)[1], score(t, words)[2] > 0) for t in titles)
    assert sorted(rows(P.topic_label_counts(spark, sf001))) == sorted((k[0], k[1], v) for k, v in expected.items())


def test_categorize_titles_lexicon(spark, sf001, words, tmp_path):
    lines = [r["line"] for r in brute.load(sf001, "title_lines") if r["line"] != ""]
    out = str(tmp_path / "csv")
    got = rows(P.categorize_titles_lexicon(spark, sf001, output_dir=out))
    expected = [(t, score(t, words)[3]) for t in lines]
    assert sorted(got) == sorted(expected)
    files = glob.glob(out + "/part-*.csv")
    with open(files[0], encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == '"title"||"category"'


def test_written_labels_read_back_unchanged(spark, sf001, tmp_path):
    out = str(tmp_path / "quoted")
    got = sorted(rows(P.categorize_titles_lexicon(spark, sf001, output_dir=out)))
    back = (
        spark.read.option("header", "true").option("sep", "||").option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").csv(out)
    )
    assert sorted(rows(back)) == got


def test_format_category_rounding(spark):
    values = [0.125, 0.375, 0.285, 0.615, 0.995, 1 / 26, 0.5, 0.005]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(format_category(__import__("pyspark.sql.functions").sql.functions.lit("art"), df["s"])).collect()]
    assert got == [f"art ({v:.2f})" for v in values]


def test_model_path_isolates_failures(spark, sf001, words, tmp_path):
    import numpy as np

    # A stand-in scorer for the test that raises on titles containing "x".
    def factory():
        def scorer(titles, labels):
            if any("x" in t for t in titles):
                raise RuntimeError("made-up scorer failure")
            out = np.zeros((len(titles), len(labels)))
            for i, t in enumerate(titles):
                pieces = set(re.split("[^a-z]+", t.lower()))
                out[i] = [len(pieces & words[j + 1]) for j in range(len(labels))]
            return out

        return scorer

    got = rows(P.categorize_titles(spark, sf001, scorer_factory=factory, output_dir=str(tmp_path / "m")))
    lines = [r["line"] for r in brute.load(sf001, "title_lines") if r["line"] != ""]
    assert len(got) == len(lines)
    for title, category, best, s in got:
        if "x" in title:
            assert category == "uncategorized" and best is None
        else:
            assert category == score(title, words)[3]


def test_categorize_dump_titles_with_a_scorer_of_choice(spark, sf001, words):
    from wikilake.operators.classify import WordListScorer

    lists = [sorted(words[i]) for i in range(1, 27)]
    got = rows(P.categorize_dump_titles(spark, sf001, lambda: WordListScorer(lists)))
    assert got
    for title, label, s, category in got:
        assert category == score(title, words)[3] and label == score(title, words)[1]


def test_labelling_needs_a_model(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/title_lines.parquet").write.parquet(str(tmp_path / "title_lines.parquet"))
    with pytest.raises(ValueError, match="no model"):
        P.categorize_titles(spark, str(tmp_path))


def test_stored_model_labels_match_the_model(spark, sf001, tmp_path):
    import base64

    from wikilake.operators.classify import DEFAULT_LABELS, OnnxNliScorer

    out = P.title_labels_and_scores(spark, sf001, output_dir=str(tmp_path / "m")).collect()
    lines = [r["line"] for r in brute.load(sf001, "title_lines") if r["line"] != ""]
    assert sorted(r["title"] for r in out) == sorted(lines)
    files = {r["file"]: base64.b64decode(r["content"]) for r in brute.load(sf001, "nli_model")}
    scorer = OnnxNliScorer(files)
    for r in out[:: max(1, len(out) // 40)]:
        odds = [math.exp(x) for x in scorer([r["title"]], DEFAULT_LABELS)[0].tolist()]
        best = max(range(26), key=lambda i: (odds[i], -i))
        assert (r["label"], r["score"]) == (DEFAULT_LABELS[best], pytest.approx(odds[best] / sum(odds), rel=1e-5))


def test_scoring_uses_the_tasks_asked_for(spark):
    from wikilake.operators.classify import WordListScorer, score_labels

    titles = spark.createDataFrame([(f"title {i}",) for i in range(50)], "title string").coalesce(1)
    scored = score_labels(titles, lambda: WordListScorer([["title"]]), ["art"], tasks=5)
    assert scored.rdd.getNumPartitions() == 5 and scored.where("logits[0] = 1").count() == 50


VALID_DEC = """
WITH usable AS (SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0),
valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn FROM usable) WHERE rn = 1)
SELECT replace(article, '_', ' '), sum(views) FROM valid
WHERE project = 'en.wikipedia' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1
"""


def test_topic_views(spark, sf001, words):
    from tests.oracle import duck

    views = dict(duck(sf001).execute(VALID_DEC).fetchall())
    titles = {p["title"] for p in brute.load(sf001, "dump_pages") if p["title"]}
    per_label = collections.defaultdict(lambda: [0, 0, 0])
    for t in titles:
        entry = per_label[score(t, words)[1]]
        v = views.get(t)
        entry[0] += 1
        entry[1] += 1 if v is not None and v > 0 else 0
        entry[2] += int(v or 0)
    expected = sorted((label, a, b, c) for label, (a, b, c) in per_label.items())
    assert sorted(rows(P.topic_views(spark, sf001))) == expected
