"""Topic labels for titles: all scores per dump title, label counts, views per label, the
``||``-delimited CSV export of title files (by word lists or by a model), and an
incremental label table that only scores titles it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wikilake.functions.text import article_title
from wikilake.operators.classify import (
    DEFAULT_LABELS,
    OnnxNliScorer,
    label_word_lists,
    labelled,
    lexicon_logits,
    read_model_files,
    score_labels,
)
from wikilake.operators.dump import drop_empty_titles, dump_titles
from wikilake.operators.views import valid_views
from wikilake.session import cut_lineage, fresh_dir
from wikilake.sources.dump import read_titles
from wikilake.sources.tables import read_table

from wikilake.plans.views import DECEMBER_2024, DEFAULT_TOP_PROJECT

MODEL_DIR_CONF = "wikilake.classify.model_dir"


def lexicon_labels(titles: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Word-list labels for a ``title`` column: scores, best, score, hits, category."""
    return labelled(titles, lexicon_logits("title", label_word_lists(topic_words)))


def _dump_title_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = dump_titles(read_table(spark, tables_dir, "dump_pages"))
    return lexicon_labels(titles, read_table(spark, tables_dir, "topic_words"))


def label_scores_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 26 word-list scores of every distinct dump title, the best label and the
    number of word hits behind it."""
    return _dump_title_labels(spark, tables_dir).select("title", "scores", "best", "hits")


def topic_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dump titles per best label, apart by whether any label word matched."""
    labels = _dump_title_labels(spark, tables_dir)
    return labels.groupBy(F.col("best").alias("label"), (F.col("hits") > 0).alias("matched")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def topic_views(
    spark: SparkSession,
    tables_dir: str,
    project: str = DEFAULT_TOP_PROJECT,
    first_day: str = DECEMBER_2024[0],
    last_day: str = DECEMBER_2024[1],
) -> DataFrame:
    """Per best label of the dump titles: titles, titles with views and their views, in
    one project and day range."""
    labels = _dump_title_labels(spark, tables_dir).select("title", F.col("best").alias("label"))
    valid = valid_views(read_table(spark, tables_dir, "pageviews"), project=project, first_day=first_day, last_day=last_day)
    per_title = valid.groupBy(article_title("article").alias("title")).agg(F.sum("views").alias("views"))
    joined = labels.join(per_title, "title", "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("views") > 0, 1)).alias("viewed_titles"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
    )


def title_file_lines(title_lines: DataFrame) -> DataFrame:
    """Titles of title-file lines: every line except the empty one, unchanged."""
    return drop_empty_titles(title_lines.select(F.col("line").alias("title")))


def _title_lines(spark: SparkSession, tables_dir: str, title_file: str | None) -> DataFrame:
    if title_file:
        return drop_empty_titles(read_titles(spark, title_file))
    return title_file_lines(read_table(spark, tables_dir, "title_lines"))


def write_categorized(df: DataFrame, path: str, quote_all: bool = True) -> None:
    """Write ``title, category`` as CSV with header and delimiter ``||``, replacing ``path``.

    Every field is quoted, which keeps outer spaces, trailing bars and carriage returns intact
    when the file is read back; ``quote_all=False`` quotes only where the format asks for it.
    """
    writer = df.select("title", "category").write.mode("overwrite").option("header", "true").option("sep", "||")
    if quote_all:
        writer = writer.option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        )
    writer.csv(path)


def categorize_titles_lexicon(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    quote_all: bool = True,
    title_file: str | None = None,
) -> DataFrame:
    """Label every non-empty title line with the word-list scorer and write the
    ``title||category`` CSV; returns the labelled lines (repeats kept).

    The lines come from the text file, folder or pattern ``title_file``, or else from the
    ``title_lines`` table.
    """
    out = output_dir or fresh_dir(spark, "categorize_titles_lexicon")
    titles = _title_lines(spark, tables_dir, title_file)
    result = lexicon_labels(titles, read_table(spark, tables_dir, "topic_words")).select("title", "category")
    write_categorized(result, out, quote_all=quote_all)
    return result


def model_scorer_factory(spark: SparkSession, tables_dir: str):
    """The scorer factory for the model jobs: an ONNX entailment model.

    It is the one in the folder that the setting ``wikilake.classify.model_dir`` names, or else the one
    stored in the ``nli_model`` table, as base64. Without either, or if it does not load, this fails. Every executor
    gets the files once, by broadcast.
    """
    model_dir = spark.conf.get(MODEL_DIR_CONF, None)
    if model_dir:
        files = read_model_files(model_dir)
    else:
        try:
            stored = read_table(spark, tables_dir, "nli_model")
        except AnalysisException as e:
            raise ValueError(f"no model to label titles with: set {MODEL_DIR_CONF} or add the nli_model table") from e
        files = {r["file"]: bytes(r["data"]) for r in stored.select("file", F.unbase64("content").alias("data")).collect()}
    OnnxNliScorer(files)
    shared = spark.sparkContext.broadcast(files)
    return lambda: OnnxNliScorer(shared.value)


def _model_labels(titles: DataFrame, factory) -> DataFrame:
    """Score each distinct title once with the pluggable scorer, then label natively."""
    scored = score_labels(titles, factory)
    return labelled(scored, F.col("logits")).drop("logits")


def categorize_titles(
    spark: SparkSession,
    tables_dir: str,
    scorer_factory=None,
    output_dir: str | None = None,
    title_file: str | None = None,
) -> DataFrame:
    """Label every non-empty title line by zero-shot inference and write the
    ``title||category`` CSV. Each distinct title is scored once; titles whose scoring
    fails are ``uncategorized``.

    The lines come from the text file or folder ``title_file``, one title per line, or else
    from the ``title_lines`` table.
    """
    out = output_dir or fresh_dir(spark, "categorize_titles")
    factory = scorer_factory or model_scorer_factory(spark, tables_dir)
    lines = _title_lines(spark, tables_dir, title_file)
    # Scores are checkpointed once, so writing and returning the result never rescore.
    labels = cut_lineage(_model_labels(lines, factory).select("title", "category", "best", "score"))
    result = lines.join(labels, "title", "left").select(
        "title", F.coalesce("category", F.lit("uncategorized")).alias("category"), "best", "score"
    )
    write_categorized(result.select("title", "category"), out)
    return result


def title_labels_and_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Title, label and score of every non-empty title line by the entailment model, repeats kept.

    A title that cannot be scored is ``uncategorized`` in the ``title||category`` CSV and has no score.
    """
    result = categorize_titles(spark, tables_dir, output_dir=output_dir)
    return result.select("title", F.col("best").alias("label"), "score")


def categorize_dump_titles(spark: SparkSession, tables_dir: str, scorer_factory=None) -> DataFrame:
    """Label every distinct dump title by zero-shot inference: best label, its score and
    the ``label (s.ss)`` text."""
    factory = scorer_factory or model_scorer_factory(spark, tables_dir)
    titles = dump_titles(read_table(spark, tables_dir, "dump_pages"))
    return _model_labels(titles, factory).select(
        "title", F.col("best").alias("label"), "score", "category"
    )
