"""From raw documents to a training mix, in five stages.

Each stage reads what the one before has written, so a stopped run loses one stage at most and
no stage plans on top of another. Run it with ``run(spark, tables_dir)``; the documents are read
from ``<tables_dir>/documents.parquet`` and the test items from ``<tables_dir>/benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.llm.decontaminate import decontaminate
from wikilake.llm.language import fit_dictionaries, identify_language
from wikilake.llm.mixing import take_mix
from wikilake.llm.passages import remove_repeats
from wikilake.llm.simhash import drop_near_duplicates
from wikilake.session import fresh_dir
from wikilake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language compression can tell; the others go."""
    found = identify_language(docs, fit_dictionaries(docs))
    return found.where("accepted").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return _count_chars(remove_repeats(docs)).select(docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without text of the benchmark."""
    return _count_chars(decontaminate(docs, read_table(spark, tables_dir, "benchmark"))).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The parts of documents that make up the mix of sources."""
    return _count_chars(take_mix(docs))


def _count_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", cut_benchmark_text),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is written to the shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
