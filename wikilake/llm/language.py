"""Language identification by compression.

Every language has a dictionary of sample text. A document is encoded once with each
dictionary, and the language whose dictionary makes it smallest wins: text compresses best
against text of its own language. A narrow margin between the two smallest encodings means
that no language explains the text, and the document is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wikilake.sources.tables import read_table

UNKNOWN = "und"

#: Everything but lower-case ASCII letters and non-ASCII characters separates words.
_GAPS = re.compile(rb"[\x00-\x60\x7b-\x7f]+")


def fit_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 400,
    chars_per_doc: int = 2000,
    dictionary_bytes: int = 65536,
) -> dict[str, bytes]:
    """Sample text per language, learned from rows whose text and language are not null.

    The sample is bounded: at most ``docs_per_language`` documents (those with the lowest
    text hashes, so the choice does not depend on row order), ``chars_per_doc`` characters
    of each, ``dictionary_bytes`` in all. Languages come out by falling number of
    documents, which also settles ties between equally small encodings. The bound on what
    reaches the driver is one dictionary per language label.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    rows = rows.select("l", F.substring("t", 1, chars_per_doc).alias("t"), F.xxhash64("t").alias("h"))
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    first = Window.partitionBy("l").orderBy("h", "t")
    sample = rows.withColumn("k", F.row_number().over(first)).where(F.col("k") <= docs_per_language)
    texts: dict[str, set[str]] = {name: set() for name in sizes}
    for row in sample.select("l", "t").toLocalIterator():
        texts[row["l"]].add(row["t"])
    out = {}
    for name in sorted(sizes, key=lambda x: (-sizes[x], x)):
        out[name] = b" ".join(_letters(t) for t in sorted(texts[name]))[:dictionary_bytes]
    return out


def _letters(text: str) -> bytes:
    return _GAPS.sub(b" ", text.lower().encode("utf-8", "replace"))


class CompressionClassifier:
    """Encodes texts with one dictionary per language and compares the sizes."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 7, block_bytes: int = 8192):
        self.block = block_bytes
        self.encoders = {}
        for name, sample in dictionaries.items():
            if len(sample) < 8:  # the encoder takes no shorter dictionary
                sample = sample.ljust(8)
            data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            self.encoders[name] = zstandard.ZstdCompressor(
                level=level, dict_data=data, write_content_size=False, write_dict_id=False
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and the margin: by how much its encoding is smaller than the next, from 0 to 1.

        Long texts are encoded in blocks, each against the dictionary afresh, so the whole
        text counts and not only the part before it has become its own best dictionary.
        """
        if not text or not self.encoders or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = _letters(text)
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        sizes = {name: sum(len(encoder.compress(b)) for b in blocks) for name, encoder in self.encoders.items()}
        best, *others = sorted(sizes, key=sizes.get)
        return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    min_margin: float = 0.03,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the margin) and ``accepted`` to every row.

    Texts that are null, empty or without letters get ``und``, score 0 and are rejected; so
    are texts whose margin is under ``min_margin``, though they keep the best language: those in no known
    language, which no dictionary fits much better than the others, and texts of a few words, too short to tell.
    Columns of these names that ``docs`` already has are replaced.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(dictionaries)  # one bounded dictionary per language

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = CompressionClassifier(shared.value)
        for column in batches:
            found = [model.classify(t.as_py()) for t in column]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["lang", "score"],
            )

    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    scored = docs.withColumn("_found", F.arrow_udf(scores, kind)(F.col(text)))
    return scored.withColumns(
        {
            "lang_pred": F.col("_found.lang"),
            "score": F.col("_found.score"),
            "accepted": (F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= min_margin),
        }
    ).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones.

    A document is held out of the learning if the CRC-32 of its id is divisible by five.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = docs.withColumn("held_out", held_out)
    dictionaries = fit_dictionaries(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )
