"""Near-duplicate documents by SimHash and ball hashing.

A SimHash is a 64-bit fingerprint; documents with similar text have fingerprints that differ
in few bits. To find all fingerprints within three bits without comparing all pairs, two
fingerprints meet in the middle: each is sent to every variant of itself within half the
distance, and those that share a variant are neighbours.

* Up to two bits apart: each side flips one bit of the whole fingerprint. A variant has at
  most 65 different fingerprints around it, so these groups are small whatever the data.
* Exactly three bits apart: the number of set bits is even on one side and odd on the other,
  and one half of the fingerprint differs in at most one bit. So the odd side sends the
  variants of each half, the even side its halves as they are, and the pairs that meet are
  verified. Groups whose members are already known to belong together send nothing.

Only different fingerprints are compared; copies of a text share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wikilake.llm.components import connected_components
from wikilake.session import store
from wikilake.sources.tables import read_table

#: Shingles whose bits are counted at once.
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text over its word shingles, repeats included.

    ASCII letters are lower-cased and ASCII white space separates words. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, _BLOCK):
        stop = min(last, at + _BLOCK)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(at, stop)),
            dtype="<u8",
            count=stop - at,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last, bitorder="little").tobytes(), "little")


def simhash(text, shingle_words: int = 3):
    """Column of 64-bit fingerprints (as signed BIGINT) of a text column; NULL has fingerprint 0."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in column], dtype=np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(compute, T.LongType())(text)


def _variants(value, bits: range):
    """The value and each value that differs from it in one of ``bits``."""
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in bits]
    return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: value.bitwiseXOR(flip))


def near_fingerprints(fingerprints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Groups of fingerprints linked by chains of at most three differing bits.

    Returns every different ``fingerprint`` and its ``component``, the smallest fingerprint
    of the group, which is the fingerprint itself if it has no neighbour. NULLs are ignored.
    """
    own = store(fingerprints.select(F.col(column).alias("f")).where("f is not null").distinct())
    # Fingerprints are a small table and their variants a large one, so many tasks share the making of these.
    tasks = int(own.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = own.repartition(tasks, "f")

    balls = own.select("f", F.explode(_variants(F.col("f"), range(64))).alias("variant"))
    met = balls.groupBy("variant").agg(F.collect_list("f").alias("near")).where(F.size("near") > 1)
    close = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b")
    groups = connected_components(close).withColumnRenamed("component", "g")

    grouped = own.join(groups, own.f == groups.node, "left").select("f", F.coalesce("g", "f").alias("g"))
    odd = F.bit_count("f") % 2 == 1
    low, high = F.col("f").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("f", 32)
    halves = F.array(low, -high - 1)  # the sign tells the halves apart
    half_variants = F.concat(
        _variants(low, range(32)), F.transform(_variants(high, range(32)), lambda x: -x - 1)
    )
    sent = grouped.repartition(tasks, "f").select("f", "g", odd.alias("odd"), F.explode(F.when(odd, half_variants).otherwise(halves)).alias("h"))
    mixed = sent.groupBy("h").agg(F.min("g").alias("g0"), F.max("g").alias("g1"), F.bool_or("odd"), F.bool_and("odd"))
    mixed = store(mixed.where("g0 != g1 and `bool_or(odd)` and not `bool_and(odd)`").select("h"))
    sent = store(sent.join(mixed, "h", "left_semi"))
    pairs = sent.where("odd").alias("x").join(
        sent.where("not odd").alias("y"),
        (F.col("x.h") == F.col("y.h"))
        & (F.col("x.g") != F.col("y.g"))
        & (F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= 3),
    )
    bridges = pairs.select(F.col("x.g").alias("a"), F.col("y.g").alias("b"))
    merged = connected_components(bridges)
    whole = grouped.join(merged, grouped.g == merged.node, "left")
    return whole.select(F.col("f").alias("fingerprint"), F.coalesce("component", "g").alias("component"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``component`` and ``row_key``.

    ``component_id`` is the smallest document id reachable over links of at most three
    differing bits, the document's own included. Empty and null texts have fingerprint 0
    and are linked like others. Documents without an id belong to groups but name none;
    a group of only such documents has a null ``component_id``. ``component`` is the smallest
    fingerprint of the group, and ``row_key`` a hash of id and text.
    """
    rows = store(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            simhash(F.col(text), shingle_words).alias("fingerprint"),
            F.xxhash64(doc_id, text).alias("row_key"),
        )
    )
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = near_fingerprints(rows).join(smallest, "fingerprint")
    ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.drop("first_id").join(ids, "component"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    A row with an id goes before those without, and repeated rows are kept once.
    """
    found = near_duplicates(docs, text, doc_id)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = found.groupBy("component").agg(F.min(order).alias("kept")).select(F.col("kept.row_key").alias("_row"))
    rows = docs.withColumn("_row", F.xxhash64(doc_id, text)).join(kept, "_row", "left_semi")
    copies = Window.partitionBy("_row").orderBy("_row")
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_row", "_copy")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
