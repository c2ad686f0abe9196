"""Credentials in texts, told apart by how many owners hold them.

Patterns find candidates: values assigned to a name like ``password``, access keys, long
hexadecimal strings and other long strings of mixed characters. Over the whole corpus, each
candidate value is then counted by the different repositories and owners that hold it. A value
that many owners hold is an example that people copy; one that stays with few owners looks like
a credential in use. All of it is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikilake.session import store
from wikilake.sources.tables import read_table


class Kind(NamedTuple):
    """A pattern of candidates; the value is one of its groups and must match ``value``."""

    name: str
    pattern: str
    group: int
    value: str


#: Kinds of candidates that count whoever holds them, in the order of their names in results.
KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        2,
        r"^.{12}",
    ),
    Kind("access", r"AKIA[A-Z0-9]{14,}+", 0, ""),
    Kind("hex", r"[0-9a-f]{16,}+", 0, ""),
)

#: Long strings of letters of both cases and digits, which only count while few owners hold them.
OPAQUE = Kind("opaque", r"[A-Za-z0-9]{24,}+", 0, r"^(?=.*[a-z])(?=.*[A-Z]).*[0-9]")

_SPAN = "struct<start: bigint, place: int, end: bigint, kind: string, owners: bigint, repositories: bigint, live: boolean>"


def _matches(text: Column, place: int, kind: Kind) -> Column:
    """All matches of a kind: characters since the one before, their own number, and a hash of the value."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    between = F.transform(F.split(text, kind.pattern, -1), lambda part: F.char_length(part))

    def match(parts: Column) -> Column:
        return F.struct(
            F.lit(place).alias("place"),
            parts["gap"].cast("bigint").alias("gap"),
            F.char_length(parts["found"]).cast("bigint").alias("size"),
            F.when(parts["value"].rlike(kind.value), F.unhex(F.md5(parts["value"].cast("binary")))).alias("value"),
        )

    parts = F.arrays_zip(found.alias("found"), values.alias("value"), F.slice(between, 1, F.size(found)).alias("gap"))
    # Most texts hold no match, and are then read once only.
    return F.when(text.rlike(kind.pattern), F.transform(parts, match))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    owner: str = "source",
    repository: str | None = None,
    max_owners: int = 5,
) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, the candidates in its text.

    ``secrets`` holds for each span its ``start`` and ``end`` in characters (the end is the first one after
    it), its ``kind``, how many ``owners`` and ``repositories`` hold its value anywhere in the
    corpus, and ``live``, which is true for at most ``max_owners`` owners. Spans are sorted by start;
    those of different kinds may overlap. Strings of kind ``opaque`` are listed only if they are live.

    Without a ``repository`` column, every document id is a repository. Rows without an owner count
    as an owner for each repository. Null and empty texts have no secrets, and repeated rows or ids
    give a row each.
    """
    kinds = (*KINDS, OPAQUE)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(repository or doc_id).alias("repository"),
        F.col(owner).alias("owner"),
        *[_matches(F.col(text), i, kind).alias(f"m{i}") for i, kind in enumerate(kinds)],
    )
    matches = [F.coalesce(f"m{i}", F.array().cast(_MATCHES)) for i in range(len(kinds))]
    rows = store(rows.select("row", "doc_id", "repository", "owner", F.concat(*matches).alias("matches")))

    found = rows.where(F.size("matches") > 0).select("row", "repository", "owner", F.posexplode("matches").alias("n", "m"))
    found = found.select("row", "repository", "owner", "n", "m.*")
    so_far = Window.partitionBy("row", "place").orderBy("n")
    found = found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("value is not null")
    found = store(found.select("row", "repository", "owner", "place", (F.col("end") - F.col("size")).alias("start"), "end", "value"))

    judged = found.join(store(count_holders(found)), "value").withColumn("live", F.col("owners") <= max_owners)
    judged = judged.where((F.col("place") < len(KINDS)) | F.col("live"))
    names = F.array(*[F.lit(kind.name) for kind in kinds])
    span = F.struct("start", "place", "end", names[F.col("place")].alias("kind"), "owners", "repositories", "live")
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    with_some = rows.where(F.size("matches") > 0).select("row", "doc_id").join(spans, "row", "left")
    none = F.array().cast(f"array<{_SPAN}>")
    without = rows.where(F.size("matches") == 0).select("doc_id", none.alias("secrets"))
    return without.union(with_some.select("doc_id", F.coalesce("secrets", none)))


_MATCHES = "array<struct<place: int, gap: bigint, size: bigint, value: binary>>"


def count_holders(found: DataFrame) -> DataFrame:
    """How many different ``owners`` and ``repositories`` hold each ``value``.

    Copies are folded in steps, so that a value that everybody holds never gathers in one task.
    """
    unnamed = F.when(F.col("owner").isNull(), F.col("repository"))
    held = found.select("value", "owner", unnamed.alias("unnamed"), "repository").distinct()
    owners = held.groupBy("value", "owner", "unnamed").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: numbers by kind, a digest of the certain ones, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind: Kind) -> Column:
        own = F.filter("secrets", lambda s: s["kind"] == kind.name)
        return F.size(own).cast("bigint").alias(f"n_{kind.name}")

    certain = F.filter("secrets", lambda s: s["place"] < len(KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"),
    )
