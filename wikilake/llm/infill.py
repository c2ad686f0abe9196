"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut in three, and its middle moves to the end, so that a model learns to fill gaps:
``<P>`` beginning ``<S>`` rest ``<M>`` middle, or with the rest first. Texts travel as pieces of a
bounded number of units, keyed by document and place in the output. Spark deals the pieces out
by document and sorts them within each partition; the output is then read as a stream, with one
piece in memory at a time. Sorting the same partitions by place in the text gives it back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.llm.words import text_slices
from wikilake.sources.tables import read_table

#: Marks before the beginning, the middle and the rest of a text.
MARKS = (b"<P>", b"<M>", b"<S>")

#: Of 100 texts, how many are rearranged, and of 100 of these, how many give the rest first.
REARRANGED, REST_FIRST = 90, 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


def draw_cut(doc_id: object, units: int) -> tuple[int, int, int, int]:
    """Units before the middle and up to its end, and two numbers below 100, all drawn from the id."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    left, right = sorted((a % (units + 1), b % (units + 1)))
    return left, right, c % 100, d % 100


def _choose_form(text: bytes, kind: int, order: int) -> str:
    if not text or kind >= REARRANGED or any(mark in text for mark in MARKS):
        return "plain"
    return "spm" if order < REST_FIRST else "psm"


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", piece_units: int = 2048) -> DataFrame:
    """Training texts as pieces, dealt out by document and sorted by their place in the output.

    Units are runs of ASCII letters and single other characters. Each piece is a row with ``row``, a
    number of its document, ``form`` (``plain``, ``psm`` or ``spm``), ``position`` and ``piece``. After the pieces of a
    document comes one row without a piece. It holds ``doc_id``, the number of units ``n`` and, unless the
    form is plain, ``prefix_chars`` and ``middle_chars``.

    Where the cuts fall follows from the document id alone. Null and empty texts are plain, as are
    those that hold a mark themselves. Repeated rows and ids give a text each, and a missing id
    counts as an empty one.
    """
    id_type = docs.schema[doc_id].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for first, _, data, offsets in text_slices(batch["t"]):
                letter = _LETTER[data]
                begins = (data & 0xC0) != 0x80
                chars = np.concatenate(([0], np.cumsum(begins)))
                inner = letter.copy()
                inner[1:] &= letter[:-1]
                inner[:1] = False
                inner[offsets[:-1][offsets[:-1] < len(data)]] = False
                units = np.append(np.flatnonzero(begins & ~inner), len(data))
                bounds = np.searchsorted(units, offsets)
                out: list[tuple] = []
                for i in range(len(offsets) - 1):
                    n, base, row = int(bounds[i + 1] - bounds[i]), bounds[i], batch["row"][first + i].as_py()
                    own = data[offsets[i] : offsets[i + 1]].tobytes()
                    left, right, kind, order = draw_cut(ids[first + i].as_py(), n)
                    form = _choose_form(own, kind, order)
                    parts = {
                        "plain": [(b"", 0, n)],
                        "psm": [(b"<P>", 0, left), (b"<S>", right, n), (b"<M>", left, right)],
                        "spm": [(b"<S>", right, n), (b"<P>", 0, left), (b"<M>", left, right)],
                    }[form]
                    place = 0
                    for mark, start, end in parts:
                        for at in range(start, max(end, start + 1), piece_units):
                            a, b = units[base + at], units[base + min(at + piece_units, end)]
                            out.append((row, form, place, (mark if at == start else b"") + data[a:b].tobytes(), first + i, None, None, None))
                            place += 1
                    sizes = [None, None]
                    if form != "plain":
                        at_cut = chars[units[[base, base + left, base + right]]]
                        sizes = np.diff(at_cut).tolist()
                    out.append((row, form, place, None, first + i, n, *sizes))
                if out:
                    rows, forms, places, pieces, at, n, prefix, middle = zip(*out)
                    own_ids = ids.take(pa.array([a if p is None else None for a, p in zip(at, pieces)], pa.int64()))
                    columns = [rows, places, n, prefix, middle]
                    rows, places, n, prefix, middle = (pa.array(c, pa.int64()) for c in columns)
                    text = pa.array(pieces, pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [rows, pa.array(forms), places, text, own_ids, n, prefix, middle], names=_PIECE
                    )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("t"))
    kinds = ["long", "string", "long", "string", id_type.simpleString(), "long", "long", "long"]
    pieces = rows.mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in zip(_PIECE, kinds)))
    return pieces.repartition("row").sortWithinPartitions("row", "position")


_PIECE = ["row", "form", "position", "piece", "doc_id", "n", "prefix_chars", "middle_chars"]


def restore_texts(pieces: DataFrame) -> DataFrame:
    """The pieces of training texts without marks, sorted so that they give the texts they were made from.

    Needs each document's pieces together and in order, as :func:`fill_in_middle` returns them. Only
    the marks in the output tell where a piece belongs. The rows move within their partitions.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            parts, texts = [], []
            for form, piece in zip(batch["form"].to_pylist(), batch["piece"].to_pylist()):
                if piece is None:
                    part = len(MARKS)  # after all pieces of the text
                elif form == "plain":
                    part = 0
                elif piece[:3].encode() in MARKS:
                    part, piece = MARKS.index(piece[:3].encode()), piece[3:]
                parts.append(part)
                texts.append(piece)
            columns = {name: batch[name] for name in batch.schema.names} | {"piece": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"part": pa.array(parts, pa.int32())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = pieces.mapInArrow(place, f"{schema}, part int")
    return placed.sortWithinPartitions("row", "part", "position").drop("part")


def digest_texts(pieces: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: on each document's last row, the SHA-256 digest of its pieces in their order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = hashlib.sha256()
        for batch in batches:
            found = []
            for piece in batch["piece"]:
                if piece.is_valid:
                    state.update(piece.as_buffer())
                    found.append(None)
                else:
                    found.append(state.hexdigest())
                    state = hashlib.sha256()
            columns = {column: batch[column] for column in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(found, pa.string())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(digest, f"{schema}, `{name}` string")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole texts from sorted pieces: ``row``, ``doc_id``, ``form`` and ``text``, one row per document."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        for batch in batches:
            ends, texts = [], []
            for i, piece in enumerate(batch["piece"].to_pylist()):
                if piece is None:
                    ends.append(i)
                    texts.append("".join(held))
                    held = []
                else:
                    held.append(piece)
            last = batch.take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [last["row"], last["doc_id"], last["form"], pa.array(texts, pa.string())],
                names=["row", "doc_id", "form", "text"],
            )

    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(join, f"row long, doc_id {id_type}, form string, text string")


def document_infill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text, and of the text restored from it."""
    pieces = digest_texts(fill_in_middle(read_table(spark, tables_dir, "documents")), "output_sha256")
    restored = digest_texts(restore_texts(pieces), "restored_sha256").where("piece is null")
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
