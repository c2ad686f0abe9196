"""Spans of word positions in texts, and their removal."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wikilake.llm.words import Words, word_slices


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that neither overlap nor touch, covering the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def cut_words(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and what stands between them; as it is if there are none."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out: list[str | None] = []
            for row, _, words in word_slices(texts):
                for i in range(len(words.bounds) - 1):
                    own, ranges = texts[row + i].as_py(), spans[row + i].as_py()
                    if own is not None and ranges:
                        out.append(_without(own.encode(), words, i, ranges))
                    else:
                        out.append(own)
            yield pa.array(out, pa.string())

    touched = F.size(spans) > 0
    # Else Spark cuts again wherever the result is used, as in a filter.
    once = F.arrow_udf(cut, "string").asNondeterministic()
    return F.when(touched, once(F.when(touched, text), spans)).otherwise(text)


def _without(text: bytes, words: Words, doc: int, spans: list[dict[str, int]]) -> str:
    first = words.bounds[doc]
    base = words.offsets[doc]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words.starts[first + span["start"]] - base])
        at = words.ends[first + span["end"] - 1] - base
    kept.append(text[at:])
    return b"".join(kept).decode()
