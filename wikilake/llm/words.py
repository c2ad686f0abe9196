"""Word tables over Arrow text columns, for the operators that work on words.

A batch of texts is one byte buffer with offsets, so words are found and hashed for many
documents at once with numpy instead of one Python string at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are handled in slices of about this many bytes, which bounds a task's memory. A
#: longer text is a slice of its own.
SLICE_BYTES = 1 << 19

#: Bytes after which a word's hash is taken from its whole byte string at once.
_LONG_WORD = 24

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32

#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[ord("0") : ord("9") + 1] = ALNUM[ord("a") : ord("z") + 1] = ALNUM[ord("A") : ord("Z") + 1] = True
ALNUM[128:] = True


#: Every byte but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


class Words(NamedTuple):
    """Words of a slice of texts: byte ranges, hashes, each text's range of words, and the texts' offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``; equal bytes give equal hashes."""
    lengths = ends - starts
    out = np.full(len(starts), 0x9E3779B97F4A7C15, dtype=np.uint64)
    active = np.flatnonzero(lengths <= _LONG_WORD)
    step = 0
    while len(active := active[lengths[active] > step]):
        out[active] = (out[active] ^ data[starts[active] + step]) * np.uint64(0x100000001B3)
        step += 1
    for i in np.flatnonzero(lengths > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = ALNUM, fold: bool = True) -> Words:
    """Words (runs of ``word_bytes``) of the texts that ``offsets`` cut from ``data``; ``fold`` lower-cases A-Z."""
    data = _FOLD[data] if fold else data
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(data, starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets), offsets)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = (out ^ words.hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15 | 1)
        out ^= out >> np.uint64(32)
    doc = words.doc_of_word()
    first = np.flatnonzero(doc[:count] == doc[n - 1 :])
    return mix(out[first]), first


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for slices of a text column; NULL is an empty text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(column):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        # Only the slice is copied, not the whole column.
        part = column.slice(row, end - row).cast(pa.large_string()).fill_null("")
        _, raw_offsets, raw = part.buffers()
        offsets = np.frombuffer(raw_offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        yield row, end, data[offsets[0] : offsets[-1]], offsets - offsets[0]
        row = end
    # Workers live on after their task, so memory that earlier batches took goes back to the system.
    pa.default_memory_pool().release_unused()


def word_slices(
    column: pa.Array, word_bytes: np.ndarray = ALNUM, fold: bool = True
) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(first row, end row, words)`` for slices of a text column."""
    for row, end, data, offsets in text_slices(column):
        yield row, end, find_words(data, offsets, word_bytes, fold)
