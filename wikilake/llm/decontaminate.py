"""Removal of benchmark text from documents with a suffix automaton.

The automaton accepts every run of words of every test item. Reading a document word by word,
it tells how long the longest run is that ends at this word and occurs in an item. A run of
``window`` words, or a whole item that is shorter, is contamination. Items come in blocks of
bounded size, one automaton each, so the size of the benchmark does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.llm.spans import merge_spans
from wikilake.llm.words import Words, find_words, text_slices, word_slices
from wikilake.sources.tables import read_table

#: Characters of test items per automaton, about.
BLOCK_CHARS = 4_000_000

_RANGES = "array<struct<start int, end int>>"
_HITS = f"struct<words bigint, spans {_RANGES}, cuts {_RANGES}, longest int, items array<string>>"


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences, with the items that each window occurs in."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.whole: dict[int, list[tuple[int, str]]] = {}  # short items that end in a state
        self.windows: dict[int, set[str]] = {}  # items that hold a window
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    state = self.shorten(state)
                    self.windows.setdefault(state, set()).add(name)
            if 0 < len(words) < window:
                self.whole.setdefault(state, []).append((len(words), name))

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the text that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        new = self._state(self.length[state] + 1, dict(self.next[target]))
        self.link[new], self.link[target] = self.link[target], new
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _state(self, length: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def shorten(self, state: int) -> int:
        """The state of the last ``window`` words of the run that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[int], spans: list[tuple[int, int]], items: set[str], at: int = 0) -> int:
        """Read words from position ``at``; add hit spans and items, return the longest match."""
        state = matched = longest = 0
        for i, word in enumerate(words, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            longest = max(longest, matched)
            if matched >= self.window:
                spans.append((i - self.window, i))
                items |= self.windows[self.shorten(state)]
            up = state if self.whole else 0
            while up:
                for size, name in self.whole.get(up, ()):
                    if size <= matched:
                        spans.append((i - size, i))
                        items.add(name)
                up = self.link[up]
        return longest


class ItemIndex:
    """An automaton and the vocabulary and word groups that a document must share to need it."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items], pa.large_string())
        parts = [find_words(data, offsets) for _, _, data, offsets in text_slices(texts, 1 << 62)]
        words = parts[0] if parts else None
        hashes = words.hashes if words else np.empty(0, np.uint64)
        self.vocabulary = np.unique(hashes)
        ids = np.searchsorted(self.vocabulary, hashes)
        bounds = words.bounds if words else [0]
        runs = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = [min(len(run), window) for run in runs if run]
        self.shortest = min(sizes, default=0)
        self.group = min(3, self.shortest)
        self.groups = np.unique(np.concatenate([self._groups(np.array(run)) for run in runs] or [np.empty(0, np.int64)]))
        self.automaton = SuffixAutomaton([(name, run) for (name, _), run in zip(items, runs)], window)

    def _groups(self, ids: np.ndarray) -> np.ndarray:
        count = max(0, len(ids) - self.group + 1)
        out = np.zeros(count, dtype=np.int64)
        for i in range(self.group):
            out = out * (len(self.vocabulary) + 1) + ids[i : i + count] + 1
        return out

    def scan(self, words: Words) -> Iterator[tuple[list[tuple[int, int]], int, set[str]]]:
        """Spans, longest match and items of every text of a slice.

        Only stretches whose groups of three words all occur in an item are read by the
        automaton; no window fits anywhere else.
        """
        found = [([], 0, set()) for _ in range(len(words.bounds) - 1)]
        if self.shortest and len(words.hashes) >= self.group:
            at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
            ids = np.where(self.vocabulary[at] == words.hashes, at, -1)
            doc = words.doc_of_word()
            count = len(ids) - self.group + 1
            shared = doc[:count] == doc[self.group - 1 :]
            for i in range(self.group):
                shared &= ids[i : i + count] >= 0
            candidates = np.flatnonzero(shared)
            keys = self._groups(ids)[candidates]
            shared[candidates] = np.isin(keys, self.groups)
            # A stretch ends with its text, also where groups of one word leave no gap to the next.
            joined = shared[1:] & shared[:-1] & (doc[1:count] == doc[: count - 1])
            starts = np.flatnonzero(shared & ~np.concatenate(([False], joined)))
            ends = np.flatnonzero(shared & ~np.concatenate((joined, [False]))) + self.group
            for start, end in zip(starts, ends):
                if end - start >= self.shortest:
                    n = doc[start]
                    spans, longest, items = found[n]
                    own = int(start - words.bounds[n])
                    longest = max(longest, self.automaton.scan(ids[start:end].tolist(), spans, items, own))
                    found[n] = spans, longest, items
        yield from found


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    window: int = 10,
    name: str = "hits",
) -> DataFrame:
    """Add ``hits`` (or ``name``): what each document shares with the items of a benchmark.

    Words are runs of ASCII letters (in either case), digits and non-ASCII characters. ``hits``
    holds the number of ``words`` of the text, the ``spans`` of word positions inside windows
    (sorted, apart), the same stretches as byte ranges of the text (``cuts``), the ``longest`` run of words shared with an item, seen where a window could
    fit, and the ``items``, as strings, that have a window in the text. Null and empty texts have no
    words. Items without words are in no document; items without an id count, but are not named.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col("text").alias("t")).where("t is not null")
    blocks = int((items.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS) + 1
    hits = F.lit(None).cast(_HITS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).collect()  # BLOCK_CHARS, about
        hits = _scan_block(docs.sparkSession, [(r["id"] or "", r["t"]) for r in rows], window)(F.col(text), hits)
    return docs.withColumn(name, hits)


def _scan_block(spark: SparkSession, items: list[tuple[str, str]], window: int):
    shared = spark.sparkContext.broadcast(items)

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = ItemIndex(shared.value, window)
        for texts, earlier in batches:
            out = []
            for row, _, words in word_slices(texts):
                for i, (spans, longest, names) in enumerate(index.scan(words)):
                    before = earlier[row + i].as_py()
                    if before:
                        spans += [(s["start"], s["end"]) for s in before["spans"]]
                        longest, names = max(longest, before["longest"]), names | set(before["items"])
                    spans = merge_spans(spans)
                    first, base = int(words.bounds[i]), int(words.offsets[i])
                    cuts = [(int(words.starts[first + a]) - base, int(words.ends[first + b - 1]) - base) for a, b in spans]
                    out.append(
                        {
                            "words": int(words.bounds[i + 1]) - first,
                            "spans": [{"start": a, "end": b} for a, b in spans],
                            "cuts": [{"start": a, "end": b} for a, b in cuts],
                            "longest": longest,
                            "items": sorted(names - {""}),
                        }
                    )
            yield pa.array(out, type=_ARROW_HITS)

    # Else Spark scans again wherever a part of the result is used.
    return F.arrow_udf(scan, _HITS).asNondeterministic()


_ARROW_HITS = pa.struct(
    [
        ("words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("cuts", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("longest", pa.int32()),
        ("items", pa.list_(pa.string())),
    ]
)


def hit_words(hits: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def _without(text: Column, cuts: Column) -> Column:
    """The text without the given byte ranges, which are sorted and apart."""
    data = text.cast("binary")

    def kept_before(cut: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(cuts, i - 1)["end"])
        return F.substr(data, start + 1, cut["start"] - start).cast("string")

    rest = F.substr(data, F.element_at(cuts, -1)["end"] + 1).cast("string")
    return F.when(F.size(cuts) > 0, F.concat(F.array_join(F.transform(cuts, kept_before), ""), rest)).otherwise(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark text: contaminated spans are cut out.

    Documents of which the spans cover more than ``max_coverage`` of the words go as a whole.
    All other documents, those without words included, stay as they are.
    """
    found = find_benchmark_text(docs, benchmark, text, name="_hits")
    kept = found.where(hit_words(F.col("_hits")) <= max_coverage * F.col("_hits.words"))
    return kept.withColumn(text, _without(F.col(text), F.col("_hits.cuts"))).drop("_hits")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in text of the benchmark, and which items they are from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    found = found.select("doc_id", "hits", hit_words(F.col("hits")).alias("n_hit"))
    return found.select(
        "doc_id",
        F.col("hits.words").alias("n_words"),
        "n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("hits.longest").alias("longest_match"),
    )
