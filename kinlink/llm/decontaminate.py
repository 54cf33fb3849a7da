"""Benchmark decontamination by suffix arrays of the training texts.

Each worker sorts the word suffixes of the texts it holds into suffix arrays,
one a shard of a few megabytes, and finds every benchmark suffix in them by
binary search: the range of training suffixes that share its first words shrinks
word by word, which gives the longest verbatim match and all of its places.
Suffixes that begin with words no benchmark window begins with can't match and
are left out before sorting, and so are windows that begin like no suffix.

A benchmark item is found where a window of its words occurs: ``window``
consecutive words, or all words of a shorter item.  Words are runs of letters,
digits and characters beyond ASCII, in lower case.  A text is contaminated if at
least one in ``one_in`` of its words lies in such occurrences.

A null or empty text has no words and is clean; an item without words is never
found.  Repeated texts and items are each treated on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bytetext import LOWER, SpanHasher, Texts, byte_flags, chunks, map_texts, whole_row, window_hashes

IS_WORD = byte_flags([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Characters of benchmark items that one pass over the training texts looks for.
#: Workers get some 50 bytes for each word of them.
BLOCK_BYTES = 16 << 20


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each word."""
    starts, ends = texts.starts_and_ends(IS_WORD[texts.data])
    return texts.row_of(starts), SpanHasher(texts.data, LOWER)(starts, ends)


class Windows:
    """The benchmark windows of a block of items: places in one row of word hashes,
    in the order of the hash of their first ``head`` words."""

    def __init__(self, ids: Sequence[str], texts: Sequence[str], window: int):
        words, starts, sizes, items, at = [np.zeros(0, np.uint64)], [], [], [], 0
        for part in chunks(pa.array(texts, pa.string())):
            row, found = words_of(part)
            edges = np.searchsorted(row, np.arange(part.rows + 1))
            size = np.minimum(window, np.diff(edges))[row]
            whole = np.flatnonzero(np.arange(len(found)) + size <= edges[row + 1])
            words.append(found)
            starts.append(at + whole)
            sizes.append(size[whole])
            items.append(part.first_row + row[whole])
            at += len(found)
        self.ids, self.words = list(ids), np.concatenate(words)
        start, size, item = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, sizes, items))
        self.head = int(min(4, size.min())) if len(size) else 0
        hashes = window_hashes(self.words, self.head)[start] if self.head else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.start, self.size, self.items = start[order], size[order], item[order]
        self.heads, first = np.unique(hashes[order], return_index=True)
        self.first = np.append(first, len(order))

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``words`` go on like the beginning of a window, and the windows that begin so."""
        hashes = window_hashes(words, self.head)
        near = np.searchsorted(self.heads, hashes).clip(max=len(self.heads) - 1)
        at = np.flatnonzero(self.heads[near] == hashes)
        heads = np.unique(near[at])
        count = self.first[heads + 1] - self.first[heads]
        return at, np.repeat(self.first[heads] - np.cumsum(count) + count, count) + np.arange(count.sum())


def suffix_array(words: np.ndarray, row: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that begin at ``at``, sorted by their first ``depth`` words;
    a suffix ends with its text."""
    columns = []
    for k in range(depth):
        there = np.minimum(at + k, len(words) - 1)
        columns.append(np.where((at + k < len(words)) & (row[there] == row[at]), words[there], 0))
    return at[np.lexsort(columns[::-1])]


def search(words: np.ndarray, row: np.ndarray, suffixes: np.ndarray, wanted: Windows,
           among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of the suffix array that begins with each whole window of ``among``."""
    start, size = wanted.start[among], wanted.size[among]
    low = np.zeros(len(among), np.int64)
    high = np.full(len(among), len(suffixes), np.int64)
    for k in range(size.max(initial=0)):
        live = np.flatnonzero((size > k) & (low < high))
        if not len(live):
            break
        there = np.minimum(suffixes + k, len(words) - 1)
        column = np.where((suffixes + k < len(words)) & (row[there] == row[suffixes]), words[there], 0)
        target = wanted.words[start[live] + k]
        edges = []
        for right in (False, True):
            a, b = low[live].copy(), high[live].copy()
            while (a < b).any():
                middle = (a + b) // 2
                value = column[np.minimum(middle, len(column) - 1)]
                go = (a < b) & ((value <= target) if right else (value < target))
                a, b = np.where(go, middle + 1, a), np.where(go | (a >= b), b, middle)
            edges.append(a)
        low[live], high[live] = edges
    return low, high


def find(docs: DataFrame, carry: Sequence[str], benchmark: DataFrame, id_column: str = "item_id",
         window: int = 13, one_in: int = 20) -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``overlap``: n_words, n_hit
    (words inside occurrences), spans (their first and last word), items (ids
    found, sorted as text) and contaminated.

    The driver reads the benchmark in blocks of ``BLOCK_BYTES``, a pass over the
    texts for each; a benchmark of ordinary size is one block.
    """
    blocks: list[Windows] = []
    ids: list[str] = []
    texts: list[str] = []
    items = benchmark.select(F.col(id_column).cast("string").alias("i"), F.col("text").cast("string").alias("t"))
    size = 0
    for item in items.toLocalIterator():
        ids.append("" if item["i"] is None else item["i"])
        texts.append(item["t"] or "")
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            blocks.append(Windows(ids, texts, window))
            ids, texts, size = [], [], 0
    blocks.append(Windows(ids, texts, window))

    found, kept = docs, [c for c in carry if c != "overlap"]
    for k, block in enumerate(blocks):
        before = ["_found"] if k else []
        found = map_texts(found, [*dict.fromkeys([*kept, *(["text"] if k + 1 < len(blocks) else [])])], "_found",
                          "n_words long, spans array<array<long>>, items array<string>",
                          _measure(docs.sparkSession.sparkContext.broadcast(block), window), also=before)
    hit = "aggregate(_found.spans, 0L, (n, s) -> n + s[1] - s[0] + 1)"
    return found.select(*[F.col(f"`{c}`") for c in kept], F.struct(
        F.col("_found.n_words").alias("n_words"), F.expr(hit).alias("n_hit"), F.col("_found.spans").alias("spans"),
        F.col("_found.items").alias("items"),
        F.expr(f"{hit} > 0 and {one_in} * {hit} >= _found.n_words").alias("contaminated")).alias("overlap"))


def _measure(shared, window: int):
    def measure(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        wanted: Windows = shared.value
        row, words = words_of(texts)
        covered, items = np.zeros(len(words) + 1, np.int64), [set() for _ in range(texts.rows)]
        if "_in__found" in rows.schema.names:  # what earlier blocks of the benchmark have found
            edge = np.searchsorted(row, np.arange(texts.rows))
            for k, earlier in enumerate(rows.column("_in__found").to_pylist()):
                items[k].update(earlier["items"])
                for a, b in earlier["spans"]:
                    covered[edge[k] + a] += 1
                    covered[edge[k] + b + 1] -= 1
        if wanted.head and len(words) >= wanted.head:
            at, among = wanted.candidates(words)
            suffixes = suffix_array(words, row, at, window)
            low, high = search(words, row, suffixes, wanted, among)
            for k in np.flatnonzero(low < high):
                places, found = suffixes[low[k]:high[k]], among[k]
                np.add.at(covered, places, 1)
                np.add.at(covered, places + wanted.size[found], -1)
                for r in np.unique(row[places]):
                    items[r].add(wanted.ids[wanted.items[found]])
        inside = np.cumsum(covered[:-1]) > 0
        first, last = inside.copy(), inside.copy()
        new = np.flatnonzero(row[1:] != row[:-1]) + 1
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[new], last[new - 1] = inside[new], inside[new - 1]
        spans: list[list[list[int]]] = [[] for _ in range(texts.rows)]
        edge = np.searchsorted(row, np.arange(texts.rows))
        for a, b in zip(np.flatnonzero(first), np.flatnonzero(last)):
            spans[row[a]].append([a - edge[row[a]], b - edge[row[a]]])
        return {"n_words": np.bincount(row, minlength=texts.rows), "spans": spans, "items": [sorted(x) for x in items]}

    return measure


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = find(docs.select("text", whole_row(docs)), ["row"], benchmark, window=window, one_in=one_in)
    return found.filter("not overlap.contaminated").select("row.*")
