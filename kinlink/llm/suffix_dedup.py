"""Removal of repeated byte strings with suffix arrays.

Every byte that lies in a string of ``length`` bytes that also starts anywhere else, in the
same text or another, is removed.  No match crosses the end of a text.

All texts in one suffix array would be out of reach, and most of their suffixes are alone
or stand in passages that are copied whole.  So the work narrows down in steps, none of
which loses a repeat:

1. Each window of ``length`` bytes has an anchor, the place in it with the smallest hash.
   Equal windows have equal anchors at the same distance, so neighbouring windows with one
   anchor are looked at together.  If all of their text comes again, all are repeats.
2. What is left are edges of copied passages: windows whose anchor text comes again in other
   surroundings.  They are cut into blocks of ``BLOCK`` starts.  The text that all windows of
   a block share becomes one symbol between the few bytes before and after it.
3. Blocks with the same shared text come together, and a suffix array of their short symbol
   strings, built by linear grouping, shows which windows come twice.  Where a passage stands
   in so many surroundings that one task could not hold them, its few windows are counted.

Null and empty texts, and texts shorter than ``length``, stay whole.  Rows that repeat both
id and text are repeats of each other and lose the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bytetext import SpanHasher, Texts, map_texts
from kinlink.llm.suffix_array import suffix_array
from kinlink.session import cut_lineage, discard

#: Bytes whose hash makes an anchor, and window starts in a block.
ANCHOR, BLOCK = 24, 8
#: Symbols in one suffix array; the blocks of one shared text are never more than fit in it.
ARRAY_SYMBOLS = 200_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first and last start, anchor place, hash of the
    anchor's text and of all text of the run."""
    n = len(texts.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hasher, at = SpanHasher(texts.data), np.arange(n - ANCHOR + 1)
    hashes = hasher(at, at + ANCHOR)
    bits = np.uint64(int(n).bit_length())
    low = np.uint64((1 << int(bits)) - 1)
    best = _smallest((hashes & ~low) | at.astype(np.uint64), length - ANCHOR + 1)
    start = np.arange(len(best))
    row = np.repeat(np.arange(texts.rows), np.diff(texts.bounds))[:len(best)]
    whole = start + length <= texts.bounds[row + 1]
    new = np.ones(len(best), bool)
    new[1:] = (best[1:] != best[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new & whole)
    stops = np.append(np.flatnonzero(new | ~whole), len(best))
    last = stops[np.searchsorted(stops, first, side="right")] - 1
    place = (best[first] & low).astype(np.int64)
    around = hasher(first, last + length) + (place - first).astype(np.uint64)
    return row[first], first, last, place, hashes[place], around


def _lists(row: np.ndarray, rows: int, **columns: np.ndarray) -> pa.ListArray:
    """One list of structs for each text, from columns in order of the texts."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns)))


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of all texts; ``docs`` has id, h and text."""

    def measure(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        row, first, last, place, anchor, around = anchors(texts, length)
        begin = texts.bounds[row]
        return {"all": _lists(row, texts.rows, first=(first - begin).astype(np.int32), last=(last - begin).astype(np.int32),
                              place=(place - begin).astype(np.int32), anchor=anchor.view(np.int64), around=around.view(np.int64))}

    found = map_texts(docs, ["id", "h"], "anchors",
                      "all array<struct<first: int, last: int, place: int, anchor: long, around: long>>", measure)
    return found.select("id", "h", F.explode("anchors.all").alias("a")).select("id", "h", "a.*")


def marked(found: DataFrame) -> DataFrame:
    """The anchors that matter: ``copied`` if all text of the run comes again, ``open`` if the
    anchor comes in different surroundings.  Of equal surroundings only one run is open."""
    draw = F.xxhash64("id", "h", "first")
    surroundings = found.groupBy("around").agg(F.min("anchor").alias("anchor"), F.count(F.lit(1)).alias("n"), F.min(draw).alias("one"))
    varied = surroundings.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select(F.col("anchor").alias("_anchor"))
    wanted = (surroundings.join(varied, F.col("anchor") == F.col("_anchor"), "left")
              .filter(F.col("_anchor").isNotNull() | (F.col("n") > 1))
              .select(F.col("around").alias("_around"), (F.col("n") > 1).alias("copied"), 
                      F.when(F.col("_anchor").isNotNull(), F.col("one")).alias("one")))
    return (found.join(wanted, F.col("around") == F.col("_around"))
            .select("id", "h", "first", "last", "place", "copied", F.coalesce(draw == F.col("one"), F.lit(False)).alias("open")))


def cut_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Blocks of window starts around open anchors; ``docs`` has id, h, text and ``open``, an
    array of (first, last, place).

    A block has its first start, the hash of the text that its windows share, and the bytes
    before and after that text."""

    def measure(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        open_runs = rows.column("_in_open")
        n = np.asarray(open_runs.value_lengths().fill_null(0))
        flat = open_runs.flatten()
        row = np.repeat(np.arange(texts.rows), n)
        first, last, place = (np.asarray(flat.field(k)).astype(np.int64) + texts.bounds[row] for k in range(3))
        far, near = (place - first) // BLOCK, (place - last) // BLOCK
        times = far - near + 1
        which = np.repeat(np.arange(len(first)), times)
        step = near[which] + np.arange(len(which)) - (np.cumsum(times) - times)[which]
        high = place[which] - step * BLOCK
        low = high - BLOCK + 1
        start, end = np.maximum(low, first[which]), np.minimum(high, last[which]) + length
        shared = SpanHasher(texts.data)(high, low + length)
        raw = texts.data.tobytes()
        row = row[which]
        return {"all": _lists(row, texts.rows, start=(start - texts.bounds[row]).astype(np.int32), shared=shared.view(np.int64),
                              before=np.array([raw[a:b] for a, b in zip(start, high)], object),
                              after=np.array([raw[a:b] for a, b in zip(low + length, end)], object))}

    found = map_texts(docs, ["id", "h"], "blocks", "all array<struct<start: int, shared: long, before: binary, after: binary>>",
                      measure, also=("open",))
    return found.select("id", "h", F.explode("blocks.all").alias("b")).select("id", "h", "b.*")


def repeated_windows(shared: Sequence[int], before: Sequence[bytes], after: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each string that comes again in another one, (-1, -1) if none.

    A window is BLOCK symbols of bytes before, the shared text, bytes after."""
    number = {s: 258 + k for k, s in enumerate(dict.fromkeys(shared))}
    symbols: list[int] = []
    begins = []
    for s, a, b in zip(shared, before, after):
        begins.append(len(symbols))
        symbols += [x + 2 for x in a]
        symbols.append(number[s])
        symbols += [x + 2 for x in b]
        symbols.append(1)
    symbols.append(0)
    order = np.array(suffix_array(symbols))
    values = np.array(symbols + [0] * BLOCK)
    same = np.ones(len(order) - 1, bool)
    for k in range(BLOCK):
        column = values[order + k]
        same &= column[1:] == column[:-1]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    first, last = np.full(len(begins), -1), np.full(len(begins), -1)
    for k, (begin, a, b) in enumerate(zip(begins, before, after)):
        hits = np.flatnonzero(again[begin:begin + len(a) + len(b) + 2 - BLOCK])
        if len(hits):
            first[k], last[k] = hits[0], hits[-1]
    return first, last


def count_windows(strings: DataFrame) -> DataFrame:
    """What ``repeated_windows`` finds, for groups of any size: (shared, before, after, begin, stop) of
    strings with windows that come again.

    A string has at most ``BLOCK`` windows, each of them known by its bytes on both sides of the
    shared text, so equal ones are counted by an aggregation that no task holds whole."""
    windows = strings.select("*", F.explode(F.expr(f"sequence(0, length(before) + length(after) + 1 - {BLOCK})")).alias("w")).selectExpr(
        "*", "substring(before, w + 1) as left", f"substring(after, 1, {BLOCK - 1} - length(before) + w) as right")
    again = windows.groupBy("shared", "left", "right").agg(F.sum("n").alias("times")).filter("times > 1").drop("times")
    return (windows.join(again, ["shared", "left", "right"], "left_semi").groupBy("shared", "before", "after")
            .agg(F.min("w").alias("begin"), F.max("w").alias("stop")))


def search_blocks(blocks: DataFrame) -> DataFrame:
    """Runs (id, h, first, last) of windows in blocks that come twice."""
    strings = blocks.groupBy("shared", "before", "after").agg(F.count(F.lit(1)).alias("n"))
    several = cut_lineage(blocks.groupBy(F.col("shared").alias("_shared")).agg(F.count(F.lit(1)).alias("k")).filter("k > 1"))
    same_text = F.col("shared") == F.col("_shared")
    large = F.col("k") > ARRAY_SYMBOLS // (2 * BLOCK)
    live = strings.join(several.filter(~large), same_text, "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            shared, before, after, n = zip(*rows)
            first, last = repeated_windows(shared, before, after)
            for k, times in enumerate(n):
                if times > 1:
                    first[k], last[k] = 0, len(before[k]) + len(after[k]) + 1 - BLOCK
            return pa.RecordBatch.from_pydict({
                "_shared": pa.array(shared, pa.int64()), "_before": pa.array(before, pa.binary()), "_after": pa.array(after, pa.binary()),
                "begin": pa.array(first, pa.int32()), "stop": pa.array(last, pa.int32())})

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) * (2 * BLOCK) >= ARRAY_SYMBOLS and row[0] != held[-1][0]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)

    solved = (live.select("shared", "before", "after", "n").repartition("shared").sortWithinPartitions("shared")
              .mapInArrow(run, "_shared long, _before binary, _after binary, begin int, stop int").filter("begin >= 0"))
    if not several.filter(large).isEmpty():
        solved = solved.union(count_windows(strings.join(several.filter(large), same_text, "left_semi")))
    return (blocks.join(solved, (F.col("shared") == F.col("_shared")) & (F.col("before") == F.col("_before")) & (F.col("after") == F.col("_after")))
            .select("id", "h", (F.col("start") + F.col("begin")).alias("first"), (F.col("start") + F.col("stop")).alias("last")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """Each document's id, ``n_bytes``, ``removed`` (begin and end of each removed run of bytes) and
    ``kept``, the bytes that are left."""
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("h"), text.alias("text"))
    found = cut_lineage(find_anchors(keyed, length))
    runs = cut_lineage(marked(found))
    discard(found)
    same = lambda a, b: a["id"].eqNullSafe(b["id2"]) & (a["h"] == b["h2"])
    by_text = lambda df, *what: df.groupBy(F.col("id").alias("id2"), F.col("h").alias("h2")).agg(*what)
    open_runs = by_text(runs.filter("open"), F.collect_set(F.struct("first", "last", "place")).alias("open"))
    blocks = cut_lineage(cut_blocks(keyed.join(open_runs, same(keyed, open_runs)).select("id", "h", "text", "open"), length))
    del open_runs
    edges = runs.filter("copied").select("id", "h", "first", "last").unionByName(search_blocks(blocks))
    spans = cut_lineage(by_text(edges, F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")))
    del edges
    discard(runs, blocks)
    joined = keyed.join(spans, same(keyed, spans), "left").select("id", "text", "spans")

    def measure(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        found = rows.column("_in_spans")
        row = np.repeat(np.arange(texts.rows), np.asarray(found.value_lengths().fill_null(0)))
        flat = found.flatten()
        change = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(change, np.asarray(flat.field(0)) + texts.bounds[row], 1)
        np.add.at(change, np.asarray(flat.field(1)) + length + texts.bounds[row], -1)
        gone = np.cumsum(change[:-1]) > 0
        begin, end = texts.starts_and_ends(gone)
        of = texts.row_of(begin)
        left = texts.data[~gone].tobytes()
        edges = np.concatenate([[0], np.cumsum(np.diff(texts.bounds) - texts.sums(gone))])
        return {"n_bytes": np.diff(texts.bounds), "removed": _lists(of, texts.rows, begin=begin - texts.bounds[of], end=end - texts.bounds[of]),
                "kept": [left[a:b] for a, b in zip(edges, edges[1:])]}

    out = map_texts(joined, ["id"], "bytes", "n_bytes long, removed array<struct<begin: long, end: long>>, kept binary",
                    measure, also=("spans",))
    return out.select(F.col("id").alias(id_column), "bytes.*")
