"""Words, lines and their hashes over UTF-8 bytes, many texts at a time.

A worker gets texts as Arrow columns.  Their bytes lie in one buffer already,
so numpy works on the buffer directly, in chunks of bounded size, instead of on
one Python string after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 2 << 20
#: White space that ends a word: the space and the controls from tab to carriage return.
SPACES = (0x20, *range(0x09, 0x0E))

_rng = np.random.Generator(np.random.PCG64(20260105))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


class Texts:
    """Some consecutive texts: their bytes and where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.rows = len(bounds) - 1

    def starts_and_ends(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of True in ``inside`` (one flag a byte), none across two texts."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.bounds[:-1] < self.bounds[1:]
        begin, end = self.bounds[:-1][full], self.bounds[1:][full] - 1
        first[begin] = inside[begin]
        last[end] = inside[end]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def row_of(self, at: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, at, side="right") - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each text."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column, null as empty, at most ``limit`` bytes at a
    time (a longer text comes alone)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def byte_flags(values) -> np.ndarray:
    """A 256-entry table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


class SpanHasher:
    """64-bit hashes of any byte spans of a buffer, equal for equal bytes.

    ``fold`` maps byte values before hashing, such as upper to lower case.
    """

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None):
        values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
        power, self.inverse = _power_table(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:len(data)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.total[ends] - self.total[starts]) * self.inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (across texts too)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + hashes[k:k + count]
    return mix(out)


def whole_row(docs: DataFrame, but: Sequence[str] = ()) -> Column:
    """All columns of ``docs`` in one, ``row``, in which their names clash with no other."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in but]).alias("row")


def map_texts(docs: DataFrame, carry: Sequence[str], name: str, fields: str,
              measure: Callable[[Texts, pa.RecordBatch], dict[str, object]],
              also: Sequence[str] = (), text: str = "text") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct column ``name`` of what
    ``measure`` finds in each text.

    ``measure`` gets some texts and their rows, which hold the columns ``also``
    under ``_in_`` and their names, and returns one array (or list) a field.  A
    carried column called ``name`` gives way to the new one.
    """
    kept = [c for c in carry if c != name]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_in_text"),
                         *[F.col(f"`{c}`").alias(f"_in_{c}") for c in also])
    struct = StructType.fromDDL(fields)
    arrow = {f.name: to_arrow_type(f.dataType) for f in struct}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("_in_text")):
                rows = batch.slice(texts.first_row, texts.rows)
                found = measure(texts, rows)
                columns = [v.cast(t) if isinstance(v := found[k], pa.Array) else pa.array(v, type=t) for k, t in arrow.items()]
                out = pa.StructArray.from_arrays(columns, names=list(arrow))
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], out], names=[*kept, name])

    return source.mapInArrow(run, StructType([*source.schema.fields[:len(kept)], StructField(name, struct)]))
