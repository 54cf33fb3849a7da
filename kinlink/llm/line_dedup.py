"""Removal of repeated lines by overlapping three-line windows.

Every run of three lines with text is a window, hashed from the hashes of its lines
(blank lines and white space at the ends of a line don't count).  A window that has
come before, in a document with a smaller id or earlier in the same one, is a
repeat; the lines of all repeats are removed, however their windows overlap.  The
first occurrence stays.

A document with fewer than three lines with text has no window and stays as it is.
Documents without an id come before all others.  Rows that repeat both id and text
are one document and keep or lose the same lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bytetext import whole_row
from kinlink.session import cut_lineage

LINES = "split(_text, '\\n', -1)"
#: Lines with text: their number in the document and their hash.
FILLED = (rf"filter(transform({LINES}, (line, i) -> struct(i, xxhash64(trim(BOTH ' \t\r' FROM line)) as h, "
          r"trim(BOTH ' \t\r' FROM line) != '' as full)), x -> x.full)")


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """A document is known by its id and the hash of its text."""
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    return docs.withColumns({"_text": text, "_key": F.struct(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("h"))})


def windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each window: document (``_key``), ``first`` and ``last`` line, ``window`` hash."""
    filled = _keyed(docs, id_column, text_column).select("_key", F.expr(FILLED).alias("a"))
    runs = F.arrays_zip(F.col("a"), F.expr("slice(a, 2, size(a))").alias("b"), F.expr("slice(a, 3, size(a))").alias("c"))
    return (filled.filter(F.size("a") >= 3).select("_key", F.explode(runs).alias("w")).filter("w.c is not null")
            .selectExpr("_key", "w.a.i as first", "w.c.i as last", "xxhash64(w.a.h, w.b.h, w.c.h) as window"))


def repeats(found: DataFrame) -> DataFrame:
    """The windows that have come before."""
    origin = (found.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_key", "first")).alias("origin"))
              .filter("n > 1").select(F.col("window").alias("_window"), "origin"))
    return (found.join(origin, F.col("window") == F.col("_window"))
            .filter(~F.struct("_key", "first").eqNullSafe(F.col("origin"))).select("_key", "first", "last"))


def remove_repeats(docs: DataFrame, carry: Sequence[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``lines``: ``text`` without the
    repeated lines, ``total`` lines and ``removed`` lines."""
    covered = (repeats(cut_lineage(windows(docs, id_column, text_column)))
               .groupBy(F.col("_key.id").alias("_id"), F.col("_key.h").alias("_h"))
               .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_runs")))
    joined = _keyed(docs, id_column, text_column).join(
        covered, F.col("_key.id").eqNullSafe(F.col("_id")) & (F.col("_key.h") == F.col("_h")), "left")
    names = [c for c in carry if c != "lines"]
    joined = joined.select(*[F.col(f"`{c}`") for c in names], "_text", "_runs", F.expr(LINES).alias("_lines"), F.expr(
        "concat(array(cast(null as struct<first: int, last: int>)), _runs)").alias("_before"))
    # a flag for each line: the runs are in order, so each adds what lies beyond the one before it
    done = "coalesce(x._before.last + 1, 0)"
    flags = (f"flatten(transform(filter(arrays_zip(_runs, _before), x -> x._runs is not null), x -> concat("
             f"array_repeat(false, greatest(x._runs.first, {done}) - {done}), "
             f"array_repeat(true, x._runs.last - greatest(x._runs.first, {done}) + 1))))")
    flagged = joined.withColumn("_gone", F.expr(flags))
    kept = F.expr("transform(filter(arrays_zip(_lines, _gone), x -> not coalesce(x._gone, false)), x -> x._lines)")
    out = flagged.withColumn("_kept", F.when(F.col("_runs").isNull(), F.col("_lines")).otherwise(kept))
    return out.select(*[F.col(f"`{c}`") for c in names], F.struct(
        F.when(F.col("_runs").isNull(), F.col("_text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
        F.size("_lines").cast("long").alias("total"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("removed")).alias("lines"))


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated lines gone from their texts; a document that loses all
    its text is dropped."""
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), whole_row(docs, but=[text_column]))
    out = remove_repeats(rows, ["row"], "id", "text")
    left = out.filter((F.col("lines.removed") == 0) | F.col("lines.text").rlike("[^\\x20\\x09-\\x0D]"))
    return left.select(*[F.col("lines.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
