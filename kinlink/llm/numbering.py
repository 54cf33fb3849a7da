"""Gapless numbers within keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column | str],
                  name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each combination of ``keys``.

    Rows are numbered bucket by bucket, so no task ever holds a whole key:
    ``bucket`` is an integer expression that splits a key's rows into parts of
    bounded size, and a small table of bucket counts gives each part its
    offset.  ``bucket`` and ``order`` must be functions of the row alone, so a
    recomputed task numbers its rows the same way; rows that tie in both are
    equal and may swap numbers.
    """
    cut = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    offsets = cut.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (offsets.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(*[F.col(c).alias(f"_k_{c}") for c in part], "_offset"))
    numbered = cut.withColumn("_at", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1)
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in part]
    joined = numbered.join(offsets, same)
    return (joined.withColumn(name, (F.col("_at") + F.col("_offset")).cast("long"))
            .drop("_at", "_offset", "_bucket", *[f"_k_{c}" for c in part]))
