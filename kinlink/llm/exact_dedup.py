"""Exact duplicates, batch by batch, against snapshots that never change.

A snapshot holds the distinct texts of one batch with their SHA-256 in ``texts``, and in
``filters`` a static filter of the digests of each bucket.  The digests of a new batch are
screened by the filters of every earlier snapshot, so only the few that pass are looked up
among the texts there, whose bytes decide.  Texts that come more than once within a batch
are grouped on their own.

Texts count as equal when they are the same after each run of white space has become one
space.  A null text counts as empty.  Of equal texts, the row with the smallest id in the
first batch that has the text stays.  Rows with equal ids each count.  An empty batch gives
an empty snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm import fuse_filter
from kinlink.llm.skew import join_groups
from kinlink.session import cut_lineage

#: Digests in one filter: about a megabyte.
BUCKET_ROWS = 1 << 20
FEWEST_BUCKETS = 64
#: Most digests that are broadcast to the texts: some 200 MB.  More of them meet in a shuffle.
BROADCAST_ROWS = 1 << 20


@dataclass
class Snapshot:
    """One batch, as later batches meet it."""
    texts: DataFrame    # digest, text, first_id, rows: the distinct texts of the batch
    known: DataFrame    # digest, first_id, keep_id: those that an earlier batch has, and its row
    filters: DataFrame  # bucket, filter
    buckets: int

    def save(self, folder: str) -> None:
        """Write the snapshot to a new folder."""
        for name in ("texts", "known", "filters"):
            getattr(self, name).write.parquet(f"{folder}/{name}")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Snapshot:
        texts, known, filters = (spark.read.parquet(f"{folder}/{name}") for name in ("texts", "known", "filters"))
        return Snapshot(texts, known, filters, filters.count())


def same_spaces(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.array([int(d[:16], 16) for d in digests.to_pylist()], np.uint64)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _build_filters(texts: DataFrame) -> tuple[DataFrame, int]:
    """One filter a bucket, for every bucket."""
    buckets = max(FEWEST_BUCKETS, -(-texts.count() // BUCKET_ROWS))

    def build(group: pa.Table) -> pa.Table:
        return pa.table({"bucket": group.column("bucket").slice(0, 1).cast(pa.int32()),
                         "filter": pa.array([fuse_filter.build(_keys(group.column("digest").drop_null()))], pa.binary())})

    every = texts.sparkSession.range(buckets).select(F.lit(None).cast("string").alias("digest"), F.col("id").cast("int").alias("bucket"))
    rows = texts.select("digest", _bucket(buckets)).union(every)
    return cut_lineage(rows.groupBy("bucket").applyInArrow(build, "bucket int, filter binary")), buckets


def screen(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests that a snapshot may have: all that it has, and one in 256 of the others."""
    def passed(asked: pa.Table, filters: pa.Table) -> pa.Table:
        found = fuse_filter.contains(filters.column("filter")[0].as_py(), _keys(asked.column("digest")))
        return asked.select(["digest"]).filter(pa.array(found))

    return (digests.select("digest", _bucket(snapshot.buckets)).groupBy("bucket")
            .cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(passed, "digest string"))


def add_batch(docs: DataFrame, earlier: Sequence[Snapshot], id_column: str = "doc_id", text: str = "text",
              digest: Callable[[Column], Column] = sha256) -> Snapshot:
    """The snapshot of a new batch.  ``digest`` gives a text's digest as 16 hexadecimal digits or more."""
    spaced = docs.select(F.col(f"`{id_column}`").alias("first_id"), same_spaces(F.col(f"`{text}`")).alias("text"))
    own = spaced.groupBy("text").agg(F.min("first_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    own = cut_lineage(own.select(digest(F.col("text")).alias("digest"), "text", "first_id", "rows"))
    found = own.select("digest", "first_id", F.lit(0).alias("batch"), F.col("first_id").alias("keep_id")).limit(0)
    for batch, snapshot in enumerate(earlier):
        passed = cut_lineage(screen(own, snapshot))
        if passed.count() <= BROADCAST_ROWS:
            passed = F.broadcast(passed)
        there = snapshot.texts.join(passed, "digest", "left_semi").select("digest", "text", F.col("first_id").alias("keep_id"))
        same = own.join(passed, "digest", "left_semi").join(there, ["digest", "text"])
        found = found.union(same.select("digest", "first_id", F.lit(batch).alias("batch"), "keep_id"))
    known = found.groupBy("digest", "first_id").agg(F.min(F.struct("batch", "keep_id")).getField("keep_id").alias("keep_id"))
    return Snapshot(own, cut_lineage(known), *_build_filters(own))


def _resolved(snapshot: Snapshot) -> DataFrame:
    """The texts of a batch with the row that stays for each."""
    return snapshot.texts.join(snapshot.known, ["digest", "first_id"], "left").withColumn("keep_id", F.coalesce("keep_id", "first_id"))


def members(docs: DataFrame, snapshot: Snapshot, snapshots: Sequence[Snapshot], id_column: str = "doc_id", text: str = "text",
            digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) of the documents of one batch.

    ``snapshots`` are all batches that ``group_size`` counts, ``snapshot`` among them."""
    # two texts with one digest are told apart by their bytes; only a weak digest has any
    shared = [r["digest"] for r in snapshot.texts.groupBy("digest").count().filter("count > 1").collect()]
    key = F.when(F.col("digest").isin(shared), F.concat("digest", "text")).otherwise(F.col("digest")) if shared else F.col("digest")
    sizes = reduce(DataFrame.union, [_resolved(s).select("digest", "keep_id", "rows") for s in snapshots])
    sizes = sizes.groupBy("digest", "keep_id").agg(F.sum("rows").alias("group_size"))
    groups = cut_lineage(_resolved(snapshot).withColumn("key", key).join(sizes, ["digest", "keep_id"]).select("key", "keep_id", "rows", "group_size"))
    spaced = docs.select(F.col(f"`{id_column}`").alias("id"), same_spaces(F.col(f"`{text}`")).alias("text"))
    rows = spaced.withColumn("digest", digest(F.col("text"))).select("id", "digest", key.alias("key"))
    return join_groups(rows, groups, "key", "id").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
