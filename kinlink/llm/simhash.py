"""Near-duplicate texts by SimHash and ball hashing.

A text's fingerprint has 64 bits; each is the majority vote of the hashes of the
text's word shingles.  Two fingerprints that differ in at most ``distance`` bits
have a value halfway between them.  So every distinct fingerprint sends all
variants within half the distance through one shuffle, and those that meet on a
variant are neighbours.  No more than a ball's worth of fingerprints can meet on one
variant (65 for distance 2), however many texts are alike, because equal
fingerprints travel as one.  On a variant all link to one centre, never to each
other.  Linked fingerprints then form components.

Null and empty texts have the fingerprint zero and link like any other text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kinlink.llm.bytetext import Texts, map_texts, whole_row
from kinlink.operators.cluster import component_labels
from kinlink.session import cut_lineage

#: Seed of the shingle hashes.
SEED = 42


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words, joined by spaces, in lower case."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    return [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1:])]


def majority(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, from the highest bit down."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
        total += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return total


def fingerprints(docs: DataFrame, carry: Sequence[str], shingle: int = 3) -> DataFrame:
    """The columns ``carry`` of ``docs`` and ``simhash.bits``, a signed 64-bit number."""

    def measure(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        out = np.zeros(texts.rows, np.int64)
        for k in range(texts.rows):
            found = shingle_hashes(texts.data[texts.bounds[k]:texts.bounds[k + 1]].tobytes(), shingle)
            if found:
                set_bits = 2 * majority(np.array(found, np.uint64)) > len(found)
                out[k] = np.packbits(set_bits).view(">i8")[0]
        return {"bits": out}

    return map_texts(docs, carry, "simhash", "bits long", measure)


def ball(radius: int) -> list[tuple[int, int]]:
    """Every mask of up to ``radius`` bits, as a signed number, and its bit count."""
    masks = [(sum(1 << b for b in bits), n) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [(m - (1 << 64) if m >= 1 << 63 else m, n) for m, n in masks]


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (id_l, id_r) that connect all distinct values of ``bits`` at most
    ``distance`` bits apart, directly or over a third one that is as near to both.

    For an odd distance one side of a pair meets the other one bit further out, so
    the centre of a variant is always one from its inner ball.
    """
    masks = prints.sparkSession.createDataFrame(ball((distance + 1) // 2), "mask long, flips int")
    met = (prints.select("bits").distinct().join(F.broadcast(masks))
           .select("bits", "flips", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant")))
    centre = F.min(F.when(F.col("flips") <= distance // 2, F.col("bits"))).over(Window.partitionBy("variant"))
    return (met.withColumn("centre", centre).filter("centre != bits")
            .filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("centre"))) <= distance)
            .select(F.col("bits").alias("id_l"), F.col("centre").alias("id_r")).distinct())


def components(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Each linked fingerprint (``node``) and the smallest one of its component
    (``label``); a fingerprint without links has no row."""
    return component_labels(links(prints, distance))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each document's id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among the documents it is linked to by any
    chain, itself included (null if none of them has an id)."""
    prints = cut_lineage(fingerprints(docs, [id_column], shingle).select(id_column, F.col("simhash.bits").alias("bits")))
    labels = components(prints, distance)
    first = prints.groupBy("bits").agg(F.min(id_column).alias("first"))
    grouped = (first.join(labels, F.col("bits") == F.col("node"), "left")
               .select("bits", "first", F.coalesce("label", "bits").alias("label")))
    grouped = cut_lineage(grouped)
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    member = grouped.join(smallest, "label").select(F.col("bits").alias("_bits"), "component_id")
    return (prints.join(member, F.col("bits") == F.col("_bits"))
            .select(id_column, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, id_column: str = "doc_id", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each component, the one with the smallest id (any one of
    equal ids; one without an id only if none has one), with its own columns."""
    rows = docs.select("text", whole_row(docs), F.col(f"`{id_column}`").alias("id"))
    stored = cut_lineage(fingerprints(rows, ["row", "id"], shingle).withColumn("number", F.monotonically_increasing_id()))
    prints = stored.select(F.col("simhash.bits").alias("bits"), F.struct(
        F.col("id").isNull().alias("none"), "id", "number").alias("who"))
    labels = components(prints, distance)
    first = prints.groupBy("bits").agg(F.min("who").alias("who"))
    kept = (first.join(labels, F.col("bits") == F.col("node"), "left")
            .groupBy(F.coalesce("label", "bits").alias("label")).agg(F.min("who").alias("who"))
            .select("who.number"))
    return stored.join(kept, "number", "left_semi").select("row.*")
