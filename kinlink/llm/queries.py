"""The operators of this subpackage applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables, and returns the
operator's result as plain columns: counts and digests where the operator itself gives
texts, spans or token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm import (decontaminate, exact_dedup, html_text, line_dedup, packing, personal_data, quality_model, quality_rules,
                         sharding, simhash, suffix_dedup)

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in token sequences of 1024, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), ["doc_id"], tokenizer_file(), capacity=1024, end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return (html_text.extract(_table(spark, folder, "pages"), ["page_id", "url"])
            .withColumn("n_chars", F.length("text").cast("long")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontaminate.find(_table(spark, folder, "documents"), ["doc_id"], _table(spark, folder, "benchmark"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"), "overlap.contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose counts are at most one apart, equal texts together."""
    return sharding.shard_texts(_table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the base kinds and all spans as kind:start:end."""
    found = personal_data.find(_table(spark, folder, "documents"), ["doc_id"])
    base = ", ".join(f"'{k}'" for k in personal_data.BASE)
    shown = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in personal_data.BASE],
        F.sha2(F.array_join(F.expr(shown.format(f"filter(spans, s -> s.kind in ({base}))")), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.expr(shown.format("spans")), ",").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that has not seen the labels of a fifth of them."""
    fifth = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = _table(spark, folder, "documents")
    model = quality_model.train(docs, _table(spark, folder, "labels"), usable=~fifth)
    return quality_model.score(docs, ["doc_id"], model).select(
        "doc_id", F.coalesce(fifth, F.lit(False)).alias("held_out"), "quality.score",
        (F.col("quality.score") >= 0.3).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines of three-line windows that have come before."""
    return line_dedup.remove_repeats(_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "lines.text", F.col("lines.total").alias("n_lines"), F.col("lines.removed").alias("n_removed"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge(_table(spark, folder, "documents"), ["doc_id"]).select("doc_id", "verdict.*")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that come again."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text.

    The half with the smaller ids is the first batch, the rest is screened against it."""
    docs = _table(spark, folder, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", F.lit(0.5))).first()[0]
    later = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    batches, snapshots = [docs.filter(~later), docs.filter(later)], []
    for batch in batches:
        snapshots.append(exact_dedup.add_batch(batch, snapshots))
    first, second = (exact_dedup.members(batch, snapshot, snapshots) for batch, snapshot in zip(batches, snapshots))
    return first.union(second).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
