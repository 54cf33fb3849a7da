"""Verdicts of the manual review applied to resolved persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.cluster import keep_person_ids
from kinlink.session import cut_lineage
from kinlink.sources.tables import read_table, replace_table, table_exists


def apply_verdicts(clusters: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Persons after review: source_record_id, previous_person_id, master_person_id, reviewed.

    ``verdicts`` has a source_record_id and a verdict: records with equal verdicts are one
    person.  Records without one stay together as they are.  Verdicts on unknown records are
    left out.  An id goes to the person with most of its records, and of several ids a
    person keeps the lowest."""
    judged = verdicts.filter("verdict is not null").groupBy("source_record_id").agg(F.max(F.col("verdict").cast("string")).alias("verdict"))
    rows = clusters.select("source_record_id", "master_person_id").join(judged, "source_record_id", "left")
    group = F.struct("verdict", F.when(F.col("verdict").isNull(), F.col("master_person_id")).alias("person"))
    rows = cut_lineage(rows.withColumn("group", F.to_json(group)))
    first = rows.groupBy("group").agg(F.min("source_record_id").alias("cluster_id"))
    grouped = cut_lineage(rows.join(first, "group").select("source_record_id", "cluster_id", F.col("verdict").isNotNull().alias("reviewed")))
    named = keep_person_ids(grouped.drop("reviewed"), clusters, lowest=True)
    return named.join(grouped.drop("cluster_id"), "source_record_id").select("source_record_id", "previous_person_id", "master_person_id", "reviewed")


def review(clusters: DataFrame, verdicts: DataFrame, folder: str) -> DataFrame:
    """Apply new verdicts and all kept before, and replace the tables ``clusters`` and ``verdicts``.

    A new verdict on a record replaces the earlier one; an empty table applies those kept."""
    kept = verdicts.select("source_record_id", F.col("verdict").cast("string").alias("verdict"))
    path = f"{folder}/verdicts"
    if table_exists(clusters.sparkSession, path):
        kept = kept.union(read_table(clusters.sparkSession, path).join(kept, "source_record_id", "left_anti"))
    return replace_table(apply_verdicts(clusters, replace_table(kept, path)), f"{folder}/clusters")
