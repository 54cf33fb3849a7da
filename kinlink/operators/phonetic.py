"""Candidate pairs of records whose last names sound alike, however they are spelt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.functions.phonetic import sound_codes
from kinlink.operators.blocking import block_pairs
from kinlink.session import cut_lineage


def phonetic_pairs(standardised: DataFrame) -> DataFrame:
    """(id_l, id_r, same_last_name, first_name_alike) of records of one date of birth whose
    last names share a sound code.

    ``first_name_alike`` is null if a first name has no code.  The records' names travel in
    the join beside their ids, so pairs are never joined to records again; a pair that shares
    two codes is kept at the smaller one."""
    coded = standardised.filter("dob_date is not null").select(
        "source_record_id", "last_name_std", F.col("dob_date").cast("string").alias("born"),
        sound_codes("last_name_std").alias("last"), sound_codes("first_name_std").alias("first"))
    # stored, as the join reads it for hot blocks and for both sides
    each = cut_lineage(coded.select("*", F.explode("last").alias("code")))
    # structs compare by their first field, so id_l < id_r holds for the ids
    rows = each.select(F.struct("source_record_id", "code", "last_name_std", "last", "first").alias("source_record_id"), "code", "born")
    pairs = block_pairs(rows, ["code", "born"]).filter(F.col("id_l.code") == F.array_min(F.array_intersect("id_l.last", "id_r.last")))
    known = (F.size("id_l.first") > 0) & (F.size("id_r.first") > 0)
    return pairs.select(
        F.col("id_l.source_record_id").alias("id_l"), F.col("id_r.source_record_id").alias("id_r"),
        (F.col("id_l.last_name_std") == F.col("id_r.last_name_std")).alias("same_last_name"),
        F.when(known, F.arrays_overlap("id_l.first", "id_r.first")).alias("first_name_alike"))
