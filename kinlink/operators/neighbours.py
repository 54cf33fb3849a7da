"""Candidate pairs of records that stand close together when sorted.

Blocking needs equal keys, so a typing error in each key hides a match.  Sorted by name,
birth date or postcode, such records still come close to each other.  Every pass sorts all
records over range partitions and pairs each with the next few, also across the borders.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.operators.blocking import RULE_FIELDS, in_candidates
from kinlink.operators.ranking import row_index
from kinlink.session import cut_lineage

#: Sort order of each pass, over standardised records.
PASSES = [["last_name_std", "first_name_std", "dob_date"], ["dob_date", "first_name_std", "last_name_std"],
          ["postcode_std", "first_name_std", "last_name_std"]]
#: Rows that one task goes through in order.
STRETCH = 10_000


def places_of(records: DataFrame) -> DataFrame:
    """(source_record_id, place1, place2, ...) of each record in every pass, from 0.

    A record has no place in a pass whose first field it lacks; ties are ordered by id."""
    out = records.select("source_record_id")
    for k, order in enumerate(PASSES, 1):
        sortable = records.filter(F.col(order[0]).isNotNull()).select("source_record_id", F.struct(*order, "source_record_id").alias("key"))
        out = out.join(row_index(sortable, "key", f"place{k}").select("source_record_id", f"place{k}"), "source_record_id", "left")
    return out


def pass_pairs(placed: DataFrame, number: int, places: int) -> DataFrame:
    """Records at most ``places`` apart in a pass and in none before it: structs l and r of all columns.

    ``placed`` has source_record_id, the places and any other columns.  The sorted rows are cut
    into stretches, each with the first rows of the next, so no pair is lost or found twice."""
    place = F.col(f"place{number}")
    own = F.floor(place / STRETCH)
    before = F.sequence(F.greatest(F.floor((place - places) / STRETCH), F.lit(0)), own)
    record = F.struct("source_record_id", *[c for c in placed.columns if c != "source_record_id"])
    rows = placed.filter(place.isNotNull()).select(record.alias("x"), place.alias("place"), own.alias("own"), F.explode(before).alias("stretch"))
    ahead = Window.partitionBy("stretch").orderBy("place")
    following = F.array(*[F.lead("x", k).over(ahead) for k in range(1, places + 1)])
    met = rows.withColumn("next", following).filter("own = stretch").select("x", F.explode("next").alias("y")).filter("y is not null")
    first = F.col("x.source_record_id") < F.col("y.source_record_id")
    pairs = met.select(F.when(first, F.col("x")).otherwise(F.col("y")).alias("l"), F.when(first, F.col("y")).otherwise(F.col("x")).alias("r"))
    for k in range(1, number):
        pairs = pairs.filter(F.coalesce(F.abs(F.col(f"l.place{k}") - F.col(f"r.place{k}")) > places, F.lit(True)))
    return pairs


def sorted_neighbourhood(records: DataFrame, candidates: DataFrame | None = None, places: int = 9, captured: DataFrame | None = None) -> DataFrame:
    """Each pair that a pass finds: id_l, id_r, the first such ``pass`` and whether the candidate pairs lack it.

    These are given as ``candidates``.  With ``captured``, the records as the blocking rules read
    them, the rules are asked about each pair instead, and no pair is shuffled."""
    placed = places_of(records)
    if captured is not None:
        placed = placed.join(captured.select("source_record_id", *RULE_FIELDS), "source_record_id")
    placed = cut_lineage(placed)
    found = reduce(DataFrame.union, [pass_pairs(placed, k, places).withColumn("pass", F.lit(k)) for k in range(1, len(PASSES) + 1)])
    ids = [F.col("l.source_record_id").alias("id_l"), F.col("r.source_record_id").alias("id_r"), "pass"]
    if captured is not None:
        sides = found.select(*ids, *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in RULE_FIELDS for side in "lr"])
        return sides.select("id_l", "id_r", "pass", (~in_candidates()).alias("is_new"))
    known = candidates.select("id_l", "id_r", F.lit(False).alias("is_new"))
    return found.select(*ids).join(known, ["id_l", "id_r"], "left").select("id_l", "id_r", "pass", F.coalesce("is_new", F.lit(True)).alias("is_new"))
