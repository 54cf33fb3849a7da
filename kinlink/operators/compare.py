"""Pairwise field comparison: one small integer level per field and pair.

Levels grow with agreement; -1 means a side is missing and carries no
evidence.  All comparisons are Spark expressions except Jaro-Winkler
(an Arrow-batched pandas UDF, see ``kinlink.functions.similarity``).

Work that depends on one record only (parsing a date, splitting an e-mail,
cutting a postcode into sector, district and area) is done once per record
in ``comparison_pool``, before pairing; per pair only comparisons remain.
Pairs made from that pool carry its columns along; other pair tables are
joined to it once per side.  All seven levels are computed in one projection
over the wide row.  Where whole blocks are compared, ``block_levels`` works out
the same levels inside the tasks, without a row for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.functions.similarity import jaro_winkler_from_70, jaro_winkler_from_88, jaro_winkler_udf
from kinlink.functions.standardise import dob_columns
from kinlink.operators import block_levels
from kinlink.operators.block_levels import LEVEL_COLUMNS, LEVEL_FIELDS, MAX_LEVEL
from kinlink.operators.blocking import Unmade

FIELDS = [f for f, _ in LEVEL_FIELDS]


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _jw_if_needed(similarity, a: Column, b: Column, needed: Column) -> Column:
    """Jaro-Winkler only on rows that need it: the UDF receives nulls (and
    skips them without work) where an earlier level has already decided."""
    return similarity(F.when(needed, a), F.when(needed, b))


def name_level(a: Column, b: Column) -> Column:
    """4 equal; 3/2/1 for Jaro-Winkler >= .92/.88/.70; else 0; -1 missing."""
    jw = _jw_if_needed(jaro_winkler_from_70, a, b, a != b)
    return (F.when(_missing(a) | _missing(b), -1).when(a == b, 4).when(jw >= 0.92, 3)
            .when(jw >= 0.88, 2).when(jw >= 0.70, 1).otherwise(0))


def dob_level(da: Column, sa: Column, db: Column, sb: Column) -> Column:
    """5 equal; 4 day/month swap; 3/2/1 within 31/366/3653 days; else 0.

    Takes the parsed dates and their swapped forms of both sides."""
    gap = F.abs(F.datediff(da, db))
    return (F.when(da.isNull() | db.isNull(), -1).when(da == db, 5)
            .when((da == sb) | (db == sa), 4)
            .when(gap <= 31, 3).when(gap <= 366, 2).when(gap <= 3653, 1).otherwise(0))


def email_local(e: Column) -> Column:
    """Text before the first '@' (the whole value without one)."""
    return F.substring_index(e, "@", 1)


def email_domain(e: Column) -> Column:
    """Text after the first '@' (empty without one)."""
    return F.when(F.instr(e, "@") > 0, F.substr(e, F.instr(e, "@") + 1)).otherwise(F.lit(""))


def email_level(a: Column, b: Column, la: Column, lb: Column, da: Column, db: Column) -> Column:
    """5 equal; 4 local parts equal; 3 whole JW >= .88; 2 local JW >= .88;
    1 same non-empty domain; else 0."""
    differ = (a != b) & (la != lb)
    return (F.when(_missing(a) | _missing(b), -1).when(a == b, 5).when(la == lb, 4)
            .when(_jw_if_needed(jaro_winkler_from_88, a, b, differ) >= 0.88, 3)
            .when(_jw_if_needed(jaro_winkler_from_88, la, lb, differ) >= 0.88, 2)
            .when((da == db) & (da != ""), 1).otherwise(0))


def _distance_level(a: Column, b: Column, levels: list[int]) -> Column:
    """The level listed for the Levenshtein distance of a and b, 0 beyond the list.

    A lookup names the distance once; a chain of conditions would work it out for each."""
    return F.element_at(F.array(*[F.lit(lv) for lv in [0, *levels]]), F.levenshtein(a, b, len(levels) - 1) + 2)


def phone_level(a: Column, b: Column) -> Column:
    """3 equal; 2/1 for Levenshtein <= 1/2; else 0."""
    return F.when(_missing(a) | _missing(b), -1).when(a == b, 3).otherwise(_distance_level(a, b, [2, 2, 1]))


def address_level(a: Column, b: Column) -> Column:
    """4 equal; 3/2/1 for Levenshtein <= 2/5/10; else 0 (whole values compared)."""
    return F.when(_missing(a) | _missing(b), -1).when(a == b, 4).otherwise(
        _distance_level(a, b, [3, 3, 3, 2, 2, 2, 1, 1, 1, 1, 1]))


def postcode_key(c: Column) -> Column:
    """Postcode with all white space removed (case kept)."""
    return F.regexp_replace(c, r"\s", "")


def _drop_last(s: Column, k: int) -> Column:
    return F.substring(s, 1, F.greatest(F.length(s) - k, F.lit(0)))


def postcode_level(sa: Column, sb: Column, seca: Column, secb: Column, dista: Column, distb: Column,
                   area_a: Column, area_b: Column) -> Column:
    """4 full; 3 sector; 2 district; 1 area (leading letters); else 0."""
    return (F.when(_missing(sa) | _missing(sb), -1).when(sa == sb, 4)
            .when((seca == secb) & (seca != ""), 3)
            .when((dista == distb) & (dista != ""), 2)
            .when((area_a == area_b) & (area_a != ""), 1).otherwise(0))


def comparison_pool(records: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Identity fields plus the per-record derived columns the comparisons use."""
    cols = [F.col("source_record_id")] + [F.col(f) for f in fields]
    if "date_of_birth" in fields:
        d, s = dob_columns(F.col("date_of_birth"))
        cols += [d.alias("_dob"), s.alias("_dob_swapped")]
    if "email" in fields:
        cols += [email_local(F.col("email")).alias("_email_local"),
                 email_domain(F.col("email")).alias("_email_domain")]
    if "postcode" in fields:
        pc = postcode_key(F.col("postcode"))
        cols += [pc.alias("_pc"), _drop_last(pc, 2).alias("_pc_sector"), _drop_last(pc, 3).alias("_pc_district"),
                 F.regexp_extract(pc, "^[A-Za-z]+", 0).alias("_pc_area")]
    return records.select(*cols)


def with_sides(pairs: DataFrame, records: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Attach the fields (and derived columns) of both records of each pair
    as ``<column>_l`` / ``<column>_r``, unless ``pairs`` carries them already."""
    pool = comparison_pool(records, fields)
    names = [c for c in pool.columns if c != "source_record_id"]
    if {f"{c}_{side}" for c in names for side in "lr"} <= set(pairs.columns):
        return pairs
    left = pool.select(F.col("source_record_id").alias("id_l"), *[F.col(c).alias(f"{c}_l") for c in names])
    right = pool.select(F.col("source_record_id").alias("id_r"), *[F.col(c).alias(f"{c}_r") for c in names])
    return pairs.join(left, "id_l").join(right, "id_r")


def level_column(field: str) -> Column:
    """Comparison level of ``field`` on a row built by ``with_sides``."""
    def both(c: str) -> list[Column]:
        return [F.col(f"{c}_l"), F.col(f"{c}_r")]

    if field in ("first_name", "last_name"):
        return name_level(*both(field))
    if field == "date_of_birth":
        return dob_level(F.col("_dob_l"), F.col("_dob_swapped_l"), F.col("_dob_r"), F.col("_dob_swapped_r"))
    if field == "email":
        return email_level(*both("email"), *both("_email_local"), *both("_email_domain"))
    if field == "phone":
        return phone_level(*both("phone"))
    if field == "address":
        return address_level(*both("address"))
    if field == "postcode":
        return postcode_level(*both("_pc"), *both("_pc_sector"), *both("_pc_district"), *both("_pc_area"))
    raise ValueError(f"unknown field {field}")


def comparison_level(pairs: DataFrame, records: DataFrame, field: str) -> DataFrame:
    """(id_l, id_r, level) of one field for every pair."""
    wide = with_sides(pairs, records, [field])
    return wide.select("id_l", "id_r", level_column(field).cast("int").alias("level"))


def comparison_vectors(pairs: DataFrame | Unmade, records: DataFrame, counted: bool = False) -> DataFrame:
    """All seven levels per pair, extra pair columns (e.g. match_key) kept.

    ``Unmade`` pairs are made and compared in the tasks that hold their blocks.  With
    ``counted``, these give a row for each combination of levels they met and its number of ``pairs``."""
    if isinstance(pairs, Unmade):
        return _compared_in_blocks(pairs, counted)
    fields = {f"{c}_{side}" for c in comparison_pool(records).columns for side in "lr"}
    extra = [c for c in pairs.columns if c not in ("id_l", "id_r") and c not in fields]
    wide = with_sides(pairs, records)
    return wide.select("id_l", "id_r", *extra,
                       *[level_column(f).cast("int").alias(c) for f, c in LEVEL_FIELDS])


def _compared_in_blocks(pairs: Unmade, counted: bool) -> DataFrame:
    pool = set(comparison_pool(pairs.records).columns)
    more = [] if counted else [c for c in pairs.records.columns if c not in pool]
    rows = pairs.in_blocks({"_fields": block_levels.packed(), **{c: F.col(c) for c in ["source_record_id", "_dob", *more]}})
    kinds = dict(pairs.records.dtypes)
    carried = [f"`{c}_{side}` {kinds[c]}" for c in more for side in "lr"]
    levels = [f"{c} int" for c in LEVEL_COLUMNS]
    columns = [f"{pairs.label} int", *levels, "pairs long"] if counted else ["id_l string", "id_r string", f"{pairs.label} int", *carried, *levels]
    return rows.mapInArrow(block_levels.comparer(pairs.rules, pairs.label, pairs.once, more, counted), ", ".join(columns))


def jaro_winkler_pairs(pairs: DataFrame, records: DataFrame, field: str = "first_name") -> DataFrame:
    """Distinct (a, b) raw value pairs meeting in candidate pairs, with similarity."""
    wide = with_sides(pairs, records, [field])
    a, b = F.col(f"{field}_l"), F.col(f"{field}_r")
    distinct = wide.filter(~_missing(a) & ~_missing(b)).select(a.alias("a"), b.alias("b")).distinct()
    return distinct.select("a", "b", jaro_winkler_udf(F.col("a"), F.col("b")).alias("sim"))


def term_frequency(records: DataFrame) -> DataFrame:
    """Relative frequency of each last name and space-free postcode value."""
    def one(field: str, value: Column) -> DataFrame:
        vals = records.select(value.alias("value")).filter(~_missing(F.col("value")))
        counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("records"))
        total = vals.agg(F.count(F.lit(1)).alias("_t"))
        return counts.crossJoin(total).select(
            F.lit(field).alias("field"), "value", "records", (F.col("records") / F.col("_t")).alias("tf"))

    return one("last_name", F.col("last_name")).union(one("postcode", postcode_key(F.col("postcode"))))
