"""Distinct persons over any days and subsidiaries, from stored daily summaries.

Counts of distinct persons can't be added up: a person delivered on two days, or by two
subsidiaries, would count twice.  So each day and subsidiary keeps a sketch of its persons
(HyperLogLog of Apache DataSketches).  Sketches merge without counting anyone twice, take
at most some 16 KB each whatever the number of persons, and are off by 0.8% on average;
small counts are exact.  Feed rows are read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.sources.feeds import extract_day
from kinlink.sources.tables import read_table, replace_table, table_exists

#: log2 of the number of registers of a sketch.
PRECISION = 14


def daily_people(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """(day, subsidiary, people_sketch) of all feed rows, superseded versions included.

    Rows whose record has no person are left out."""
    person = clusters.select("source_record_id", "master_person_id")
    # a record that comes many times in a day counts once before it meets its person
    seen = rows.select(extract_day(F.col("extracted_at")).alias("day"), "subsidiary", "source_record_id").filter("day is not null").distinct()
    return seen.join(person, "source_record_id").groupBy("day", "subsidiary").agg(
        F.hll_sketch_agg("master_person_id", PRECISION).alias("people_sketch"))


def add_days(summaries: DataFrame, table_path: str) -> DataFrame:
    """Merge summaries into the stored table and return it; adding the same rows again changes nothing."""
    spark = summaries.sparkSession
    if table_exists(spark, table_path):
        both = read_table(spark, table_path).unionByName(summaries)
        summaries = both.groupBy("day", "subsidiary").agg(F.hll_union_agg("people_sketch").alias("people_sketch"))
    return replace_table(summaries, table_path)


def people_between(summaries: DataFrame, first_day: str, last_day: str, subsidiaries: list[str] | None = None) -> DataFrame:
    """One row: the distinct persons of the days from ``first_day`` to ``last_day``, at any of ``subsidiaries``
    (all unless given)."""
    wanted = summaries.filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    if subsidiaries is not None:
        wanted = wanted.filter(F.col("subsidiary").isin(subsidiaries))
    return wanted.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("people_sketch")), F.lit(0)).alias("people"))


def people_by_period(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, subsidiary, people): distinct persons of the ``days`` days that end with each day.

    One row for each day that has a summary and each subsidiary with one in its period, and one
    with a null subsidiary for all together; a summary whose own subsidiary is null counts only there."""
    ends = summaries.select("day").distinct()
    reach = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "subsidiary", "people_sketch")
    each = reach.join(ends, "day", "left_semi").groupBy("day", "subsidiary").agg(F.hll_union_agg("people_sketch").alias("people_sketch"))
    # the group is the union of its subsidiaries' periods, not of their days again
    group = each.groupBy("day").agg(F.hll_union_agg("people_sketch").alias("people_sketch")).select("day", F.lit(None).cast("string").alias("subsidiary"), "people_sketch")
    return each.filter("subsidiary is not null").union(group).select("day", "subsidiary", F.hll_sketch_estimate("people_sketch").alias("people"))
