"""Golden wealth profiles: one row per resolved person.

Inputs are the records table R and a cluster assignment C
(source_record_id, master_person_id, match_probability).  Salary is the mean
of payroll salaries; cash, savings, investments and mortgage are sums of
balances of the matching account types; net wealth = assets - mortgage.
Everything is one ``groupBy(master_person_id)`` with conditional aggregates:
one shuffle of the linked records instead of one scan per amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.sources.feeds import RECORD_COLUMNS

PROFILE_COLUMNS = ["master_person_id", "name", "salary", "cash", "savings",
                   "investments", "mortgage", "net_wealth"]

# Balance columns of a profile and the record type they sum.
BALANCE_TYPES = [("cash", "CURRENT_ACCOUNT"), ("savings", "SAVINGS_ACCOUNT"),
                 ("investments", "INVESTMENT"), ("mortgage", "MORTGAGE")]


def linked_records(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Records with their resolved person and confidence (inner join)."""
    cols = [c for c in RECORD_COLUMNS if c not in ("source_record_id", "extracted_at")]
    c = clusters.select("source_record_id", "master_person_id", "match_probability")
    return (records.select("source_record_id", *cols)
            .join(c, "source_record_id")
            .select("source_record_id", "master_person_id", "match_probability", *cols))


def _mixed_case(col: Column) -> Column:
    return (col != F.upper(col)) & (col != F.lower(col))


def _variant_key() -> Column:
    return F.struct(
        (-F.length("first_name")).alias("k1"),
        F.when(_mixed_case(F.col("first_name")), 0).otherwise(1).alias("k2"),
        F.when(_mixed_case(F.col("last_name")), 0).otherwise(1).alias("k3"),
        (-F.col("n")).alias("k4"),
        F.col("first_name").alias("k5"),
        F.col("last_name").alias("k6"),
    )


def name_variants(linked: DataFrame) -> DataFrame:
    """Every (first_name, last_name) variant of every person with its count and
    its rank in the display-name order (rank 1 is the display name)."""
    from kinlink.operators.dossier import positions_within
    variants = (linked.groupBy("master_person_id", "first_name", "last_name")
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("_key", _variant_key()))
    ranked = positions_within(variants, "master_person_id", ["_key"], out="variant_rank")
    return ranked.select("master_person_id", "first_name", "last_name", F.col("n").alias("records"),
                         "variant_rank")


def best_name(linked: DataFrame) -> DataFrame:
    """Display name per person from the name variants of its linked records.

    Variants rank by longer first name, mixed-case first name, mixed-case
    last name, more occurrences, then first and last name in binary order.
    The winner is a ``min`` over a struct sort key: an aggregate with a
    map-side partial step, no per-person sort.
    """
    variants = (linked.groupBy("master_person_id", "first_name", "last_name")
                .agg(F.count(F.lit(1)).alias("n")))
    top = variants.groupBy("master_person_id").agg(F.min(_variant_key()).alias("_k"))
    return top.select("master_person_id",
                      F.concat(F.col("_k.k5"), F.lit(" "), F.col("_k.k6")).alias("name"))


def amount_aggregates() -> list[Column]:
    """Conditional aggregates of salary and balances over linked records."""
    rt = F.col("record_type")
    aggs = [F.avg(F.when(rt == "PAYROLL", F.col("annual_salary"))).alias("_salary")]
    for name, rtype in BALANCE_TYPES:
        aggs.append(F.sum(F.when(rt == rtype, F.col("balance"))).alias(f"_{name}"))
    return aggs


def wealth_profiles(linked: DataFrame) -> DataFrame:
    """One golden profile per master_person_id (the V table)."""
    amounts = linked.groupBy("master_person_id").agg(*amount_aggregates())
    # balances stay decimal until net wealth is formed, so the sum is exact
    dec = {n: F.coalesce(F.col(f"_{n}"), F.lit(0).cast("decimal(18,2)"))
           for n in ["cash", "savings", "investments", "mortgage"]}
    net = dec["cash"] + dec["savings"] + dec["investments"] - dec["mortgage"]
    profiles = amounts.select(
        "master_person_id",
        F.coalesce(F.col("_salary").cast("double"), F.lit(0.0)).alias("salary"),
        *[v.cast("double").alias(k) for k, v in dec.items()],
        net.cast("double").alias("net_wealth"))
    return profiles.join(best_name(linked), "master_person_id").select(*PROFILE_COLUMNS)


def build_wealth_profiles(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """R and C to the wealth profile table V."""
    return wealth_profiles(linked_records(records, clusters))


def profile_lookup(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """Profiles whose id is in ``ids`` (column master_person_id); repeats once."""
    return profiles.join(ids.select("master_person_id").distinct(), "master_person_id", "left_semi")
