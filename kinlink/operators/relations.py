"""What persons hold together and where: households, and clients across subsidiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.cluster import component_labels

AMOUNTS = ["salary", "cash", "savings", "investments", "mortgage", "net_wealth"]
HOME = ["last_name_std", "address_std", "postcode_std"]


def household_wealth(standardised: DataFrame, clusters: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row a household with its members and the sums of their profiles.

    Persons with records of equal surname, address and postcode, none null, live together, and
    so do those that others connect.  Each home links its persons to the first of them, so
    a home of many persons has no more links than persons."""
    lived = (standardised.join(clusters.select("source_record_id", "master_person_id"), "source_record_id")
             .dropna(subset=HOME).select("master_person_id", *HOME).distinct())
    first = lived.groupBy(*HOME).agg(F.min("master_person_id").alias("id_r"))
    links = lived.join(first, HOME).filter("master_person_id <> id_r").select(F.col("master_person_id").alias("id_l"), "id_r").distinct()
    household = component_labels(links).select(F.col("node").alias("master_person_id"), F.col("label").alias("household_id"))
    members = profiles.join(household, "master_person_id", "left").withColumn("household_id", F.coalesce("household_id", "master_person_id"))
    return members.groupBy("household_id").agg(
        F.array_sort(F.collect_list("master_person_id")).alias("members"), F.count(F.lit(1)).alias("people"),
        *[F.sum(F.col(a).cast("decimal(28,6)")).cast("double").alias(a) for a in AMOUNTS])


def cross_subsidiary_clients(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each person at each subsidiary that has a record of them: what they hold there and elsewhere."""
    def total(*kinds: str):
        return F.coalesce(F.sum(F.when(F.col("record_type").isin(*kinds), F.col("balance"))), F.lit(0))

    held = records.join(clusters.select("source_record_id", "master_person_id"), "source_record_id")
    here = held.groupBy("master_person_id", "subsidiary").agg(
        F.count_if(F.col("record_type") == "PAYROLL").alias("jobs"),
        total("CURRENT_ACCOUNT", "SAVINGS_ACCOUNT", "INVESTMENT").alias("assets"), total("MORTGAGE").alias("mortgage"))
    person = here.groupBy("master_person_id").agg(
        F.sum("jobs").alias("all_jobs"), F.sum("assets").alias("all_assets"), F.sum("mortgage").alias("all_mortgage"),
        F.array_sort(F.collect_set("subsidiary")).alias("subsidiaries"))
    return here.join(person, "master_person_id").select(
        "master_person_id", "subsidiary", (F.col("jobs") > 0).alias("employed_here"), (F.col("all_jobs") > F.col("jobs")).alias("employed_elsewhere"),
        F.col("assets").cast("double").alias("assets_here"), F.col("mortgage").cast("double").alias("mortgage_here"),
        (F.col("all_assets") - F.col("assets")).cast("double").alias("assets_elsewhere"),
        (F.col("all_mortgage") - F.col("mortgage")).cast("double").alias("mortgage_elsewhere"),
        F.array_except("subsidiaries", F.array("subsidiary")).alias("other_subsidiaries"))
