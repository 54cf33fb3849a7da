"""Before/after views of linkage for chosen true persons, and holdings per person.

These answer "show me what linkage did": which true persons hold a full
product bundle, how their records look in the source systems, and which
resolved persons now hold them.  ``person_index`` (the truth) is read here
for evaluation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.dossier import positions_within
from kinlink.sources.feeds import PRODUCT_TYPES


def full_bundle_people(records: DataFrame, k: int = 3) -> DataFrame:
    """True persons with every product type, at least k payroll records and
    at least two first-name spellings."""
    rt = F.col("record_type")
    per = records.groupBy("person_index").agg(
        F.count(F.when(rt == "PAYROLL", 1)).alias("payroll_records"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("first_name").alias("first_names"),
        *[F.max((rt == t).cast("int")).alias(f"_has_{t}") for t in PRODUCT_TYPES])
    cond = (F.col("payroll_records") >= k) & (F.col("first_names") >= 2)
    for t in PRODUCT_TYPES:
        cond = cond & (F.col(f"_has_{t}") == 1)
    return per.filter(cond).select("person_index", "payroll_records", "records", "first_names")


def before_linkage(records: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Raw records of the chosen true persons, payroll first, then subsidiary, id."""
    chosen = records.join(person_ids.select("person_index").distinct(), "person_index", "left_semi")
    chosen = chosen.withColumn("_not_payroll", (F.col("record_type") != "PAYROLL").cast("int"))
    listed = positions_within(chosen, "person_index", ["_not_payroll", "subsidiary", "source_record_id"])
    return listed.select("person_index", "position", "source_record_id", "subsidiary", "record_type",
                         "first_name", "last_name", "date_of_birth", "email", "phone", "address",
                         "postcode", "annual_salary", "balance")


def after_linkage(linked: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Every record of every resolved person holding a record of a chosen true person."""
    chosen = person_ids.select("person_index").distinct()
    masters = linked.join(chosen, "person_index", "left_semi").select("master_person_id").distinct()
    return (linked.join(masters, "master_person_id", "left_semi")
            .select("master_person_id", "source_record_id", "person_index", "match_probability",
                    "subsidiary", "record_type", "first_name", "last_name"))


def holdings_summary(linked: DataFrame) -> DataFrame:
    """Records of each kind and distinct subsidiaries per resolved person."""
    rt = F.col("record_type")
    kinds = [("payroll", "PAYROLL"), ("current_accounts", "CURRENT_ACCOUNT"),
             ("savings_accounts", "SAVINGS_ACCOUNT"), ("investments", "INVESTMENT"), ("mortgages", "MORTGAGE")]
    return linked.groupBy("master_person_id").agg(
        *[F.count(F.when(rt == t, 1)).alias(n) for n, t in kinds],
        F.countDistinct("subsidiary").alias("subsidiaries"))
