"""Compare the wealth profiles of two linkage runs.

Person ids are numbered per run, so persons are matched across runs through
the source records they hold: an old and a new person correspond when they
share at least one record.  The overlap is one join of the two cluster
tables on source_record_id and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ["name", "salary", "cash", "savings", "investments", "mortgage", "net_wealth"]


def profile_changes(old_clusters: DataFrame, old_profiles: DataFrame,
                    new_clusters: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """One row per corresponding (old, new) person pair, plus added and removed persons.

    change: 'added' (no record held before), 'removed' (no record held now),
    'changed' (shared records but different records or values), 'unchanged'.
    """
    o = old_clusters.select("source_record_id", F.col("master_person_id").alias("old_id"))
    n = new_clusters.select("source_record_id", F.col("master_person_id").alias("new_id"))
    both = o.join(n, "source_record_id", "full_outer")
    overlap = both.groupBy("old_id", "new_id").agg(
        F.count(F.when(F.col("old_id").isNotNull() & F.col("new_id").isNotNull(), 1)).alias("shared_records"))
    # a person pair seen only through unmatched records stays as added/removed
    pairs = overlap.filter((F.col("shared_records") > 0) | F.col("old_id").isNull() | F.col("new_id").isNull())
    matched_old = pairs.filter(F.col("shared_records") > 0).select("old_id").distinct()
    matched_new = pairs.filter(F.col("shared_records") > 0).select("new_id").distinct()
    pairs = (pairs.filter(F.col("shared_records") > 0)
             .union(pairs.filter(F.col("new_id").isNull()).join(matched_old, "old_id", "left_anti")
                    .select("old_id", "new_id", "shared_records"))
             .union(pairs.filter(F.col("old_id").isNull()).join(matched_new, "new_id", "left_anti")
                    .select("old_id", "new_id", "shared_records")))
    sizes_o = o.groupBy("old_id").agg(F.count(F.lit(1)).alias("old_records"))
    sizes_n = n.groupBy("new_id").agg(F.count(F.lit(1)).alias("new_records"))
    op = old_profiles.select(F.col("master_person_id").alias("old_id"),
                             *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS])
    np_ = new_profiles.select(F.col("master_person_id").alias("new_id"),
                              *[F.col(c).alias(f"new_{c}") for c in VALUE_COLUMNS])
    wide = (pairs.join(sizes_o, "old_id", "left").join(sizes_n, "new_id", "left")
            .join(op, "old_id", "left").join(np_, "new_id", "left"))
    same_values = F.lit(True)
    for c in VALUE_COLUMNS:
        same_values = same_values & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    same_records = (F.col("shared_records") == F.col("old_records")) & (F.col("shared_records") == F.col("new_records"))
    change = (F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed")
              .when(same_records & same_values, "unchanged").otherwise("changed"))
    return wide.select(
        F.col("old_id").alias("old_master_person_id"), F.col("new_id").alias("new_master_person_id"),
        change.alias("change"), F.coalesce("shared_records", F.lit(0)).cast("bigint").alias("shared_records"),
        "old_name", "new_name", "old_net_wealth", "new_net_wealth",
        (F.coalesce("new_net_wealth", F.lit(0.0)) - F.coalesce("old_net_wealth", F.lit(0.0)))
        .alias("net_wealth_delta"))
