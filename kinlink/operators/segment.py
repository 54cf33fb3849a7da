"""Wealth segmentation: per-tier summaries, tier members and the whole-book row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.operators.dossier import TIER_LABELS, tier_dimension, tier_of, with_cluster_stats


def segmentation(profiles: DataFrame) -> DataFrame:
    """Five rows, one per tier, with counts, sums, means and population share."""
    spark = profiles.sparkSession
    per = (profiles.groupBy(tier_of(F.col("net_wealth")).alias("tier"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("net_wealth").alias("s"),
                F.avg("net_wealth").alias("a"), F.avg("salary").alias("sal"), F.avg("savings").alias("sav")))
    total = profiles.agg(F.count(F.lit(1)).alias("all_n"))
    out = tier_dimension(spark).join(per, "tier", "left").crossJoin(total)

    def r2(c):
        return F.coalesce(F.round(c, 2), F.lit(0.0))

    return out.select(
        "tier", "tier_order", "tier_floor", "tier_ceiling",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("employee_count"),
        r2(F.col("s")).alias("total_net_wealth"), r2(F.col("a")).alias("avg_net_wealth"),
        r2(F.col("sal")).alias("avg_salary"), r2(F.col("sav")).alias("avg_savings"),
        F.when(F.col("all_n") > 0, F.round(F.lit(100.0) * F.coalesce("n", F.lit(0)) / F.col("all_n"), 2))
        .otherwise(0.0).alias("population_pct"))


def segment_rollup(profiles: DataFrame) -> DataFrame:
    """Whole-book row: counts and means over all profiles, 2 decimals."""
    def r2(c):
        return F.coalesce(F.round(c, 2), F.lit(0.0))

    return profiles.agg(
        F.count(F.lit(1)).alias("employee_count"), r2(F.sum("net_wealth")).alias("total_net_wealth"),
        r2(F.avg("net_wealth")).alias("avg_net_wealth"), r2(F.avg("salary")).alias("avg_salary"),
        r2(F.avg("savings")).alias("avg_savings"))


def segment_members(profiles: DataFrame, linked: DataFrame, tier: str, limit: int = 50) -> DataFrame:
    """The wealthiest ``limit`` members of one tier with cluster stats and the tier total."""
    if tier not in TIER_LABELS:
        raise ValueError(f"unknown wealth tier {tier!r}; expected one of {TIER_LABELS}")
    members = profiles.filter(tier_of(F.col("net_wealth")) == tier)
    tier_total = members.agg(F.count(F.lit(1)).alias("tier_total"))
    order = [F.col("net_wealth").desc(), F.col("master_person_id").asc()]
    top = members.orderBy(*order).limit(limit)
    return (with_cluster_stats(F.broadcast(top), linked)
            .crossJoin(tier_total)
            .withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .select("position", "master_person_id", "name", "subsidiaries", "record_count",
                    "match_probability", "salary", "savings", "net_wealth", "tier_total"))
