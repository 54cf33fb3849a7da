"""Per-person detail: tiers, wealth scores, linked record lists, provenance,
locations, field agreement, showcase choice and the nested dossier.

All queries work for every person at once; a single-person lookup is a
filter on the result.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlink.operators.ranking import join_spread, rank_counts_of, weighted_positions
from kinlink.session import cut_lineage

# Wealth tier ladder on net wealth: label, floor (inclusive), ceiling (exclusive).
TIERS = [
    ("Negative Equity", None, 0.0),
    ("Mass Market", 0.0, 100000.0),
    ("Affluent", 100000.0, 500000.0),
    ("High Net Worth", 500000.0, 2000000.0),
    ("Ultra High Net Worth", 2000000.0, None),
]
TIER_LABELS = [t[0] for t in TIERS]

RECORD_LIST_COLUMNS = [
    "source_record_id", "subsidiary", "record_type", "employee_id", "account_id",
    "first_name", "last_name", "date_of_birth", "email", "phone", "address", "city",
    "postcode", "annual_salary", "bonus", "balance", "currency", "match_probability",
]

# Identity fields whose agreement a dossier shows, in display order.
AGREEMENT_FIELDS = ["email", "phone", "address", "postcode", "date_of_birth", "last_name"]


def tier_dimension(spark) -> DataFrame:
    """The five-row tier ladder as a DataFrame (tier, tier_order, floor, ceiling)."""
    rows = [(label, i + 1, lo, hi) for i, (label, lo, hi) in enumerate(TIERS)]
    return spark.createDataFrame(rows, "tier string, tier_order int, tier_floor double, tier_ceiling double")


def tier_of(net_wealth: Column) -> Column:
    """Tier label from net wealth; floors inclusive, ceilings exclusive."""
    expr = None
    for label, _, hi in TIERS:
        if hi is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(net_wealth < hi, F.lit(label))
        else:
            expr = expr.when(net_wealth < hi, F.lit(label))
    return expr


def _tier_bound(net_wealth: Column, which: int) -> Column:
    expr = None
    for label, lo, hi in TIERS:
        bound = F.lit(lo if which == 0 else hi).cast("double")
        if hi is None:
            expr = expr.otherwise(bound)
        elif expr is None:
            expr = F.when(net_wealth < hi, bound)
        else:
            expr = expr.when(net_wealth < hi, bound)
    return expr


def wealth_tier(profiles: DataFrame) -> DataFrame:
    """Tier label and bounds per profile."""
    nw = F.col("net_wealth")
    return profiles.select("master_person_id", "net_wealth", tier_of(nw).alias("wealth_tier"),
                           _tier_bound(nw, 0).alias("tier_floor"), _tier_bound(nw, 1).alias("tier_ceiling"))


def wealth_score(profiles: DataFrame) -> DataFrame:
    """Percentile score 100 x (profiles with smaller net wealth)/(n - 1), 1 decimal."""
    ranks = cut_lineage(rank_counts_of(profiles.select("net_wealth"), "net_wealth"))
    score = F.when(F.col("total") <= 1, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("smaller") / (F.col("total") - 1), 1))
    # everyone without products has the same net wealth of 0
    scored = join_spread(profiles.select("master_person_id", "net_wealth"), ranks.drop("rows"), "net_wealth", ranks, "master_person_id")
    return scored.select("master_person_id", score.alias("wealth_score"))


def approx_wealth_score(profiles: DataFrame, buckets: int = 1000) -> DataFrame:
    """Percentile score within one point of ``wealth_score`` without a global sort.

    Approximate quantiles give up to ``buckets`` split values; an exact count
    per bucket (one aggregation, ``buckets`` rows) fixes how many profiles lie
    below each split.  A value equal to a split gets its exact score; a value
    strictly inside a bucket gets the midpoint of the bucket's open range.
    """
    nw = profiles.select("master_person_id", F.col("net_wealth").cast("double").alias("x"))
    probs = [i / buckets for i in range(buckets + 1)]
    splits = sorted(set(v for v in nw.approxQuantile("x", probs, 0.1 / buckets) if v is not None))
    spark = profiles.sparkSession
    if not splits:
        return nw.select("master_person_id", F.lit(0.0).alias("wealth_score_approx"))
    bucketizer = Bucketizer(splits=[float("-inf")] + splits + [float("inf")],
                            inputCol="x", outputCol="bucket")
    assigned = bucketizer.transform(nw)
    lower = F.element_at(F.array(*[F.lit(float("-inf"))] + [F.lit(s) for s in splits]),
                         F.col("bucket").cast("int") + 1)
    stats = (assigned.groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(F.col("x") == lower, 1).otherwise(0)).alias("at_split"))
             .collect())
    # one row per bucket: bounded by ``buckets``, prefix sums on the driver
    rows, below = [], 0
    total = sum(r["n"] for r in stats)
    for r in sorted(stats, key=lambda r: r["bucket"]):
        inside = r["n"] - r["at_split"]
        rows.append((float(r["bucket"]), float(below), float(below + r["at_split"] + (inside - 1) / 2.0)))
        below += r["n"]
    table = spark.createDataFrame(rows, "bucket double, at_split_smaller double, inside_smaller double")
    smaller = F.when(F.col("x") == lower, F.col("at_split_smaller")).otherwise(F.col("inside_smaller"))
    score = F.lit(0.0) if total <= 1 else F.lit(100.0) * smaller / F.lit(float(total - 1))
    return (assigned.join(F.broadcast(table), "bucket")
            .select("master_person_id", F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0))
                    .alias("wealth_score_approx")))


def approx_wealth_quantiles(profiles: DataFrame,
                            qs=(0.01, 0.10, 0.25, 0.50, 0.75, 0.90, 0.99)) -> DataFrame:
    """Net-wealth quantiles from ``percentile_approx`` (rank error 1/10,000)."""
    spark = profiles.sparkSession
    arr = profiles.agg(F.percentile_approx("net_wealth", list(qs), 10000).alias("v"))
    qdf = spark.createDataFrame([(i + 1, float(q)) for i, q in enumerate(qs)], "i int, q double")
    return (qdf.crossJoin(arr)
            .select("q", F.element_at("v", F.col("i")).cast("double").alias("net_wealth_value")))


# Groups with more rows than this are numbered by a global range-partitioned
# rank instead of a per-group window, so that no task sorts a hot group alone.
HOT_GROUP_ROWS = 1_000_000


def positions_within(df: DataFrame, group: str, order: list[str], out: str = "position") -> DataFrame:
    """1-based position of each row inside ``group`` by ``order`` (unique per row).

    Ordinary groups use a window partitioned by the group.  Groups above
    ``HOT_GROUP_ROWS`` (found with one aggregation) are ranked globally by
    (group, order) with range partitioning instead, and a group's start is
    the global count of rows in smaller groups, so one huge group is spread
    over many tasks.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > HOT_GROUP_ROWS).select(group)
    w = Window.partitionBy(group).orderBy(*[F.col(c) for c in order])
    if hot.limit(1).count() == 0:
        return df.withColumn(out, F.row_number().over(w).cast("int"))
    # hot groups hold at least HOT_GROUP_ROWS rows each, so there are few of them
    hot = F.broadcast(hot)
    cold = df.join(hot, group, "left_anti").withColumn(out, F.row_number().over(w).cast("int"))
    heavy = df.join(hot, group, "left_semi")
    key = F.struct(F.col(group), *[F.col(c) for c in order])
    keyed = heavy.withColumn("_place_key", key)
    rows = weighted_positions(keyed.select("_place_key").withColumn("_place_one", F.lit(1)), "_place_key", "_place_one")
    group_sizes = heavy.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    starts = weighted_positions(group_sizes, group, "_n").select(group, F.col("before").alias("_place_start"))
    ranked = (keyed.join(rows.select("_place_key", "before"), "_place_key")
              .join(F.broadcast(starts), group)
              .withColumn(out, (F.col("before") - F.col("_place_start") + 1).cast("int"))
              .drop("_place_key", "before", "_place_start"))
    return cold.unionByName(ranked)


def linked_record_list(linked: DataFrame) -> DataFrame:
    """Each person's linked records in display order (type, subsidiary, id)."""
    listed = positions_within(linked, "master_person_id", ["record_type", "subsidiary", "source_record_id"])
    return listed.select("master_person_id", "position", *RECORD_LIST_COLUMNS)


def records_by_subsidiary(linked: DataFrame) -> DataFrame:
    """Each person's records for display: ordered by subsidiary then record
    type (then id), with one identifier (employee id, else account id) and one
    amount (salary, else balance) per record."""
    shown = linked.select(
        "master_person_id", "source_record_id", "subsidiary", "record_type",
        F.coalesce("employee_id", "account_id").alias("record_id"),
        F.coalesce(F.col("annual_salary"), F.col("balance")).cast("double").alias("amount"),
        "match_probability")
    listed = positions_within(shown, "master_person_id", ["subsidiary", "record_type", "source_record_id"])
    return listed.select("master_person_id", "position", "source_record_id", "subsidiary", "record_type",
                         "record_id", "amount", "match_probability")


def _stats() -> list[Column]:
    """Payroll subsidiaries (sorted), payroll count and mean confidence of some records."""
    payroll = F.col("record_type") == "PAYROLL"
    return [F.array_sort(F.collect_set(F.when(payroll, F.col("subsidiary")))).alias("subsidiaries"),
            F.count(F.when(payroll, F.lit(1))).alias("record_count"),
            F.avg("match_probability").alias("match_probability")]


def cluster_stats(linked: DataFrame) -> DataFrame:
    """Payroll subsidiaries (sorted), payroll count and mean confidence per person."""
    return linked.groupBy("master_person_id").agg(*_stats())


def with_cluster_stats(persons: DataFrame, linked: DataFrame) -> DataFrame:
    """``persons`` with their cluster stats, computed from the records of these persons only.

    Rows must differ and have a master_person_id; a page of bounded size is best broadcast."""
    records = linked.select("master_person_id", "record_type", "subsidiary", "match_probability")
    return records.join(persons, "master_person_id").groupBy(*persons.columns).agg(*_stats())


def provenance(linked: DataFrame) -> DataFrame:
    """cluster_stats with the confidence rounded to 6 decimals."""
    stats = cluster_stats(linked)
    return stats.select("master_person_id", "record_count",
                        F.col("subsidiaries").alias("linked_subsidiaries"),
                        F.round("match_probability", 6).alias("match_probability"))


def primary_location(linked: DataFrame) -> DataFrame:
    """Most common payroll city and postcode per person; ties go to the value of the
    record that comes first in the linked record list."""
    payroll = linked.filter(F.col("record_type") == "PAYROLL")
    persons = linked.select("master_person_id").distinct()

    def most_common(col: str, out: str) -> DataFrame:
        vals = payroll.filter(F.col(col).isNotNull() & (F.col(col) != ""))
        counted = vals.groupBy("master_person_id", col).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("subsidiary", "source_record_id")).alias("first"))
        return counted.groupBy("master_person_id").agg(
            F.min(F.struct((-F.col("n")).alias("a"), F.col("first").alias("b"), F.col(col).alias("v")))
            .getField("v").alias(out))

    return (persons.join(most_common("city", "primary_city"), "master_person_id", "left")
            .join(most_common("postcode", "primary_postcode"), "master_person_id", "left"))


def field_agreement(linked: DataFrame) -> DataFrame:
    """Per person and identity field: sorted distinct non-empty values and agreement."""
    values = linked.groupBy("master_person_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col(f) != "", F.col(f)))).alias(f) for f in AGREEMENT_FIELDS])
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(i + 1).alias("field_order"), F.col(f).alias("v"))
                       for i, f in enumerate(AGREEMENT_FIELDS)])
    return (values.select("master_person_id", F.explode(fields).alias("f"))
            .select("master_person_id", "f.field", "f.field_order", (F.size("f.v") <= 1).alias("is_consistent"),
                    F.col("f.v").alias("distinct_values")))


def showcase(linked: DataFrame) -> DataFrame:
    """One person that best shows linkage at work (or the largest as fallback)."""
    per = linked.groupBy("master_person_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.countDistinct(F.lower("first_name")).alias("distinct_first_names"),
        F.max((F.col("record_type") != "PAYROLL").cast("int")).alias("has_product"))
    candidate = (F.col("record_count").between(3, 4)) & (F.col("distinct_first_names") >= 2)
    # top-1 over all persons (TakeOrderedAndProject): candidates first, so the
    # fallback order applies only when no candidate exists
    flagged = per.withColumn("is_candidate", candidate.cast("int"))
    top = (flagged.orderBy(F.col("is_candidate").desc(),
                           F.when(F.col("is_candidate") == 1, F.col("has_product")).otherwise(0).desc(),
                           F.col("record_count").desc(), F.col("master_person_id").asc())
           .limit(1))
    return top.select("master_person_id", "record_count", "distinct_first_names",
                      (F.col("is_candidate") == 0).alias("fallback"))


def asset_share(profiles: DataFrame) -> DataFrame:
    """Each liquid asset's whole-percent share of total assets (0 when none)."""
    total = F.col("cash") + F.col("savings") + F.col("investments")

    def pct(c: str) -> Column:
        return F.when(total > 0, F.round(F.lit(100.0) * F.col(c) / total, 0)).otherwise(0).cast("int")

    return profiles.select("master_person_id", pct("cash").alias("cash_pct"),
                           pct("savings").alias("savings_pct"), pct("investments").alias("investments_pct"))


def build_dossiers(profiles: DataFrame, linked: DataFrame, persons: DataFrame | None = None) -> DataFrame:
    """The nested dossier of every profile: profile, tier, score, records,
    provenance, primary location and field agreement.

    ``persons`` (master_person_id) asks for the dossiers of these people only, such as the
    result of ``showcase``; their scores still compare them with everyone."""
    # both inputs are read once for each part of a dossier
    profiles = cut_lineage(profiles)
    scores = wealth_score(profiles)
    if persons is not None:
        persons = cut_lineage(persons.select("master_person_id"))
        profiles, linked = (df.join(persons, "master_person_id", "left_semi") for df in (profiles, linked))
    linked = cut_lineage(linked)
    listed = linked_record_list(linked)
    records = (listed.groupBy("master_person_id")
               .agg(F.array_sort(F.collect_list(F.struct("position", *RECORD_LIST_COLUMNS))).alias("_r"))
               .select("master_person_id",
                       F.transform("_r", lambda s: s.dropFields("position")).alias("records")))
    agreement = (field_agreement(linked)
                 .groupBy("master_person_id")
                 .agg(F.array_sort(F.collect_list(F.struct("field_order", "field", "is_consistent",
                                                           "distinct_values"))).alias("_a"))
                 .select("master_person_id",
                         F.transform("_a", lambda s: s.dropFields("field_order")).alias("field_agreement")))
    tiers = wealth_tier(profiles).select("master_person_id", "wealth_tier")
    return (profiles
            .join(tiers, "master_person_id")
            .join(scores, "master_person_id")
            .join(provenance(linked), "master_person_id")
            .join(primary_location(linked), "master_person_id", "left")
            .join(records, "master_person_id")
            .join(agreement, "master_person_id"))
