"""Jobs over a folder of feed tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds ``payroll_feed``, ``product_feed``, ``persons``,
``subsidiaries`` and ``nicknames`` parquet tables.  Every job reads the feeds
with their declared schemas, builds the current records table R
(``ingest_records``) and runs one operator over it.  These are the entry
points a scheduler or notebook calls; the operators themselves take
DataFrames and live in ``kinlink.operators``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.functions import standardise as std
from kinlink.operators import blocking, compare, dashboard, identity, model, neighbours, phonetic, quality, rule_choice, split, walkthrough
from kinlink.plans.linkage import LINK_FIELDS, keep_model, link_delivery, link_records as run_linkage, linkage_fields
from kinlink.session import checkpoint_dir, cut_lineage
from kinlink.sources import feeds
from kinlink.sources.tables import replace_table, write_table

log = logging.getLogger(__name__)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records table R, materialised once in the shared checkpoint folder.

    Every downstream job reads R several times (blocking rules, both sides of
    each pair, profiles); a stored table is read with column pruning instead
    of re-running the feed deduplication for every use.
    """
    return cut_lineage(feeds.load_records(spark, base_dir))


def linkage_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records with nothing but the fields that linkage reads, materialised once."""
    return cut_lineage(feeds.load_records(spark, base_dir, LINK_FIELDS))


def tables_dir(spark: SparkSession) -> str:
    """Folder of the tables that jobs keep when they are given no other."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables"


def ingest_records(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current version of every source record with a known record type.

    Replaces the tables ``records`` and ``quarantine`` (rows of unknown type, with the
    reason) in ``output_dir``."""
    out = output_dir or tables_dir(spark)
    kept, quarantined = feeds.ingest_records_with_quarantine(*feeds.read_feeds(spark, base_dir))
    write_table(quarantined, f"{out}/quarantine")
    return replace_table(kept, f"{out}/records")


def apply_delivery(table: DataFrame, delivery: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Merge a delivery into the records table and replace ``records`` in ``output_dir`` at
    once; ``delivery_quarantine`` gets the delivered rows of unknown type."""
    out = output_dir or tables_dir(table.sparkSession)
    merged, quarantined = feeds.merge_with_quarantine(table, delivery)
    write_table(quarantined, f"{out}/delivery_quarantine")
    return replace_table(merged, f"{out}/records")


def store_wealth_profiles(records: DataFrame, clusters: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Build all wealth profiles and replace the table ``wealth_profiles``."""
    from kinlink.operators.profile import build_wealth_profiles
    return replace_table(build_wealth_profiles(records, clusters),
                         f"{output_dir or tables_dir(records.sparkSession)}/wealth_profiles")


def store_master_contacts(records: DataFrame, clusters: DataFrame, nicknames: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Choose every person's most credible contact details and replace the table ``master_contacts``."""
    return replace_table(identity.golden_identity(records, clusters, nicknames),
                         f"{output_dir or tables_dir(records.sparkSession)}/master_contacts")


def linkage_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity columns linkage reads."""
    return feeds.linkage_pool(records(spark, base_dir))


def _rule(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return blocking.rule_pairs(linkage_records(spark, base_dir), name)
    job.__name__ = name
    job.__doc__ = f"Candidate pairs of the {name} blocking rule."
    return job


block_name = _rule("block_name")
block_email = _rule("block_email")
block_phone = _rule("block_phone")
block_dob_postcode = _rule("block_dob_postcode")
block_surname_postcode = _rule("block_surname_postcode")
block_initial_surname_dob = _rule("block_initial_surname_dob")


def candidate_pairs(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Union of the six blocking rules, tagged with the first producing rule.

    Block sizes are reported first, in the table ``block_report`` and the log."""
    r = records(spark, base_dir)
    report = replace_table(blocking.block_report(r), f"{output_dir or tables_dir(spark)}/block_report")
    for row in report.collect():  # one row a rule
        log.info("%s: %d blocks, the largest of %d records, %d pairs", row["rule"], row["blocks"], row["largest_block"], row["pairs"])
    return blocking.candidate_pairs(r)


def deterministic_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of the high-precision rules used for the prior."""
    return blocking.deterministic_pairs(linkage_records(spark, base_dir))


def random_pair_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """About two million uniformly sampled record pairs (seed 42)."""
    return blocking.random_pair_sample(records(spark, base_dir))


def training_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of the three training blocks."""
    return blocking.training_pairs(linkage_records(spark, base_dir))


def block_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block counts, largest block and pairs per rule, before pairing."""
    return blocking.block_report(records(spark, base_dir))


def approx_block_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of pairs per rule and its heavy keys."""
    return blocking.approx_block_pairs(records(spark, base_dir))


def _pairs_and_pool(spark, base_dir):
    r = records(spark, base_dir)
    return blocking.candidate_pairs(compare.comparison_pool(r), carry=True), r


def jaro_winkler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaro-Winkler of distinct first-name pairs meeting in candidate pairs."""
    pairs, r = _pairs_and_pool(spark, base_dir)
    return compare.jaro_winkler_pairs(pairs, r, "first_name")


def _cmp(field: str, name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        pairs, r = _pairs_and_pool(spark, base_dir)
        return compare.comparison_level(pairs, r, field)
    job.__name__ = name
    job.__doc__ = f"Comparison level of {field} for every candidate pair."
    return job


cmp_first_name = _cmp("first_name", "cmp_first_name")
cmp_last_name = _cmp("last_name", "cmp_last_name")
cmp_dob = _cmp("date_of_birth", "cmp_dob")
cmp_email = _cmp("email", "cmp_email")
cmp_phone = _cmp("phone", "cmp_phone")
cmp_address = _cmp("address", "cmp_address")
cmp_postcode = _cmp("postcode", "cmp_postcode")


def comparison_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven comparison levels of every candidate pair."""
    r = linkage_records(spark, base_dir)
    return compare.comparison_vectors(blocking.candidate_pairs(compare.comparison_pool(r), unmade=True), r)


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative frequency of last names and postcodes."""
    return compare.term_frequency(records(spark, base_dir))


def std_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir).select("source_record_id", std.std_phone(F.col("phone")).alias("phone_std"))


def std_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir).select("source_record_id",
                                           std.std_postcode(F.col("postcode")).alias("postcode_std"))


def std_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir).select("source_record_id",
                                           std.std_address(F.col("address")).alias("address_std"))


def std_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir).select("source_record_id",
                                           std.std_name(F.col("first_name")).alias("first_name_std"),
                                           std.std_name(F.col("last_name")).alias("last_name_std"))


def std_nickname(spark: SparkSession, base_dir: str) -> DataFrame:
    nick = spark.read.parquet(f"{base_dir}/nicknames.parquet")
    return std.std_nickname(records(spark, base_dir), nick)


def std_dob(spark: SparkSession, base_dir: str) -> DataFrame:
    d, s = std.dob_columns(F.col("date_of_birth"))
    return records(spark, base_dir).select("source_record_id", d.alias("dob_date"), s.alias("dob_swapped"))


def std_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return std.with_email_parts(records(spark, base_dir)).select(
        "source_record_id", "email_std", "email_local", "email_domain")


def standardise_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return std.standardise_records(records(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return std.null_profile(records(spark, base_dir))


def prior_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match prior from deterministic pairs at an assumed recall of 0.6."""
    r = linkage_records(spark, base_dir)
    return model.prior_estimate(r, blocking.deterministic_pairs(r, unmade=True))


def u_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """u per field and level from the random pair sample."""
    r = linkage_records(spark, base_dir)
    sample = blocking.random_pair_sample(r)
    return model.u_estimate(compare.comparison_vectors(sample, r))


def pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement-pattern counts per training session."""
    r = linkage_records(spark, base_dir)
    return model.pattern_counts(compare.comparison_vectors(blocking.training_pairs(compare.comparison_pool(r), unmade=True), r, counted=True))


def em_train(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Trained model parameters (field, level, m, u, prior), kept as the table ``model``."""
    from kinlink.plans.linkage import train_model
    r = linkage_records(spark, base_dir)
    return replace_table(train_model(r).to_df(spark), f"{output_dir or tables_dir(spark)}/model")


def link_records(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resolved person id and confidence for every record.

    Replaces the tables ``clusters``, ``predictions``, ``model`` and ``linkage_summary``."""
    return run_linkage(feeds.load_records(spark, base_dir, LINK_FIELDS), output_dir=output_dir or tables_dir(spark)).clusters


def link_standardised_records(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resolved persons from cleaned fields, rare surnames and postcodes weighing more.

    Replaces the same tables as ``link_records``."""
    return run_linkage(feeds.load_records(spark, base_dir), output_dir=output_dir or tables_dir(spark), standardised=True).clusters


def split_merged_persons(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Link on cleaned fields, then take apart persons that were merged wrongly.

    Replaces the table ``clusters`` by the persons after splitting."""
    out = output_dir or tables_dir(spark)
    r = records(spark, base_dir)
    linked = run_linkage(r, output_dir=out, standardised=True)
    return replace_table(split.split_merged(linkage_fields(r, standardised=True), linked.clusters, linked.predictions), f"{out}/clusters")


def apply_and_link_delivery(table: DataFrame, delivery: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Merge a delivery into the records table and link it to the persons of a run over
    ``table``, which keep their ids.  Replaces ``clusters`` as well as the records."""
    out = output_dir or tables_dir(table.sparkSession)
    earlier = run_linkage(table, output_dir=out, standardised=True)
    return replace_table(link_delivery(apply_delivery(table, delivery, out), earlier), f"{out}/clusters")


def linkage_model_report(spark: SparkSession, base_dir: str, run_id: str = "run1", output_dir: str | None = None) -> DataFrame:
    """Link the records and keep the model under ``run_id`` in the table ``models`` of all runs."""
    out = output_dir or tables_dir(spark)
    trained = run_linkage(feeds.load_records(spark, base_dir, LINK_FIELDS), output_dir=out).model
    return keep_model(spark, trained, run_id, f"{out}/models")


def sorted_neighbourhood_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of records that stand close together in one of three sort orders."""
    r = records(spark, base_dir)
    return neighbours.sorted_neighbourhood(cut_lineage(std.standardise_records(r)), captured=r)


def phonetic_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of records born on one day whose last names sound alike."""
    return phonetic.phonetic_pairs(std.standardise_records(records(spark, base_dir)))


def choose_blocking_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocking rules that catch most true matches with ten pairs a record."""
    r = records(spark, base_dir)
    return rule_choice.choose_blocking_rules(cut_lineage(std.standardise_records(r)), r)


def blocking_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """True matches that each blocking rule finds, finds alone and misses."""
    return blocking.blocking_coverage(records(spark, base_dir))


def pairwise_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision/recall of a full linkage run against the truth column."""
    r = records(spark, base_dir)
    persons = spark.read.parquet(f"{base_dir}/persons.parquet")
    return quality.pairwise_quality(r, run_linkage(r).clusters, persons)


def record_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    payroll, product = feeds.read_feeds(spark, base_dir)
    return feeds.record_change_log(payroll, product)


def feed_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    payroll, product = feeds.read_feeds(spark, base_dir)
    return feeds.feed_validation_report(payroll, product)


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows held back by ingest, with the reason."""
    return feeds.quarantine_report(*feeds.read_feeds(spark, base_dir))


def payroll_by_subsidiary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.payroll_by_subsidiary(records(spark, base_dir))


def products_by_subsidiary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.products_by_subsidiary(records(spark, base_dir))


def full_bundle_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return walkthrough.full_bundle_people(records(spark, base_dir), k=3)


def linked_wealth_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest, link with a trained model and build one wealth profile per person."""
    from kinlink.operators.profile import build_wealth_profiles
    r = records(spark, base_dir)
    return build_wealth_profiles(r, run_linkage(r).clusters)
