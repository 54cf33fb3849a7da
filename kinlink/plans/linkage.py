"""End-to-end record linkage: records in, (record, person id, confidence) out.

Stages and what is materialised (to the shared checkpoint folder, so a lost
executor never forces recomputation of earlier stages):

1. candidate pairs from six blocking rules, with all seven comparison levels;
2. the model: prior from deterministic pairs, u from a random pair sample,
   m by EM over the pattern counts of three training blocks;
3. scored pairs with probability >= 0.05 (predictions);
4. connected components over edges >= 0.75, person numbering, confidence.

``person_index`` (the truth column) is never read here.
"""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.functions.standardise import standardise_records
from kinlink.operators import blocking, cluster, compare, model
from kinlink.operators.quality import linkage_summary
from kinlink.session import cut_lineage
from kinlink.sources.tables import read_table, replace_table, table_exists, write_table

log = logging.getLogger(__name__)


@contextmanager
def _stage(name: str):
    start = time.time()
    yield
    log.info("linkage stage %s took %.1fs", name, time.time() - start)


LINK_FIELDS = ["source_record_id", "first_name", "last_name", "date_of_birth", "email", "phone",
               "address", "postcode"]


@dataclass
class LinkageResult:
    clusters: DataFrame       # source_record_id, master_person_id, match_probability
    predictions: DataFrame    # id_l, id_r, match_weight, match_probability (>= 0.05)
    model: model.Model
    summary: DataFrame


def train_model(pool: DataFrame, cap: int = 2_000_000, seed: int = 42) -> model.Model:
    """Prior, u and m for ``pool`` (the linkage pool of all records)."""
    with _stage("prior"):
        n = pool.count()
        prior_row = model.prior_estimate(n, blocking.deterministic_pairs(pool, unmade=True)).first()
        prior = prior_row["prior"] or 0.0  # fewer than two records have no pairs
    with _stage("u"):
        # only ids are indexed; the records are shuffled once, before columns are derived from them
        sample = blocking.random_pair_sample(pool, cap=cap, seed=seed)
        u_table = cut_lineage(model.u_estimate(compare.comparison_vectors(sample, pool.repartition("source_record_id"))))
    with _stage("patterns"):
        training = compare.comparison_vectors(blocking.training_pairs(compare.comparison_pool(pool), unmade=True), pool, counted=True)
        patterns = cut_lineage(model.pattern_counts(training))
    with _stage("em"):
        return model.em_train(patterns, u_table, prior)


def linkage_fields(records: DataFrame, standardised: bool = False) -> DataFrame:
    """The fields that linkage reads, as captured or cleaned of differences in format."""
    if not standardised:
        return records.select(*LINK_FIELDS)
    return standardise_records(records).select(
        "source_record_id", F.col("first_name_std").alias("first_name"), F.col("last_name_std").alias("last_name"),
        F.col("dob_date").cast("string").alias("date_of_birth"), F.col("email_std").alias("email"), F.col("phone_std").alias("phone"),
        F.col("address_std").alias("address"), F.col("postcode_std").alias("postcode"))


def score_candidates(pool: DataFrame, trained: model.Model, weigh_frequency: bool = False) -> DataFrame:
    """Scored candidate pairs with a probability of 0.05 or more.

    With ``weigh_frequency``, agreement on a rare surname or postcode says more than
    agreement on a common one."""
    rows, frequencies = compare.comparison_pool(pool), compare.term_frequency(pool)
    if weigh_frequency:
        rows = cut_lineage(model.with_frequencies(rows, frequencies))
    vectors = compare.comparison_vectors(blocking.candidate_pairs(rows, unmade=True), pool)
    if weigh_frequency:
        return model.predictions(model.score_pairs_tf(vectors, pool, frequencies, trained))
    return model.predictions(model.score_pairs(vectors, trained))


def resolve(pool: DataFrame, predictions: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Clusters, person ids and confidences from scored predictions."""
    edges = model.match_edges(predictions, threshold)
    components = cut_lineage(cluster.connected_components(pool, edges))
    ids = cluster.master_person_ids(components)
    return cluster.record_confidence(ids, predictions)


def link_records(records: DataFrame, given_model: model.Model | None = None, threshold: float = 0.75,
                 output_dir: str | None = None, standardised: bool = False, weigh_frequency: bool | None = None) -> LinkageResult:
    """Link records to persons; optionally write clusters, predictions, model
    and run summary under ``output_dir`` (each replaced).

    ``standardised`` links on cleaned fields, so that differences in format cost no matches.
    ``weigh_frequency`` weighs surnames and postcodes by how rare they are; unless it is
    given, cleaned fields do and raw ones don't."""
    pool = cut_lineage(linkage_fields(records, standardised))
    trained = given_model or train_model(pool)
    with _stage("score"):
        preds = cut_lineage(score_candidates(pool, trained, weigh_frequency=standardised if weigh_frequency is None else weigh_frequency))
    with _stage("cluster"):
        clusters = cut_lineage(resolve(pool, preds, threshold))
    summary = linkage_summary(clusters)
    if output_dir:
        write_table(clusters, f"{output_dir}/clusters")
        write_table(preds, f"{output_dir}/predictions")
        write_table(trained.to_df(records.sparkSession), f"{output_dir}/model")
        write_table(summary, f"{output_dir}/linkage_summary")
    return LinkageResult(clusters, preds, trained, summary)


def keep_model(spark: SparkSession, trained: model.Model, run_id: str, table_path: str) -> DataFrame:
    """Add a run's model to the table of all runs' models and return that table.

    ``weight`` is what a level adds to a pair's match weight.  A run that is repeated under
    the same name replaces its own rows.  The table has 36 rows a run; one writer at a time."""
    rows = trained.to_df(spark).select(
        F.lit(run_id).alias("run_id"), "field", "level", "m", "u", F.log2(F.col("m") / F.col("u")).alias("weight"), "prior")
    if table_exists(spark, table_path):
        rows = read_table(spark, table_path).filter(F.col("run_id") != run_id).unionByName(rows)
    return replace_table(rows.coalesce(1), table_path)


def link_delivery(records: DataFrame, earlier: LinkageResult, threshold: float = 0.75) -> DataFrame:
    """Link the records table after a delivery; known persons keep their ids.

    ``earlier`` is a run over cleaned fields.  Its model scores all pairs again, as new
    records can join persons that were apart.  Returns source_record_id,
    previous_person_id (null for a new record), master_person_id and match_probability."""
    pool = cut_lineage(linkage_fields(records, standardised=True))
    preds = cut_lineage(score_candidates(pool, earlier.model, weigh_frequency=True))
    components = cut_lineage(cluster.connected_components(pool, model.match_edges(preds, threshold)))
    named = cut_lineage(cluster.keep_person_ids(components, earlier.clusters))
    confidence = cluster.record_confidence(named, preds).select("source_record_id", "match_probability")
    return named.join(confidence, "source_record_id").select(
        "source_record_id", "previous_person_id", "master_person_id", "match_probability")


def linked_clusters(records: DataFrame) -> DataFrame:
    """The cluster assignment C of ``link_records`` with a trained model."""
    return link_records(records).clusters.select(
        "source_record_id", "master_person_id", F.col("match_probability").cast("double"))
