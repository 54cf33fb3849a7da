"""Clustering of match edges and per-record confidence.

Connected components use the alternating large-star / small-star scheme
(Kiveris et al., 2014) written as DataFrame joins and aggregates: every round
is a few shuffles of the edge list, lineage is cut at each round through the
shared checkpoint folder, and the loop stops when every component is a star.  The result labels every record with the smallest record id in its
component; records without edges label themselves.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators import ranking
from kinlink.session import cut_lineage

log = logging.getLogger(__name__)

#: Finished components are set aside once there are so many edges for each node that isn't finished.
SET_ASIDE = 8


def _parent_edges(edges: DataFrame) -> DataFrame:
    """Every edge as (a, b) with b < a: child to smaller parent; repeats removed."""
    e = edges.select(F.greatest("id_l", "id_r").alias("a"), F.least("id_l", "id_r").alias("b"))
    return e.filter(F.col("a") != F.col("b")).distinct()


def _large_star(d: DataFrame, most_children: int) -> DataFrame:
    """Large star on child->parent edges.

    For a node u, m(u) = the smallest of u and its parents (its children are
    all larger); every child v of u is linked to m(u).  The children of a node that has
    very many are spread over several tasks."""
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    children = d.select(F.col("a").alias("v"), F.col("b").alias("u"))
    m = m.withColumnRenamed("a", "u")
    if most_children > ranking.HOT_ROWS:
        met = ranking.join_spread(children, m, "u", children.groupBy("u").agg(F.count(F.lit(1)).alias("rows")), "v")
    else:
        met = children.join(m, "u", "left")
    out = met.select(F.col("v").alias("a"), F.least(F.coalesce("m", "u"), F.col("u")).alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _small_star(d: DataFrame) -> DataFrame:
    """Small star: u and its parents are all linked to the smallest parent."""
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    moved = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = m.select("a", F.col("m").alias("b"))
    return moved.union(own).filter(F.col("a") != F.col("b")).distinct()


def _unfinished(d: DataFrame) -> tuple[DataFrame, int, int]:
    """The nodes that keep a component from being a star, their number, and most children of one node.

    In a star every node but the centre has one parent, and only the centre has children."""
    ends = d.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(d.select("b", F.lit(0), F.lit(1)))
    between = (F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    kept = cut_lineage(nodes.filter(between | (F.col("down") > ranking.HOT_ROWS)))
    found = kept.agg(F.count_if(between), F.coalesce(F.max("down"), F.lit(0))).first()
    return kept.filter(between).select("node"), *found


def _finished_apart(d: DataFrame, unfinished: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Edges of components that are stars already, and all others."""
    nodes = F.broadcast(unfinished) if n <= 200_000 else unfinished
    centres = cut_lineage(d.join(nodes, d["a"] == nodes["node"], "left_semi").select("b").union(unfinished).distinct())
    centres = F.broadcast(centres) if n <= 200_000 else centres
    return d.join(centres, "b", "left_anti").select("a", "b"), cut_lineage(d.join(centres, "b", "left_semi").select("a", "b"))


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, label) for every node that has an edge: label = smallest node id
    of its component.  ``edges`` has columns id_l, id_r.

    Edges are kept directed from child to smaller parent, which is all both
    star operations need, so no round doubles the edge set.  Most components are
    stars after a round or two.  These are set aside as soon as they are the bulk, so that
    later rounds handle only the few long ones, and the last round is that which leaves none.
    """
    d = cut_lineage(_parent_edges(edges))
    stars = []
    for rounds in range(max_rounds + 1):
        unfinished, n, most_children = _unfinished(d)
        if not n:
            log.info("connected components converged after %d rounds", rounds)
            break
        if n * SET_ASIDE <= d.count():
            done, d = _finished_apart(d, unfinished, n)
            stars.append(done)
        # the large-star result feeds two branches of the small star: keep it
        # for this round only; lineage is cut once per round after the small star
        after_large = _large_star(d, most_children).persist(StorageLevel.MEMORY_AND_DISK)
        d = cut_lineage(_small_star(after_large))
        after_large.unpersist()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # every component is a star whose centre is its smallest node
    d = reduce(DataFrame.union, stars, d)
    return d.select(F.col("a").alias("node"), F.col("b").alias("label")).union(d.select("b").distinct().select("b", "b"))


def connected_components(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster id for every record: smallest source_record_id reachable by edges.

    Edge ends that are not records are ignored.
    """
    ids = records.select("source_record_id")
    valid = (edges.select("id_l", "id_r")
             .join(ids.withColumnRenamed("source_record_id", "id_l"), "id_l", "left_semi")
             .join(ids.withColumnRenamed("source_record_id", "id_r"), "id_r", "left_semi"))
    labels = component_labels(valid)
    return (ids.join(labels.withColumnRenamed("node", "source_record_id"), "source_record_id", "left")
            .select("source_record_id", F.coalesce("label", "source_record_id").alias("cluster_id")))


def master_person_ids(components: DataFrame) -> DataFrame:
    """Number clusters MP00001, MP00002, ... in binary text order of cluster_id."""
    ranks = ranking.dense_rank_of(components, "cluster_id", "_k")
    return (components.join(ranks, "cluster_id")
            .select("source_record_id", "cluster_id",
                    F.format_string("MP%05d", F.col("_k")).alias("master_person_id")))


def keep_person_ids(components: DataFrame, earlier: DataFrame, highest: int | None = None, lowest: bool = False) -> DataFrame:
    """Person ids for new clusters that carry on the ids of an earlier run.

    ``components`` has source_record_id and cluster_id, ``earlier`` source_record_id and
    master_person_id.  An earlier id goes to the cluster with most of its records (then to
    the one with the smallest record id).  A cluster that gets several keeps the one it has
    most records of (then the lowest), or with ``lowest`` the lowest; the others retire.  Clusters without one are
    numbered on from the highest earlier id, or from ``highest`` if other ids exist.
    """
    before = earlier.select("source_record_id", F.col("master_person_id").alias("previous_person_id"))
    joined = cut_lineage(components.join(before, "source_record_id", "left"))
    number = F.substring("previous_person_id", 3, 20).cast("long")
    shared = (joined.filter("previous_person_id is not null").groupBy("previous_person_id", "cluster_id")
              .agg(F.count(F.lit(1)).alias("n")))
    offers = shared.groupBy("previous_person_id").agg(F.min(F.struct((-F.col("n")).alias("most"), "cluster_id")).alias("to"))
    taken = offers.groupBy(F.col("to.cluster_id").alias("cluster_id")).agg(
        F.min(F.struct(*([] if lowest else ["to.most"]), number.alias("number"), "previous_person_id")).getField("previous_person_id").alias("kept"))
    clusters = cut_lineage(joined.select("cluster_id").distinct().join(taken, "cluster_id", "left"))
    if highest is None:
        highest = before.agg(F.max(number)).first()[0] or 0
    new = ranking.dense_rank_of(clusters.filter("kept is null"), "cluster_id", "_k").select(
        "cluster_id", F.format_string("MP%05d", F.col("_k") + highest).alias("master_person_id"))
    ids = clusters.filter("kept is not null").select("cluster_id", F.col("kept").alias("master_person_id")).union(new)
    return joined.join(ids, "cluster_id").select("source_record_id", "cluster_id", "previous_person_id", "master_person_id")


def record_confidence(assigned: DataFrame, predictions: DataFrame) -> DataFrame:
    """Strongest scored link from each record to another member of its cluster.

    Each prediction pair is kept only when both ends share a master person id;
    both ends then take the pair's probability and a ``max`` per record wins.
    Records without such a pair get 1.0.
    """
    a = assigned.select("source_record_id", "master_person_id")
    pairs = (predictions.select("id_l", "id_r", "match_probability")
             .join(a.select(F.col("source_record_id").alias("id_l"), F.col("master_person_id").alias("ml")), "id_l")
             .join(a.select(F.col("source_record_id").alias("id_r"), F.col("master_person_id").alias("mr")), "id_r")
             .filter(F.col("ml") == F.col("mr")))
    ends = pairs.select(F.explode(F.array("id_l", "id_r")).alias("source_record_id"), "match_probability")
    best = ends.groupBy("source_record_id").agg(F.max("match_probability").alias("_p"))
    return (a.join(best, "source_record_id", "left")
            .select("source_record_id", "master_person_id",
                    F.coalesce("_p", F.lit(1.0)).alias("match_probability")))
