"""Connected components, person numbering, confidence and distributed ranking
against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinlink.operators import cluster, dossier, ranking


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("hot_rows", [ranking.HOT_ROWS, 10])
def test_components_match_union_find(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(ranking, "HOT_ROWS", hot_rows)
    random.seed(11)
    nodes = [f"R{i:05d}" for i in range(400)]
    edges = [(random.choice(nodes), random.choice(nodes)) for _ in range(250)]
    # a long chain and a star stress many rounds and one hot node
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 180)]
    edges += [(nodes[5], nodes[i]) for i in range(200, 260)]
    edges += [("R99999", nodes[0])]  # end that is not a record: ignored
    edges += [(b, a) for a, b in edges[:20]] + edges[:10]  # reversed and repeated edges
    recs = spark.createDataFrame([(n,) for n in nodes], "source_record_id string")
    e = spark.createDataFrame(edges, "id_l string, id_r string")
    got = {r.source_record_id: r.cluster_id for r in cluster.connected_components(recs, e).collect()}
    assert got == union_find(nodes, edges)


def test_components_independent_of_partitioning(spark):
    random.seed(5)
    nodes = [f"N{i:04d}" for i in range(200)]
    edges = [(random.choice(nodes), random.choice(nodes)) for _ in range(150)]
    recs = spark.createDataFrame([(n,) for n in nodes], "source_record_id string")
    e1 = spark.createDataFrame(edges, "id_l string, id_r string")
    e2 = spark.createDataFrame(list(reversed(edges)), "id_l string, id_r string").repartition(7)
    a = sorted(tuple(r) for r in cluster.connected_components(recs, e1).collect())
    b = sorted(tuple(r) for r in cluster.connected_components(recs.repartition(3), e2).collect())
    assert a == b


def test_master_ids_dense_and_never_cut(spark):
    n = 100_012
    comp = spark.range(n).select(F.format_string("R%07d", "id").alias("source_record_id"),
                                 F.format_string("C%07d", "id").alias("cluster_id"))
    ids = cluster.master_person_ids(comp)
    rows = ids.filter(F.col("cluster_id").isin("C0000000", "C0099999", "C0100011")).collect()
    got = {r.cluster_id: r.master_person_id for r in rows}
    assert got == {"C0000000": "MP00001", "C0099999": "MP100000", "C0100011": "MP100012"}
    assert ids.select("master_person_id").distinct().count() == n


def test_record_confidence(spark):
    assigned = spark.createDataFrame([("a", "MP1"), ("b", "MP1"), ("c", "MP1"), ("d", "MP2"), ("e", "MP3")],
                                     "source_record_id string, master_person_id string")
    preds = spark.createDataFrame([("a", "b", 0.9), ("b", "c", 0.99), ("a", "c", 0.2), ("c", "d", 0.6)],
                                  "id_l string, id_r string, match_probability double")
    got = {r.source_record_id: r.match_probability for r in cluster.record_confidence(assigned, preds).collect()}
    assert got == {"a": 0.9, "b": 0.99, "c": 0.99, "d": 1.0, "e": 1.0}


@pytest.mark.parametrize("hot_rows", [ranking.HOT_ROWS, 100])
def test_wealth_score_equals_percent_rank(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(ranking, "HOT_ROWS", hot_rows)
    random.seed(2)
    vals = [(f"P{i:05d}", float(random.choice([0, 0, 0, random.randint(-50, 50)]))) for i in range(3000)]
    v = spark.createDataFrame(vals, "master_person_id string, net_wealth double")
    got = {r[0]: r[1] for r in dossier.wealth_score(v).collect()}
    w = Window.orderBy("net_wealth")
    want = {r[0]: r[1] for r in v.select("master_person_id",
                                          F.round(F.percent_rank().over(w) * 100, 1)).collect()}
    assert got == want
    approx = {r[0]: r[1] for r in dossier.approx_wealth_score(v, buckets=50).collect()}
    assert max(abs(approx[k] - got[k]) for k in got) <= 1.0
    by_value = {}
    for pid, nw in vals:
        by_value.setdefault(nw, set()).add(approx[pid])
    assert all(len(s) == 1 for s in by_value.values())


def test_hot_keys_are_spread(spark, monkeypatch):
    monkeypatch.setattr(ranking, "HOT_ROWS", 50)
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("k"))
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    joined = ranking.join_spread(rows, table, "k", table, "id")
    assert joined.count() == 1000 and joined.filter("k = 0 and rows = 900").count() == 900
    keys = [p for p in joined._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join LeftOuter" in p]
    assert "_part" in keys[0]


def test_single_profile_scores_zero(spark):
    v = spark.createDataFrame([("P1", 5.0)], "master_person_id string, net_wealth double")
    assert dossier.wealth_score(v).first()[1] == 0.0


def test_approx_quantiles_within_rank_bound(spark):
    vals = [(f"P{i}", float(i % 997)) for i in range(5000)]
    v = spark.createDataFrame(vals, "master_person_id string, net_wealth double")
    ordered = sorted(x for _, x in vals)
    for row in dossier.approx_wealth_quantiles(v).collect():
        value = row.net_wealth_value
        lo, hi = ordered.index(value), len(ordered) - 1 - ordered[::-1].index(value)
        target = row.q * len(ordered)
        assert lo - 0.005 * len(ordered) - 1 <= target <= hi + 0.005 * len(ordered) + 1


def test_positions_within_groups(spark):
    rows = [("g1", "b"), ("g1", "a"), ("g2", "z"), ("g1", "c"), ("g3", "x"), ("g2", "y")]
    df = spark.createDataFrame(rows, "g string, k string")
    got = sorted(tuple(r) for r in dossier.positions_within(df, "g", ["k"]).select("g", "k", "position").collect())
    assert got == [("g1", "a", 1), ("g1", "b", 2), ("g1", "c", 3), ("g2", "y", 1), ("g2", "z", 2), ("g3", "x", 1)]


def test_dense_rank_helper(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "c", "a", None, "b"]], "k string")
    got = sorted(tuple(r) for r in ranking.dense_rank_of(df, "k").collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_positions_within_hot_groups(spark, monkeypatch):
    # every group above the threshold takes the global-rank path
    monkeypatch.setattr(dossier, "HOT_GROUP_ROWS", 2)
    rows = [("g1", "b"), ("g1", "a"), ("g2", "z"), ("g1", "c"), ("g3", "x"), ("g2", "y"), ("g1", "d")]
    df = spark.createDataFrame(rows, "g string, k string")
    got = sorted(tuple(r) for r in dossier.positions_within(df, "g", ["k"]).select("g", "k", "position").collect())
    assert got == [("g1", "a", 1), ("g1", "b", 2), ("g1", "c", 3), ("g1", "d", 4),
                   ("g2", "y", 1), ("g2", "z", 2), ("g3", "x", 1)]


def test_row_index_dense_in_key_order(spark):
    df = spark.createDataFrame([(f"K{i:04d}",) for i in random.Random(4).sample(range(5000), 1200)], "k string")
    rows = ranking.row_index(df.repartition(5), "k").collect()
    got = sorted((r.k, r.idx) for r in rows)
    assert [i for _, i in got] == list(range(len(got)))


def test_finished_components_are_set_aside(spark, monkeypatch):
    # 300 pairs and a chain of 20, of which only the chain takes several rounds
    edges = [(f"p{k:03}", f"q{k:03}") for k in range(300)] + [(f"c{7 * k % 20:02}", f"c{7 * (k + 1) % 20:02}") for k in range(19)]
    handled, star = [], cluster._small_star
    monkeypatch.setattr(cluster, "_small_star", lambda d: handled.append(d.count()) or star(d))
    labels = dict(map(tuple, cluster.component_labels(spark.createDataFrame(edges, "id_l string, id_r string")).collect()))
    assert labels == {x: f"p{k:03}" for k in range(300) for x in (f"p{k:03}", f"q{k:03}")} | {f"c{k:02}": "c00" for k in range(20)}
    assert handled and max(handled) < 100
