"""Blocking with salting, pair sampling, EM and scoring."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from kinlink.operators import blocking, compare, model
from kinlink.plans import jobs


def naive_pairs(rows, key):
    out = set()
    for a, b in itertools.combinations(rows, 2):
        ka, kb = key(a), key(b)
        if all(x not in (None, "") for x in ka) and ka == kb:
            out.add(tuple(sorted((a[0], b[0]))))
    return out


def test_salted_blocks_equal_naive_pairs(spark, monkeypatch):
    # a hot key holding a third of the rows, split across salt buckets
    rows = [(f"R{i:04d}", "Ann" if i % 3 == 0 else f"N{i % 17}", "Lee", None if i % 11 == 0 else f"e{i % 5}")
            for i in range(300)]
    df = spark.createDataFrame(rows, "source_record_id string, first_name string, last_name string, email string")
    monkeypatch.setattr(blocking, "SALT_ROWS", 7)
    got = {tuple(r) for r in blocking.block_pairs(df, ["first_name", "last_name"]).collect()}
    assert got == naive_pairs(rows, lambda r: (r[1], r[2]))
    got_e = {tuple(r) for r in blocking.block_pairs(df, ["email"]).collect()}
    assert got_e == naive_pairs(rows, lambda r: (r[3],))


def test_random_pair_sample_small_takes_all(spark):
    df = spark.createDataFrame([(f"R{i:03d}",) for i in range(40)], "source_record_id string")
    s = blocking.random_pair_sample(df, cap=10_000)
    assert s.count() == 40 * 39 // 2
    assert s.filter(F.col("id_l") >= F.col("id_r")).count() == 0


def test_random_pair_sample_size_uniformity_and_repeatability(spark):
    n = 3000
    recs = spark.createDataFrame([(f"R{i:05d}", f"S{i % 5}" if i % 10 else "S0") for i in range(n)],
                                 "source_record_id string, subsidiary string")
    cap = 50_000
    s = blocking.random_pair_sample(recs, cap=cap, seed=42)
    rows = s.collect()
    assert abs(len(rows) - cap) <= 0.05 * cap
    assert len(set(rows)) == len(rows)
    assert all(r.id_l < r.id_r for r in rows)
    sub = {r.source_record_id: r.subsidiary for r in recs.collect()}
    share = sum(sub[r.id_l] == sub[r.id_r] for r in rows) / len(rows)
    counts = {}
    for v in sub.values():
        counts[v] = counts.get(v, 0) + 1
    truth = sum(c * (c - 1) / 2 for c in counts.values()) / (n * (n - 1) / 2)
    assert abs(share - truth) <= 0.01
    again = blocking.random_pair_sample(recs, cap=cap, seed=42).collect()
    assert sorted(again) == sorted(rows)
    # the enumerating branch (N <= 2 cap) keeps about cap pairs as well
    few = recs.orderBy("source_record_id").limit(400)
    mid = blocking.random_pair_sample(few, cap=50_000, seed=1).count()
    assert abs(mid - 50_000) <= 0.05 * 50_000
    assert blocking.random_pair_sample(few, cap=80_000, seed=1).count() == 400 * 399 // 2


def test_em_step_spark_equals_numpy_step(spark, small_dir):
    r = jobs.records(spark, small_dir)
    pats = model.pattern_counts(compare.comparison_vectors(blocking.training_pairs(r), r))
    s1 = pats.filter(F.col("session") == 1).drop("session")
    m0 = {f: {lv: (1.0 / (model.MAX_LEVEL[f] + 1), 1.0 / (model.MAX_LEVEL[f] + 1))
              for lv in range(model.MAX_LEVEL[f] + 1)} for f in compare.FIELDS}
    mdf = model.Model(m0, 0.01).to_df(spark).drop("prior")
    out = model.em_step(s1, mdf, 0.01).collect()
    sums = {}
    for row in out:
        sums[row.field] = sums.get(row.field, 0.0) + row.m
    assert all(abs(v - 1.0) < 1e-9 for f, v in sums.items())
    import numpy as np
    rows = s1.collect()
    levels = np.array([[x[c] for c in compare.LEVEL_COLUMNS] for x in rows])
    counts = np.array([x.pairs for x in rows], dtype=float)
    u = {f: {lv: m0[f][lv][1] for lv in m0[f]} for f in compare.FIELDS}
    start = {f: {lv: m0[f][lv][0] for lv in m0[f]} for f in compare.FIELDS}
    stepped = model._em_session(levels, counts, set(), start, u, 0.01, tol=-1.0, max_steps=1)
    for row in out:
        assert abs(stepped[row.field][row.level] - row.m) < 1e-9


def test_scores_rise_with_weight_and_breakdown_sums(spark):
    params = {f: {lv: ((lv + 1.0) / sum(range(1, model.MAX_LEVEL[f] + 2)), 1.0 / (model.MAX_LEVEL[f] + 1))
                  for lv in range(model.MAX_LEVEL[f] + 1)} for f in compare.FIELDS}
    m = model.Model(params, 0.001)
    rows = [("a", "b", 4, 4, 5, 5, 3, 4, 4), ("a", "c", 0, 0, 0, 0, 0, 0, 0), ("b", "c", -1, 2, -1, 3, 1, -1, 2)]
    vec = spark.createDataFrame(rows, "id_l string, id_r string, " + ", ".join(f"{c} int" for c in compare.LEVEL_COLUMNS))
    scored = model.score_pairs(vec, m).collect()
    by = sorted(scored, key=lambda r: r.match_weight)
    assert [r.match_probability for r in by] == sorted(r.match_probability for r in by)
    for r in scored:
        assert 0.0 <= r.match_probability <= 1.0
        assert abs(r.match_probability - 2 ** r.match_weight / (1 + 2 ** r.match_weight)) < 1e-12
    parts = model.weight_breakdown(model.score_pairs(vec, m), m)
    sums = {(r.id_l, r.id_r): r.s for r in parts.groupBy("id_l", "id_r").agg(F.sum("weight").alias("s")).collect()}
    for r in scored:
        assert abs(sums[(r.id_l, r.id_r)] - r.match_weight) < 1e-9
    assert abs(math.log2(0.001 / 0.999) - parts.filter("field = 'prior'").first().weight) < 1e-12


def test_approx_block_pairs_estimate_and_heavy_keys(spark):
    # 4,000 records: one surname holds 10%, one 0.7% (never listed), the rest spread
    rows = []
    for i in range(4000):
        last = "Hot" if i < 400 else ("Warm" if i < 428 else f"L{i % 900}")
        rows.append((f"R{i:05d}", f"F{i % 7}", last, f"e{i}@x.org", None, "1980-01-01", f"P{i % 50}"))
    df = spark.createDataFrame(rows, "source_record_id string, first_name string, last_name string, "
                                     "email string, phone string, date_of_birth string, postcode string")
    exact = {r.rule: r.pairs for r in blocking.block_report(df).collect()}
    approx = {r.rule: r for r in blocking.approx_block_pairs(df).collect()}
    for rule, pairs in exact.items():
        assert abs(approx[rule].pairs_estimate - pairs) <= 0.05 * max(pairs, 1), rule
    heavy = approx["block_surname_postcode"].heavy_keys
    assert all(not k.startswith("Warm|") for k in heavy)
    assert approx["block_phone"].heavy_keys == []
    name_keys = approx["block_name"].heavy_keys
    assert name_keys == sorted(name_keys) and all(k.split("|")[1] == "Hot" for k in name_keys)
    assert len(name_keys) == 7


def test_training_sessions_have_every_pair(spark, small_dir):
    r = jobs.records(spark, small_dir)
    got = blocking.training_pairs(r).groupBy("session").count().collect()
    for row in got:
        keys = dict(blocking.TRAINING_SESSIONS)[row["session"]]
        full = r.filter(" and ".join(f"{k} is not null and {k} != ''" for k in keys))
        sizes = full.groupBy(*keys).count().selectExpr("sum(count * (count - 1) / 2) as pairs").first()
        assert row["count"] == int(sizes["pairs"])


def test_sketch_of_sparse_and_nearly_unique_keys(spark):
    # phones are rare but repeat, e-mails are all but unique
    rows = [(f"R{i:05d}", f"F{i}", f"L{i}", f"e{i if i >= 60 else i // 2}@x.org", f"0{i % 6}" if i < 12 else None, None, None)
            for i in range(30_000)]
    df = spark.createDataFrame(rows, "source_record_id string, first_name string, last_name string, "
                                     "email string, phone string, date_of_birth string, postcode string")
    found = {r.rule: r for r in blocking.approx_block_pairs(df).collect()}
    assert found["block_email"].pairs_estimate == 30 and found["block_email"].heavy_keys == []
    assert found["block_phone"].pairs_estimate == 6 and found["block_phone"].heavy_keys == [f"0{k}" for k in range(6)]
