"""Pairs are compared where they arise: they outnumber the records by far, so they are never shuffled."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kinlink.functions.similarity import jaro_winkler, jaro_winkler_arrow
from kinlink.operators import block_levels, blocking, compare, model, neighbours

PERSON = "source_record_id string, first_name string, last_name string, date_of_birth string, email string, phone string, address string, postcode string"


@pytest.fixture(scope="module")
def people(spark):
    # made-up people who share values, some empty or missing
    draw = random.Random(5)
    pick = lambda *values: draw.choice([*values, *values, None, ""])
    return spark.createDataFrame([(f"{k:03}", pick("Ann", "Anne", "Bob"), pick("Lee", "Leigh"), pick("1980-01-02", "1980-02-01"), pick("a@x", "b@x", "ab@y"),
                                   pick("0123", "0124"), pick("1 High St", "1 High Street"), pick("AB1 1AA", "AB11AA", "AB2 1AA")) for k in range(60)], PERSON).cache()


@pytest.mark.parametrize("hot", [2000, 5])
def test_pairs_that_carry_their_fields(spark, people, monkeypatch, hot):
    monkeypatch.setattr(blocking, "SALT_ROWS", hot)
    made = blocking.candidate_pairs(compare.comparison_pool(people), carry=True)
    vectors = compare.comparison_vectors(made, people)
    ids = blocking.candidate_pairs(people)
    rows = people.collect()
    keys = [[tuple((r["first_name"] or "")[:1] if p == "first_initial" else r[p] for p in parts) for _, parts in blocking.RULES] for r in rows]
    want = {}
    for i, a in enumerate(keys):
        for k in range(i + 1, len(keys)):
            same = [n for n, (x, y) in enumerate(zip(a, keys[k])) if x == y and all(x)]
            if same:
                want[rows[i][0], rows[k][0]] = same[0]
    assert sorted(tuple(r) for r in ids.collect()) == sorted((*pair, rule) for pair, rule in want.items())
    joined = compare.comparison_vectors(ids, people)
    assert vectors.columns == joined.columns and sorted(vectors.collect()) == sorted(joined.collect())
    assert "Aggregate" not in vectors._jdf.queryExecution().optimizedPlan().toString()


def test_frequencies_come_with_the_pairs(people):
    flat = model.Model({f: {lv: (0.5, 0.1) for lv in range(top + 1)} for f, top in compare.MAX_LEVEL.items()}, 0.1)
    tf = compare.term_frequency(people)
    pool = model.with_frequencies(compare.comparison_pool(people), tf)
    carried = model.score_pairs_tf(compare.comparison_vectors(blocking.candidate_pairs(pool, carry=True), people), people, tf, flat)
    joined = model.score_pairs_tf(compare.comparison_vectors(blocking.candidate_pairs(people), people), people, tf, flat)
    assert sorted(carried.collect()) == sorted(joined.collect())


def test_neighbours_ask_the_rules(spark, people):
    from pyspark.sql import functions as F
    from kinlink.functions.standardise import standardise_records
    std = standardise_records(people.withColumns({c: F.lit("x") for c in ("subsidiary", "record_type", "city")}))
    asked = neighbours.sorted_neighbourhood(std, captured=people)
    assert sorted(asked.collect()) == sorted(neighbours.sorted_neighbourhood(std, blocking.candidate_pairs(people)).collect())


def test_jaro_winkler_of_arrow_strings():
    draw = random.Random(1)
    word = lambda letters, n: "".join(draw.choice(letters) for _ in range(draw.randint(0, n)))
    a = [word(draw.choice(["ab", "abcdefgh", "abé\0"]), draw.choice([3, 9, 20, 64, 70])) for _ in range(3000)]
    b = [draw.choice([x, "".join(draw.sample(x, len(x))), word("abcdefgh", len(x) + 3)]) for x in a]
    got = jaro_winkler_arrow(pa.array([*a, None, "x"]), pa.array([*b, "x", None]))
    assert got[:-2].tolist() == [jaro_winkler(x, y) for x, y in zip(a, b)] and np.isnan(got[-2:]).all()


@pytest.mark.parametrize("hot", [2000, 5])
def test_pairs_made_where_they_are_compared(spark, people, monkeypatch, hot):
    monkeypatch.setattr(blocking, "SALT_ROWS", hot)
    monkeypatch.setattr(block_levels, "PIECE", 50)
    monkeypatch.setattr(block_levels, "KEPT", 3)
    # made-up values with letters beyond ASCII, very long ones, and e-mail addresses without a part
    odd = [(f"x{k}", name, "Lee", "1980-01-02", mail, phone, home, " AB1\t1AA") for k, (name, mail, phone, home) in enumerate([
        ("Zoë", "@x", "07" * 40, "é High Street"), ("Zoe", "@y", "07" * 40 + "1", "e High St"), ("Ann", "a", "0123 ", "9 Long Lane " * 9),
        ("Annabel", "a@", "1230", "8 Long Lane " + "9 Long Lane " * 8), ("", "zoe.lee@example.com", None, "x" * 70), ("A" * 70, "zoe.leigh@example.com", "", "High Street 1"),
        ("A" * 69 + "b", "leezoe@example.com", "0213", "1 Hihg Street")])]
    rows = compare.comparison_pool(people.union(spark.createDataFrame(odd, PERSON)))
    made = compare.comparison_vectors(blocking.candidate_pairs(rows, unmade=True), rows)
    joined = compare.comparison_vectors(blocking.candidate_pairs(rows, carry=True), rows)
    assert made.columns == joined.columns and sorted(made.collect()) == sorted(joined.collect())
    counted = model.pattern_counts(compare.comparison_vectors(blocking.training_pairs(rows, unmade=True), rows, counted=True))
    one_by_one = model.pattern_counts(compare.comparison_vectors(blocking.training_pairs(rows, carry=True), rows))
    assert sorted(counted.collect()) == sorted(one_by_one.collect())


def test_training_brings_back_only_counts(spark):
    # made-up people born on one day, who make 44,850 pairs
    born = spark.createDataFrame([(f"{k:03}", "Ann", f"{k}", "1980-01-02", None, None, None, None) for k in range(300)], PERSON)
    counted = compare.comparison_vectors(blocking.training_pairs(compare.comparison_pool(born), unmade=True), born, counted=True).collect()
    assert sum(r["pairs"] for r in counted) == 300 * 299 // 2 and len(counted) < 100


def test_blocks_are_sent_without_what_tasks_can_work_out(people):
    made = compare.comparison_vectors(blocking.candidate_pairs(compare.comparison_pool(people), unmade=True), people)
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert "_dob" in plan and "_dob_swapped" not in plan and "_pc" not in plan


@pytest.mark.parametrize("buckets", [1, 2, 1 << 16])
def test_large_blocks_are_found_in_any_number_of_buckets(people, monkeypatch, buckets):
    monkeypatch.setattr(blocking, "SALT_ROWS", 5)
    monkeypatch.setattr(blocking, "KEY_BUCKETS", buckets)
    found = {(r["_rule"], r["_key"]): r["_s"] for r in blocking.heavy_keys(people, [["email"], ["last_name", "postcode"]]).collect()}
    rows = people.collect()
    keys = [(0, r["email"]) for r in rows if r["email"]] + [(1, f"{r['last_name']}\u0001{r['postcode']}") for r in rows if r["last_name"] and r["postcode"]]
    assert found and found == {k: -(-keys.count(k) // 5) for k in set(keys) if keys.count(k) > 5}


def test_records_for_linkage_leave_money_behind(spark, tmp_path):
    from kinlink.plans.linkage import LINK_FIELDS
    from kinlink.sources import feeds
    # made-up versions of two records; the columns that are left out read as null
    rows = "source_record_id string, email string, record_type string, extracted_at timestamp"
    at = "timestamp '2026-01-0{} 00:00:00'".format
    for name, values in (("payroll", f"('a', 'old@x', '', {at(1)}), ('a', 'new@x', '', {at(2)})"), ("product", f"('b', 'b@x', ' savings_account', {at(1)}), ('c', 'c@x', 'LOAN', {at(1)})")):
        spark.sql(f"select * from values {values} as t(source_record_id, email, record_type, extracted_at)").to(spark.createDataFrame([], rows).schema).write.parquet(f"{tmp_path}/{name}_feed.parquet")
    kept = feeds.load_records(spark, str(tmp_path), LINK_FIELDS)
    assert kept.columns == LINK_FIELDS and sorted((r["source_record_id"], r["email"]) for r in kept.collect()) == [("a", "new@x"), ("b", "b@x")]
    assert "annual_salary" not in kept._jdf.queryExecution().executedPlan().toString()


def test_records_meet_once_for_rules_that_share_a_key(spark, people):
    from pyspark.sql import functions as F
    # made-up people with every field, whom all six rules pair
    whole = people.select("source_record_id", *[F.lit(c).alias(c) for c in people.columns[1:]])
    sent = blocking.candidate_pairs(whole, unmade=True).in_blocks({"source_record_id": F.col("source_record_id")})
    assert sent.count() == 4 * whole.count()


def test_control_characters_stay_in_their_fields(spark):
    # made-up values with the characters that stand between fields on their way
    odd = ["a\u0001b", "a\u0002ab", "a\u0002\u0001b", "a", "\u0001"]
    rows = compare.comparison_pool(spark.createDataFrame([(f"{k}", name, last, "1980-01-02", "e@x", None, last, "AB1") for k, (name, last) in enumerate(
        (name, last) for name in odd for last in odd)], PERSON))
    made = compare.comparison_vectors(blocking.candidate_pairs(rows, unmade=True), rows)
    assert sorted(made.collect()) == sorted(compare.comparison_vectors(blocking.candidate_pairs(rows, carry=True), rows).collect())


def test_deterministic_pairs_are_counted_by_their_blocks(spark, people):
    assert blocking.deterministic_pairs(people, unmade=True).count() == blocking.deterministic_pairs(people).count() > 0
    # made-up people who share one address: five billion pairs, which nobody could make here
    shared = spark.range(100_000).selectExpr("cast(id as string) source_record_id", "'all@x' email", "'1' phone", "cast(id as string) last_name", "'' date_of_birth", "'' postcode")
    assert model.prior_estimate(shared, blocking.deterministic_pairs(shared, unmade=True)).first()["deterministic_pairs"] == 100_000 * 99_999 // 2


def test_only_ids_are_indexed_for_the_random_sample(people, monkeypatch):
    from kinlink.operators import ranking
    from kinlink.plans.linkage import train_model
    indexed, index = [], ranking.row_index
    monkeypatch.setattr(ranking, "row_index", lambda df, key: indexed.append(df.columns) or index(df, key))
    train_model(people)
    assert indexed == [["source_record_id"]]
