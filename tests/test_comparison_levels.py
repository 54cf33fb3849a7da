"""Comparison levels by hand-worked values, on both sides of every threshold."""

from __future__ import annotations

import random

import duckdb
import pytest

from kinlink.operators import compare

#: field: pairs of values (made up) and the level they must get
CASES = {
    "date_of_birth": [
        ("1980-05-06", "1980-05-06", 5), ("1980-05-06", "1980-06-05", 4), ("1980-06-05", "1980-05-06", 4),
        ("1980-01-13", "1980-02-13", 3), ("1980-01-13", "1980-02-14", 2), ("1980-01-13", "1981-01-13", 2), ("1980-01-13", "1981-01-14", 1),
        ("1980-01-13", "1990-01-13", 1), ("1980-01-13", "1990-01-14", 0), ("1980-01-13", "1980-02-30", -1), ("", "1980-01-13", -1)],
    "email": [
        ("ann.lee@x.org", "ann.lee@x.org", 5), ("ann.lee@x.org", "ann.lee@y.com", 4), ("ann.lee@x.org", "ann.leea@x.org", 3),
        ("annabel@aaaaaaaaaaaaaaaa.org", "annabell@zzqqzzqqzzqqzz.com", 2), ("bob@x.org", "wilhelmina@x.org", 1), ("bob@x.org", "wilhelmina@y.com", 0),
        ("bob", "wilhelmina", 0), (None, "bob@x.org", -1), ("", "bob@x.org", -1)],
    "phone": [("07700900123", "07700900123", 3), ("07700900123", "07700900124", 2), ("07700900123", "0770090012", 2), ("07700900123", "07700900145", 1),
              ("07700900123", "07700900456", 0), (None, "07700900123", -1)],
    "address": [
        ("1 Long Lane", "1 Long Lane", 4), ("1 Long Lane", "12 Long Lanes", 3), ("1 Long Lane", "123 Long Lanes", 2), ("1 Long Lane", "12345 Long Lanes", 2),
        ("1 Long Lane", "123456 Long Lanes", 1), ("1 Long Lane", "1 Long Lane, Flat B", 1), ("1 Long Lane", "1 Long Lane, Flat 12", 1),
        ("1 Long Lane", "1 Long Lane, Flat 123", 1), ("1 Long Lane", "1 Long Lane, Flat 1234", 0), ("", "1 Long Lane", -1)],
    "postcode": [("YO1 7HH", "YO17HH", 4), ("YO1 7HH", "YO1 7HJ", 3), ("YO1 7HH", "YO1 8HH", 2), ("YO1 7HH", "YO2 7HH", 1), ("YO1 7HH", "LS1 7HH", 0),
                 ("YO1 7HH", "yo1 7HH", 0), (" ", "YO1 7HH", -1)],
    "first_name": [("Ann", "Ann", 4), ("Ann", "Bob", 0), ("", "Ann", -1), (None, "Ann", -1), ("MARTHA", "MARHTA", 3), ("DWAYNE", "DUANE", 1), ("DIXON", "DICKSONX", 1)],
}


def levels(spark, field, pairs):
    records = [(f"{side}{k}", *[v if f == field else None for f in compare.FIELDS]) for k, pair in enumerate(pairs) for side, v in zip("ab", pair)]
    table = spark.createDataFrame(records, "source_record_id string, " + ", ".join(f"{f} string" for f in compare.FIELDS))
    ids = spark.createDataFrame([(f"a{k}", f"b{k}") for k in range(len(pairs))], "id_l string, id_r string")
    found = {r["id_l"]: r["level"] for r in compare.comparison_level(ids, table, field).collect()}
    return [found[f"a{k}"] for k in range(len(pairs))]


@pytest.mark.parametrize("field", CASES)
def test_levels(spark, field):
    got = levels(spark, field, [c[:2] for c in CASES[field]])
    assert [(*c[:2], level) for c, level in zip(CASES[field], got)] == CASES[field]


@pytest.mark.parametrize("field", ["first_name", "last_name"])
def test_name_levels_close_to_each_threshold(spark, field):
    rng, con = random.Random(3), duckdb.connect()
    words = ["".join(rng.choices("abcde", k=rng.randint(3, 14))) for _ in range(900)]
    words += [w[:k] + rng.choice("abcde") + w[k + rng.randint(0, 2):] for w in words for k in (1, len(w) // 2, len(w) - 1)]
    con.execute("create table w as select unnest(?::varchar[]) a, unnest(?::varchar[]) b", [words[:900] * 3 + words[:900], words[900:] + words[:450][::-1] + words[450:900][::-1]])
    sims = con.execute("select distinct a, b, jaro_winkler_similarity(a, b) s from w where a <> b and a <> '' and b <> ''").fetchall()
    near = [next(iter(sorted(((abs(s - t), a, b, s) for a, b, s in sims if (s >= t) == above and abs(s - t) > 1e-9)))) for t in (0.92, 0.88, 0.70) for above in (True, False)]
    assert max(gap for gap, *_ in near) < 0.015
    assert levels(spark, field, [(a, b) for _, a, b, _ in near]) == [3, 2, 2, 1, 1, 0]
