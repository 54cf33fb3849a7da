"""Ids carried from run to run, cleaned linkage fields, kept models and the worth of blocking rules."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from kinlink.operators import blocking, cluster, model
from kinlink.plans import linkage

PERSON = ("source_record_id string, first_name string, last_name string, date_of_birth string, email string, phone string, "
          "address string, city string, postcode string")


def test_persons_keep_their_ids(spark):
    now = {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f", "g": "f", "h": "h", "i": "h"}
    # 2 and 9 meet in a; 4 is split over d, e and f; h is new
    before = {"a": "MP00009", "b": "MP00002", "c": "MP00002", "d": "MP00004", "e": "MP00004", "f": "MP00004", "g": "MP00007"}
    frame = lambda rows, names: spark.createDataFrame([*rows.items()], names)
    got = cluster.keep_person_ids(frame(now, "source_record_id string, cluster_id string"), frame(before, "source_record_id string, master_person_id string"))
    ids = {r["source_record_id"]: r["master_person_id"] for r in got.collect()}
    assert ids == {"a": "MP00002", "b": "MP00002", "c": "MP00002", "d": "MP00004", "e": "MP00010", "f": "MP00007", "g": "MP00007",
                   "h": "MP00011", "i": "MP00011"}
    assert {r["source_record_id"]: r["previous_person_id"] for r in got.collect()} == {k: before.get(k) for k in now}


def test_cleaned_fields_ignore_format(spark):
    rows = [("1", "Ann", "O'Hara", "1980-02-01", "A@x.org", "+44 7700 900", "1 High Street", "York", "yo1 1aa"),
            ("2", " ANN", "OHARA ", "1980-02-01", " a@X.org", "(07700) 900", "1 High St", "York", "YO11AA"), ("3", *[None] * 8)]
    fields = linkage.linkage_fields(spark.createDataFrame(rows, PERSON).withColumns(
        {c: F.lit("x") for c in ("subsidiary", "record_type")}), standardised=True)
    got = {r[0]: tuple(r)[1:] for r in fields.collect()}
    assert fields.columns == linkage.LINK_FIELDS and got["1"] == got["2"] and set(got["3"]) == {None}


def test_models_of_all_runs_are_kept(spark, tmp_path):
    flat = {f: {lv: (1 / (top + 1), 1 / (top + 1)) for lv in range(top + 1)} for f, top in model.MAX_LEVEL.items()}
    path = str(tmp_path / "models")
    for run, prior in (("first", 0.1), ("second", 0.2), ("second", 0.3)):
        kept = linkage.keep_model(spark, model.Model(flat, prior), run, path)
    assert {tuple(r) for r in kept.groupBy("run_id", "prior", "weight").count().collect()} == {("first", 0.1, 0.0, 36), ("second", 0.3, 0.0, 36)}


def test_worth_of_blocking_rules(spark):
    rows = [("1", "Ann", "Lee", "1980-01-01", "a@x", "1", None, None, "P1", 1), ("2", "Ann", "Lee", "1980-01-01", "", "2", None, None, "P1", 1),
            ("3", "Bob", "Lee", None, "a@x", "2", None, None, "P2", 1), ("4", "Ann", "Lee", None, None, None, None, None, None, 2),
            ("5", None, None, None, None, None, None, None, None, 2)]
    df = spark.createDataFrame(rows, PERSON + ", person_index long")
    got = {r["rule"]: r for r in blocking.blocking_coverage(df).collect()}
    true = {(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if a[-1] == b[-1]}
    made = {rule: {tuple(p) for p in blocking.rule_pairs(df, rule).collect()} for rule in blocking.RULE_KEYS}
    made["all"] = set().union(*made.values())
    for rule, pairs in made.items():
        others = [p for k, p in made.items() if k not in (rule, "all")]
        alone = {p for p in pairs & true if sum(p in o for o in others) == (1 if rule == "all" else 0)}
        assert tuple(got[rule])[1:5] == (len(pairs), len(pairs & true), len(alone), len(true - pairs))
        assert got[rule]["recall"] == len(pairs & true) / len(true)
        assert got[rule]["precision"] == (len(pairs & true) / len(pairs) if pairs else None)
    none = {tuple(r)[1:] for r in blocking.blocking_coverage(df.limit(0)).collect()}
    assert none == {(0, 0, 0, 0, None, None)}
