"""Review verdicts on persons, by hand-worked cases made up for this test."""

from __future__ import annotations

from kinlink.operators import review

PERSONS = {"a": "MP00001", "b": "MP00001", "c": "MP00001", "d": "MP00002", "e": "MP00002", "f": "MP00003", "g": "MP00004", "h": "MP00004"}


def persons(df):
    return {r["source_record_id"]: r["master_person_id"] for r in df.collect()}


def test_verdicts_split_and_join(spark, tmp_path):
    clusters = spark.createDataFrame([*PERSONS.items()], "source_record_id string, master_person_id string")
    # c leaves its person, d and e join f, g and h part; z is no known record
    verdicts = spark.createDataFrame([("c", 7), ("d", 8), ("e", 8), ("f", 8), ("g", 9), ("h", 10), ("z", 8), ("a", None)], "source_record_id string, verdict long")
    want = PERSONS | {"c": "MP00005", "f": "MP00002", "h": "MP00006"}
    got = review.review(clusters, verdicts, str(tmp_path))
    assert persons(got) == want
    assert {r["source_record_id"] for r in got.filter("reviewed").collect()} == set("cdefgh")
    assert {r["source_record_id"]: r["previous_person_id"] for r in got.collect()} == PERSONS
    # the kept verdicts apply again, and change nothing
    again = review.review(got.select("source_record_id", "master_person_id"), verdicts.limit(0), str(tmp_path))
    assert persons(again) == want
    # a later linkage run gets the same verdicts
    apart = spark.createDataFrame([(k, f"MP0001{n}") for n, k in enumerate(PERSONS)], "source_record_id string, master_person_id string")
    groups = persons(review.review(apart, verdicts.limit(0), str(tmp_path)))
    assert groups["d"] == groups["e"] == groups["f"] == "MP00013" and len(set(groups.values())) == 6
