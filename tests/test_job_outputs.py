"""What jobs keep beside their result, and values of the detail operators."""

from __future__ import annotations

import csv
import glob
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from kinlink.operators import dossier, model, profile
from kinlink.plans import jobs
from kinlink.sources import feeds
from kinlink.sources.tables import read_table


@pytest.fixture(scope="module")
def linked(spark):
    """Three made-up persons; names hold quotes, line breaks and backslashes."""
    rows = [("R1", "MP00001", 0.9, 'Ann "Nan"', "O'Hara", "PAYROLL", "North", 10.0, None),
            ("R2", "MP00001", 0.9, "Ann\nMarie", "O'Hara", "MORTGAGE", "South", None, 5.0),
            ("R3", "MP00002", 1.0, "Back\\slash", "100%_x", "SAVINGS_ACCOUNT", "North", None, 7.0),
            ("R4", "MP00003", 1.0, "Li", "\\", "CURRENT_ACCOUNT", "South", None, -1.0)]
    return spark.createDataFrame(
        rows, "source_record_id string, master_person_id string, match_probability double, first_name string, last_name string, "
              "record_type string, subsidiary string, annual_salary double, balance double")


def test_ingest_keeps_records_and_quarantine(spark, small_dir, tmp_path):
    out = str(tmp_path)
    got = jobs.ingest_records(spark, small_dir, out)
    assert sorted(got.collect(), key=str) == sorted(read_table(spark, f"{out}/records").collect(), key=str)
    quarantined = read_table(spark, f"{out}/quarantine")
    assert {r[0] for r in quarantined.select("quarantine_reason").distinct().collect()} <= {"unknown_record_type"}
    assert quarantined.filter(F.col("record_type").isin(*feeds.RECORD_TYPES)).count() == 0
    rows = feeds.unify_feeds(*feeds.read_feeds(spark, small_dir))
    merged = jobs.apply_delivery(got.limit(0), rows, out)
    assert merged.count() == got.count() == read_table(spark, f"{out}/records").count()
    assert read_table(spark, f"{out}/delivery_quarantine").count() == quarantined.count()


def test_linkage_keeps_its_tables(spark, small_dir, tmp_path):
    out = str(tmp_path)
    clusters = jobs.link_records(spark, small_dir, out)
    assert read_table(spark, f"{out}/clusters").count() == clusters.count()
    assert read_table(spark, f"{out}/predictions").filter("match_probability < 0.05").count() == 0
    assert read_table(spark, f"{out}/linkage_summary").count() > 0
    prior = jobs.prior_estimate(spark, small_dir).first()["prior"]
    assert {r["prior"] for r in read_table(spark, f"{out}/model").collect()} == {prior}
    records = jobs.records(spark, small_dir)
    profiles = jobs.store_wealth_profiles(records, clusters, out)
    assert profiles.count() == read_table(spark, f"{out}/wealth_profiles").count() == clusters.select("master_person_id").distinct().count()
    jobs.candidate_pairs(spark, small_dir, out)
    assert read_table(spark, f"{out}/block_report").count() == 6


def test_record_type_is_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\tmortgage \r\n",), ("mort gage",), (None,)], "t string")
    assert [r[0] for r in df.select(feeds.normalised_record_type(F.col("t"))).collect()] == ["MORTGAGE", "MORT GAGE", None]


def test_quarantine_report_counts_every_row_held_back(spark, small_dir):
    payroll, product = feeds.read_feeds(spark, small_dir)
    one = product.limit(1)
    odd = [one.withColumn("record_type", F.lit(t).cast("string")) for t in ("\tmortgage ", "Loan ", "Loan ", None)]
    rows = odd[0].union(odd[1]).union(odd[2]).union(odd[3])
    got = {(r["record_type"], r["copies"]) for r in feeds.quarantine_report(payroll, rows).collect()}
    assert got == {("Loan ", 2), (None, 1)}
    held = feeds.ingest_records_with_quarantine(payroll, product)[1].count()
    assert (feeds.quarantine_report(payroll, product).agg(F.sum("copies")).first()[0] or 0) == held


def test_step_with_impossible_levels(spark):
    params = {f: {lv: (0.0 if lv == 0 else 1.0 / top, 1.0 / (top + 1)) for lv in range(top + 1)} for f, top in model.MAX_LEVEL.items()}
    table = model.Model(params, 0.5).to_df(spark)
    top, none = [*model.MAX_LEVEL.values()], [0] * len(model.FIELDS)
    patterns = spark.createDataFrame([(1, *top, 10), (1, *none, 30)],
                                     "session int, " + ", ".join(f"{c} int" for c in model.LEVEL_COLUMNS) + ", pairs long")
    once = model.em_step(patterns, table, 0.5)
    # the all-zero pattern is impossible for matches, the top one stays likely
    odds = math.prod((1 / n) / (1 / (n + 1)) for n in top)
    assert once.first()["prior"] == pytest.approx(10 * odds / (1 + odds) / 40)
    again = model.em_step(patterns, once.drop("prior"), once.first()["prior"]).collect()
    assert all(0 <= r["m"] <= 1 for r in again)
    assert model.prior_weight(0.0) == -math.inf and model.prior_weight(1.0) == math.inf


def test_name_variants_of_hot_persons(spark, linked, monkeypatch):
    usual = sorted(map(tuple, profile.name_variants(linked).collect()))
    monkeypatch.setattr(dossier, "HOT_GROUP_ROWS", 1)
    assert sorted(map(tuple, profile.name_variants(linked).collect())) == usual


@pytest.mark.parametrize("net, tier", [
    (-0.01, ("Negative Equity", None, 0.0)), (0.0, ("Mass Market", 0.0, 1e5)), (99_999.99, ("Mass Market", 0.0, 1e5)),
    (1e5, ("Affluent", 1e5, 5e5)), (5e5, ("High Net Worth", 5e5, 2e6)), (2e6, ("Ultra High Net Worth", 2e6, None))])
def test_tier_bounds(spark, net, tier):
    profiles = spark.createDataFrame([("MP00001", net)], "master_person_id string, net_wealth double")
    assert tuple(dossier.wealth_tier(profiles).first())[2:] == tier


@pytest.fixture(scope="module")
def people(spark):
    """Made-up linked records: a person with ties, one without payroll records."""
    rows = [("R3", "A", 0.5, "Ann", "PAYROLL", "South", "Leeds", "L1", "a@x"), ("R2", "A", 0.6, "ANN", "PAYROLL", "North", "York", "Y1", ""),
            ("R1", "A", 1.0, "Nan", "MORTGAGE", "East", "Bath", "B1", "a@x"), ("R4", "B", 0.7, "Bo", "SAVINGS_ACCOUNT", "East", "Bath", None, "b@x"),
            ("R5", "C", 0.9, "Cy", "PAYROLL", "East", "", "C1", "c@x"), ("R6", "C", 0.9, "Cy", "PAYROLL", "East", None, "C2", "C@x"),
            ("R7", "C", 0.9, "Cy", "PAYROLL", "West", "Ely", "C2", None)]
    df = spark.createDataFrame(rows, "source_record_id string, master_person_id string, match_probability double, first_name string, "
                                     "record_type string, subsidiary string, city string, postcode string, email string")
    return df.withColumns({c: F.lit(None).cast("string") for c in ("phone", "address", "date_of_birth", "last_name")})


def test_primary_location(people):
    # A: one record each, North comes before South; C: the postcode that comes twice
    got = {tuple(r) for r in dossier.primary_location(people).collect()}
    assert got == {("A", "York", "Y1"), ("B", None, None), ("C", "Ely", "C2")}


def test_provenance(people):
    got = {r[0]: tuple(r)[1:] for r in dossier.provenance(people).collect()}
    assert got == {"A": (2, ["North", "South"], 0.7), "B": (0, [], 0.7), "C": (3, ["East", "West"], 0.9)}


def test_field_agreement(people):
    got = {(r["master_person_id"], r["field"]): (r["field_order"], r["is_consistent"], r["distinct_values"])
           for r in dossier.field_agreement(people).collect()}
    assert len(got) == 18
    assert got["A", "email"] == (1, True, ["a@x"]) and got["C", "email"] == (1, False, ["C@x", "c@x"])
    assert got["B", "postcode"] == (4, True, []) and got["A", "last_name"] == (6, True, [])


def test_showcase_and_its_fallback(people):
    assert tuple(dossier.showcase(people).first()) == ("A", 3, 2, False)
    assert tuple(dossier.showcase(people.filter("source_record_id != 'R1'")).first()) == ("C", 3, 1, True)
    assert dossier.showcase(people.limit(0)).collect() == []


def test_asset_share(spark):
    rows = [("A", 1.0, 1.0, 1.0), ("B", 0.0, 0.0, 0.0), ("C", 1.0, 199.0, 0.0), ("D", -5.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "master_person_id string, cash double, savings double, investments double")
    assert [tuple(r) for r in dossier.asset_share(df).orderBy("master_person_id").collect()] == [
        ("A", 33, 33, 33), ("B", 0, 0, 0), ("C", 1, 100, 0), ("D", 0, 0, 0)]


def test_day_of_a_delivery_is_utc(spark):
    late = datetime(2026, 3, 1, 23, 59, 59, 999999, tzinfo=timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(int(late.timestamp()) * 1_000_000 + 999_999,)], "t long").select(F.timestamp_micros("t").alias("t"))
    from kinlink.streaming.ingest import extract_day
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(extract_day(F.col("t"))).first()[0]) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
