"""Ingest laws, merges, streaming, tables, profiles, exports and end-to-end linkage."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from kinlink.operators import dossier, profile
from kinlink.plans import jobs
from kinlink.plans.linkage import link_records
from kinlink.sources import feeds
from kinlink.sources.tables import read_table, write_table
from kinlink.streaming import ingest as streaming

SPLIT = "2026-04-01 00:00:00"


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_ignores_order_and_repeats(spark, small_dir):
    payroll, product = feeds.read_feeds(spark, small_dir)
    base = sorted_rows(feeds.ingest_records(payroll, product))
    shuffled = feeds.ingest_records(payroll.union(payroll).orderBy(F.rand(3)).repartition(5),
                                    product.union(product.limit(50)).orderBy(F.rand(4)))
    assert sorted_rows(shuffled) == base
    ids = [r[0] for r in base]
    assert len(ids) == len(set(ids))


def test_quarantine_keeps_unknown_types(spark):
    ts = datetime.datetime(2026, 2, 1)
    prod = spark.createDataFrame(
        [("P1", 1, "S", " credit_card ", "A1", "A", "B", "1980-01-01", None, None, None, None, None, None, "GBP", ts),
         ("P2", 2, "S", "savings_account ", "A2", "A", "B", "1980-01-01", None, None, None, None, None, None, "GBP",
          ts)], feeds.PRODUCT_SCHEMA)
    pay = spark.createDataFrame([], feeds.PAYROLL_SCHEMA)
    recs, quarantine = feeds.ingest_records_with_quarantine(pay, prod)
    assert [r.record_type for r in recs.collect()] == ["SAVINGS_ACCOUNT"]
    assert [(r.source_record_id, r.quarantine_reason) for r in quarantine.collect()] == [("P1", "unknown_record_type")]


def test_merge_of_split_delivery_equals_full_ingest(spark, small_dir):
    payroll, product = feeds.read_feeds(spark, small_dir)
    early = F.col("extracted_at") < F.lit(SPLIT).cast("timestamp")
    table = feeds.ingest_records(payroll.filter(early), product.filter(early))
    delivery = feeds.unify_feeds(payroll.filter(~early), product.filter(~early))
    merged = feeds.merge_feed_updates(table, delivery)
    assert sorted_rows(merged) == sorted_rows(feeds.ingest_records(payroll, product))


def test_streaming_equals_batch_across_restarts(spark, small_dir, tmp_path):
    # deliver the feeds in three files each, run, stop, add the rest, run again
    payroll, product = feeds.read_feeds(spark, small_dir)
    pdir, qdir = tmp_path / "payroll", tmp_path / "product"
    ordered_p = payroll.withColumn("_part", F.pmod(F.xxhash64("source_record_id"), F.lit(3)))
    ordered_q = product.withColumn("_part", F.pmod(F.xxhash64("source_record_id", "extracted_at"), F.lit(3)))
    for part in range(2):
        ordered_p.filter(F.col("_part") == part).drop("_part").write.parquet(str(pdir / f"batch{part}"))
        ordered_q.filter(F.col("_part") == part).drop("_part").write.parquet(str(qdir / f"batch{part}"))
    work = str(tmp_path / "work")
    glob_p, glob_q = str(pdir / "*" / "*.parquet"), str(qdir / "*" / "*.parquet")
    streaming.stream_ingest_records(spark, glob_p, glob_q, work, max_files_per_trigger=1)
    ordered_p.filter(F.col("_part") == 2).drop("_part").write.parquet(str(pdir / "batch2"))
    ordered_q.filter(F.col("_part") == 2).drop("_part").write.parquet(str(qdir / "batch2"))
    final = streaming.stream_ingest_records(spark, glob_p, glob_q, work, max_files_per_trigger=2)
    assert sorted_rows(final) == sorted_rows(feeds.ingest_records(payroll, product))
    held = streaming.read_batches(spark, f"{work}/quarantine")
    assert held.count() == feeds.ingest_records_with_quarantine(payroll, product)[1].count()
    vol = streaming.feed_volume_by_day(spark, glob_p, glob_q, str(tmp_path / "vol"))
    total = vol.agg(F.sum("delivered_rows")).first()[0]
    assert total == payroll.count() + product.count()


def test_logged_changes_merge_once_and_in_order(spark, tmp_path):
    log, table = str(tmp_path / "changes"), str(tmp_path / "records")
    change = lambda *rows: spark.createDataFrame(rows, "source_record_id string, city string")
    held = lambda: sorted(tuple(r) for r in read_table(spark, table).collect())
    streaming.merge_changes(spark, log, table)
    streaming.keep_batch(change(("a", "old"), ("b", "old")), log, 2)
    streaming.merge_changes(spark, log, table)
    # a stop before the merge leaves two batches, one of them written twice
    streaming.keep_batch(change(("a", "newer")), log, 9)
    streaming.keep_batch(change(("a", "newer")), log, 9)
    streaming.keep_batch(change(("a", "newest"), ("c", "new")), log, 10)
    for _ in range(2):
        streaming.merge_changes(spark, log, table)
        assert held() == [("a", "newest", 10), ("b", "old", 2), ("c", "new", 10)]
    assert len([p for p in os.listdir(table) if p.startswith("v-")]) == 2


def test_table_versions_switch_atomically(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    first = sorted(r.id for r in read_table(spark, path).collect())
    write_table(spark.range(5, 7), path)
    assert first == [0, 1, 2]
    assert sorted(r.id for r in read_table(spark, path).collect()) == [5, 6]


def _person_clusters(r):
    # one cluster per true person, numbered in person order: a simple stand-in
    return r.select("source_record_id",
                    F.format_string("MP%05d", F.col("person_index") + 1).alias("master_person_id"),
                    F.lit(0.9).alias("match_probability"))


def test_profiles_against_pandas(spark, small_dir):
    r = jobs.records(spark, small_dir)
    c = _person_clusters(r)
    v = profile.build_wealth_profiles(r, c).toPandas().set_index("master_person_id")
    pdf = r.toPandas()
    pdf["mp"] = pdf["person_index"].map(lambda i: f"MP{i + 1:05d}")
    for mp, g in pdf.groupby("mp"):
        sal = g.loc[g.record_type == "PAYROLL", "annual_salary"].dropna()
        want_salary = float(sum(sal) / len(sal)) if len(sal) else 0.0
        sums = {t: float(sum(g.loc[g.record_type == t, "balance"].dropna()))
                for t in ["CURRENT_ACCOUNT", "SAVINGS_ACCOUNT", "INVESTMENT", "MORTGAGE"]}
        row = v.loc[mp]
        assert abs(row.salary - want_salary) < 1e-4
        assert abs(row.net_wealth - (sums["CURRENT_ACCOUNT"] + sums["SAVINGS_ACCOUNT"] + sums["INVESTMENT"]
                                     - sums["MORTGAGE"])) < 1e-6
        variants = g.groupby(["first_name", "last_name"]).size().reset_index(name="n")

        def mixed(s):
            return s != s.upper() and s != s.lower()

        variants["key"] = variants.apply(lambda x: (-len(x.first_name), 0 if mixed(x.first_name) else 1,
                                                    0 if mixed(x.last_name) else 1, -x.n, x.first_name,
                                                    x.last_name), axis=1)
        best = min(variants.itertuples(), key=lambda x: x.key)
        assert row["name"] == f"{best.first_name} {best.last_name}"


def test_dossiers_of_chosen_people(spark, small_dir):
    r = jobs.records(spark, small_dir).orderBy("source_record_id").limit(60)
    linked = profile.linked_records(r, _person_clusters(r))
    v = profile.wealth_profiles(linked)
    chosen = dossier.showcase(linked)
    some = dossier.build_dossiers(v, linked, chosen).collect()
    scores = {x[0]: x[1] for x in dossier.wealth_score(v).collect()}
    assert len(some) == 1 and some[0].master_person_id == chosen.first()[0]
    assert some[0].wealth_score == scores[some[0].master_person_id] and len(some[0].records) == chosen.first()[1]
