"""Field standardisers on hand-made odd values."""

from __future__ import annotations

import datetime
import unicodedata

from pyspark.sql import functions as F

from kinlink.functions import standardise as std


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_phone_forms_agree(spark):
    forms = ["07123 456789", "07123456789", "+44 7123 456789", "(07123) 456-789", None, " ", "+447123456789"]
    out = one_column(spark, forms, std.std_phone)
    assert out[:4] == ["07123456789"] * 4
    assert out[4] is None and out[5] is None
    assert out[6] == "07123456789"
    # idempotent
    assert one_column(spark, out[:4], std.std_phone) == out[:4]


def test_postcode(spark):
    out = one_column(spark, ["ls1 4ab", "LS14AB", " ls1\t4Ab ", "", None], std.std_postcode)
    assert out == ["LS14AB", "LS14AB", "LS14AB", None, None]


def test_address_folds_whole_words_only(spark):
    out = one_column(spark, ["12 Park Street", "12 Park St", "3 Streetly Road", "Parkway Drive", "9 street lane"],
                     std.std_address)
    assert out[0] == out[1] == "12 Pk St"
    assert out[2] == "3 Streetly Rd"
    assert out[3] == "Parkway Dr"
    assert out[4] == "9 street lane"  # matching is case-sensitive


def test_name_nfc_case_letters(spark):
    nfd = unicodedata.normalize("NFD", "Anaïs")
    out = one_column(spark, [" Anaïs ", nfd, "ANAÏS", "O'Brien-Smith", "  ", None, "J4ne"], std.std_name)
    assert out[0] == out[1] == out[2] == "anaïs"
    assert out[3] == "obriensmith"
    assert out[4] is None and out[5] is None
    assert out[6] == "jne"


def test_dob_parse_and_swap(spark):
    values = ["1983-02-03", "1983-02-30", "1979-13-01", "unknown", "", "03/02/1983", "1900-01-01",
              "1983-2-3", "1983-05-05", "1983-02-13", " 1983-02-03"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    d, s = std.dob_columns(F.col("v"))
    rows = df.select(d.alias("d"), s.alias("s")).collect()
    assert rows[0] == (datetime.date(1983, 2, 3), datetime.date(1983, 3, 2))
    assert [r.d for r in rows[1:6]] == [None] * 5
    assert rows[6].d == datetime.date(1900, 1, 1) and rows[6].s is None
    assert rows[7].d is None
    assert rows[8].s is None  # day equals month
    assert rows[9].s is None  # day above 12
    assert rows[10].d is None


def test_email_parts(spark):
    df = spark.createDataFrame([(" A.B@Example.ORG ",), ("noat",), ("",), (None,), ("x@y@z",)], "email string")
    rows = std.with_email_parts(df).select("email_std", "email_local", "email_domain").collect()
    assert tuple(rows[0]) == ("a.b@example.org", "a.b", "example.org")
    assert tuple(rows[1]) == ("noat", "noat", None)
    assert tuple(rows[2]) == (None, None, None)
    assert tuple(rows[3]) == (None, None, None)
    assert tuple(rows[4]) == ("x@y@z", "x", "y@z")


def test_nickname_expands_ambiguous(spark):
    recs = spark.createDataFrame([("R1", "Jon"), ("R2", "Jonathan"), ("R3", "")], "source_record_id string, first_name string")
    nick = spark.createDataFrame([("jon", "john"), ("jon", "jonathan"), ("jon", "john")],
                                 "nickname string, canonical_name string")
    rows = sorted(tuple(r) for r in std.std_nickname(recs, nick).collect())
    assert rows == [("R1", "john"), ("R1", "jonathan"), ("R2", "jonathan"), ("R3", None)]
