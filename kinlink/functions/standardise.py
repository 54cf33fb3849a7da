"""Field standardisers: column expressions that undo formatting noise.

Source systems write the same phone, postcode, address, name, date or e-mail
in different ways.  Each cleaner is a Spark column expression (JVM-side,
inside whole-stage codegen), except Unicode NFC normalisation, which Spark
SQL lacks and which runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from kinlink.sources.feeds import parsed_dob

# Street-type words and their short forms.
STREET_TYPES = [
    ("Street", "St"), ("Road", "Rd"), ("Avenue", "Ave"), ("Lane", "Ln"), ("Drive", "Dr"),
    ("Court", "Ct"), ("Place", "Pl"), ("Square", "Sq"), ("Crescent", "Cres"), ("Gardens", "Gdns"),
    ("Close", "Cl"), ("Terrace", "Ter"), ("Grove", "Gr"), ("Park", "Pk"),
]


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def strip_ws(c: Column) -> Column:
    """Leading and trailing white space removed (not only the space character)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def std_phone(phone: Column) -> Column:
    """Drop spaces, brackets and dashes; a leading +44 becomes 0; empty is null."""
    stripped = F.translate(phone, " ()-", "")
    national = F.when(stripped.startswith("+44"), F.concat(F.lit("0"), F.substring(stripped, 4, 1 << 30))) \
        .otherwise(stripped)
    return _empty_to_null(national)


def std_postcode(postcode: Column) -> Column:
    """All white space removed, upper case; empty is null."""
    return _empty_to_null(F.upper(F.regexp_replace(postcode, r"\s", "")))


def std_address(address: Column) -> Column:
    """Whole street-type words folded to their short forms (case-sensitive)."""
    out = address
    for long_form, short_form in STREET_TYPES:
        out = F.regexp_replace(out, rf"(?<![\p{{L}}]){long_form}(?![\p{{L}}])", short_form)
    return out


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (nulls kept)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def std_name(name: Column) -> Column:
    """NFC, lower case, Unicode letters only; empty is null."""
    return _empty_to_null(F.regexp_replace(F.lower(nfc(name)), r"[^\p{L}]", ""))


def dob_columns(dob: Column) -> tuple[Column, Column]:
    """(dob_date, dob_swapped): parsed date and its day/month-swapped alternative."""
    d = parsed_dob(dob)
    swapped = F.when(d.isNotNull() & (F.dayofmonth(d) <= 12) & (F.dayofmonth(d) != F.month(d)),
                     F.make_date(F.year(d), F.dayofmonth(d), F.month(d)))
    return d, swapped


def with_email_parts(df: DataFrame, column: str = "email") -> DataFrame:
    """Add email_std, email_local and email_domain for ``column``."""
    e = _empty_to_null(F.lower(strip_ws(F.col(column))))
    df = df.withColumn("email_std", e)
    at = F.instr(F.col("email_std"), "@")
    return (df.withColumn("email_local", F.when(at > 0, F.substring_index("email_std", "@", 1))
                          .otherwise(F.col("email_std")))
            .withColumn("email_domain", F.when(at > 0, F.expr("substr(email_std, instr(email_std, '@') + 1)"))))


def standardise_city(city: Column) -> Column:
    """Trimmed, white-space runs collapsed to one space; empty is null."""
    return _empty_to_null(strip_ws(F.regexp_replace(city, r"\s+", " ")))


def standardise_records(records: DataFrame) -> DataFrame:
    """Cleaned linkage pool: every identity field standardised in one pass."""
    dob_date, _ = dob_columns(F.col("date_of_birth"))
    out = records.select(
        "source_record_id", "subsidiary", "record_type",
        std_name(F.col("first_name")).alias("first_name_std"),
        std_name(F.col("last_name")).alias("last_name_std"),
        dob_date.alias("dob_date"), "email",
        std_phone(F.col("phone")).alias("phone_std"),
        std_address(F.col("address")).alias("address_std"),
        standardise_city(F.col("city")).alias("city"),
        std_postcode(F.col("postcode")).alias("postcode_std"))
    out = with_email_parts(out)
    return out.select("source_record_id", "subsidiary", "record_type", "first_name_std", "last_name_std",
                      "dob_date", "email_std", "phone_std", "address_std", "city", "postcode_std")


def std_nickname(records: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Canonical first names: one row per candidate for a known nickname.

    The dictionary is small and fixed; it is deduplicated and broadcast
    after a size check.
    """
    names = records.select("source_record_id", std_name(F.col("first_name")).alias("n"))
    dictionary = nicknames.select(F.col("nickname").alias("n"), "canonical_name").distinct()
    if dictionary.count() <= 1_000_000:
        dictionary = F.broadcast(dictionary)
    joined = names.join(dictionary, "n", "left")
    return joined.select("source_record_id",
                         F.coalesce("canonical_name", "n").alias("first_name_canonical"))


def null_profile(records: DataFrame) -> DataFrame:
    """Missing identity values per subsidiary and field (null or blank)."""
    fields = ["first_name", "last_name", "date_of_birth", "email", "phone", "address", "city", "postcode"]
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in fields:
        aggs.append(F.sum(F.when(F.col(f).isNull() | (strip_ws(F.col(f)) == ""), 1).otherwise(0)).alias(f))
    per = records.groupBy("subsidiary").agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}`" for f in fields)
    long = per.select("subsidiary", "records", F.expr(f"stack({len(fields)}, {stack}) as (field, missing)"))
    return long.select("subsidiary", "field", "records", F.col("missing").cast("bigint").alias("missing"),
                       (F.col("missing") / F.col("records")).alias("missing_share"))
