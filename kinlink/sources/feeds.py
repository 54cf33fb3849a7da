"""Feed readers and the current records table.

Two kinds of feed deliver person records: payroll feeds (one row per employee
record version) and banking-product feeds (one row per account record
version).  Rows may be re-delivered exactly, corrected later with a newer
``extracted_at``, or arrive out of time order.  ``ingest_records`` turns both
feeds into one table holding the current version of each source record; that
table is the input of linkage and all analytics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Declared schemas: feeds are read with these, never inferred.
PAYROLL_SCHEMA = T.StructType([
    T.StructField("source_record_id", T.StringType()),
    T.StructField("person_index", T.LongType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("annual_salary", MONEY),
    T.StructField("bonus", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("source_record_id", T.StringType()),
    T.StructField("person_index", T.LongType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

# Column order of the records table.
RECORD_COLUMNS = [
    "source_record_id", "person_index", "subsidiary", "record_type",
    "employee_id", "account_id", "first_name", "last_name", "date_of_birth",
    "email", "phone", "address", "city", "postcode", "annual_salary", "bonus",
    "balance", "currency", "extracted_at",
]

# Record types: payroll plus the four banking products.
PAYROLL = "PAYROLL"
PRODUCT_TYPES = ["CURRENT_ACCOUNT", "SAVINGS_ACCOUNT", "INVESTMENT", "MORTGAGE"]
RECORD_TYPES = [PAYROLL] + PRODUCT_TYPES


def read_payroll(spark: SparkSession, path: str) -> DataFrame:
    """Read a payroll feed with its declared schema."""
    return spark.read.schema(PAYROLL_SCHEMA).parquet(path)


def read_product(spark: SparkSession, path: str) -> DataFrame:
    """Read a product feed with its declared schema."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(path)


def read_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read ``payroll_feed`` and ``product_feed`` from a folder of tables."""
    return (read_payroll(spark, f"{base_dir}/payroll_feed.parquet"),
            read_product(spark, f"{base_dir}/product_feed.parquet"))


def normalised_record_type(raw: Column) -> Column:
    """Record type as delivered, without white space around it and upper-cased."""
    return F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))


def unify_feeds(payroll: DataFrame, product: DataFrame) -> DataFrame:
    """Union both feeds into the records column layout.

    Payroll rows get record_type PAYROLL; the columns a feed lacks are null.
    Product record types are trimmed and upper-cased.
    """
    pay = payroll.withColumn("record_type", F.lit(PAYROLL))
    prod = product.withColumn("record_type", normalised_record_type(F.col("record_type")))
    both = pay.unionByName(prod, allowMissingColumns=True)
    return both.select(*RECORD_COLUMNS)


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unified rows into (known record types, quarantined rows with reason)."""
    known = F.col("record_type").isin(*RECORD_TYPES)
    kept = rows.filter(known)
    quarantined = (rows.filter(~known | F.col("record_type").isNull())
                   .withColumn("quarantine_reason", F.lit("unknown_record_type")))
    return kept, quarantined


def extract_day(extracted_at: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(extracted_at) / 86_400_000_000).cast("int"))


def quarantine_report(payroll: DataFrame, product: DataFrame) -> DataFrame:
    """The feed rows that ingest holds back, as delivered, so that their sources can
    correct them.  Repeats of a row are one row with their number in ``copies``.

    Payroll rows carry no type of their own and always pass.
    """
    kind = normalised_record_type(F.col("record_type"))
    held = product.filter(kind.isNull() | ~kind.isin(*PRODUCT_TYPES, PAYROLL))
    rows = held.groupBy(*product.columns).agg(F.count(F.lit(1)).alias("copies"))
    return rows.select(F.lit("product").alias("feed"), extract_day(F.col("extracted_at")).alias("delivery_date"), "source_record_id",
                       "extracted_at", "subsidiary", "account_id", "record_type", F.lit("unknown_record_type").alias("reason"), "copies")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Keep, per source_record_id, the row with the latest extracted_at.

    Rows equal in (source_record_id, extracted_at) are exact copies, so any of
    them may win.  ``max_by`` aggregates map-side first, so a record delivered
    many times costs one partial row per task before the shuffle.
    """
    payload = [c for c in rows.columns if c != "source_record_id"]
    best = (rows.groupBy("source_record_id")
            .agg(F.max_by(F.struct(*payload), F.col("extracted_at")).alias("_v")))
    return best.select("source_record_id", *[F.col(f"_v.{c}").alias(c) for c in payload])


def ingest_records_with_quarantine(payroll: DataFrame, product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (records, quarantine) from the two feeds."""
    kept, quarantined = split_quarantine(unify_feeds(payroll, product))
    return latest_versions(kept).select(*RECORD_COLUMNS), quarantined


def ingest_records(payroll: DataFrame, product: DataFrame) -> DataFrame:
    """Current version of each source record with a known record type."""
    return ingest_records_with_quarantine(payroll, product)[0]


def load_records(spark: SparkSession, base_dir: str, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Read both feeds from ``base_dir`` and ingest them; other than ``columns`` are not shuffled."""
    kept, _ = split_quarantine(unify_feeds(*read_feeds(spark, base_dir)))
    return latest_versions(kept.select(*dict.fromkeys([*columns, "extracted_at"]))).select(*columns)


def linkage_pool(records: DataFrame) -> DataFrame:
    """Identity columns that linkage reads; payload and truth columns left out."""
    return records.select("source_record_id", "subsidiary", "first_name", "last_name",
                          "date_of_birth", "email", "phone", "address", "city", "postcode")


def merge_with_quarantine(table: DataFrame, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert delivered feed rows (records layout) into a records table.

    Returns (merged records, quarantine).  Delivery rows with an unknown record
    type go to quarantine; per source_record_id the latest extracted_at among the
    table row and the delivered rows wins.  Ids only in the table pass through
    unchanged.
    """
    delivered = delivery.withColumn("record_type", normalised_record_type(F.col("record_type")))
    delivered, quarantined = split_quarantine(delivered.select(*RECORD_COLUMNS))
    merged = latest_versions(table.select(*RECORD_COLUMNS).unionByName(delivered)).select(*RECORD_COLUMNS)
    return merged, quarantined


def merge_feed_updates(table: DataFrame, delivery: DataFrame) -> DataFrame:
    """The merged records of ``merge_with_quarantine``."""
    return merge_with_quarantine(table, delivery)[0]


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def record_change_log(payroll: DataFrame, product: DataFrame) -> DataFrame:
    """Per re-delivered source record: versions, first/last extraction, changed fields.

    Versions are distinct rows.  Changed fields compare the earliest and the
    latest version column by column (null equals null), in the feed's column
    order, ``extracted_at`` left out.
    """
    def per_feed(feed: DataFrame) -> DataFrame:
        cols = [c for c in feed.columns if c not in ("source_record_id", "extracted_at")]
        versions = feed.distinct()
        agg = (versions.groupBy("source_record_id")
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.min("extracted_at").alias("first_extracted_at"),
                    F.max("extracted_at").alias("last_extracted_at"),
                    F.min_by(F.struct(*cols), "extracted_at").alias("_first"),
                    F.max_by(F.struct(*cols), "extracted_at").alias("_last"))
               .filter(F.col("versions") >= 2))
        changed = F.filter(
            F.array(*[F.when(_null_safe_differs(F.col(f"_first.{c}"), F.col(f"_last.{c}")), F.lit(c))
                      for c in cols]),
            lambda x: x.isNotNull())
        return agg.select("source_record_id", "versions", "first_extracted_at",
                          "last_extracted_at", changed.alias("changed_fields"))

    return per_feed(payroll).unionByName(per_feed(product))


DOB_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parsed_dob(raw: Column) -> Column:
    """Date of a yyyy-MM-dd text naming a real calendar date, else null."""
    return F.when(raw.rlike(DOB_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def feed_validation_report(payroll: DataFrame, product: DataFrame) -> DataFrame:
    """Count failing rows per feed, subsidiary and validation check.

    Every check is counted independently over all delivered rows of a feed.
    One pass per feed: a row-level flag per check, then the per-id context
    (copies, latest extraction) from window-free aggregates.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    def per_feed(feed: DataFrame, name: str, amount: str, type_check: Column | None) -> DataFrame:
        cols = feed.columns
        # copies of one row: group the exact row, then flag copies beyond the first
        grouped = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        latest = grouped.groupBy("source_record_id").agg(F.max("extracted_at").alias("_latest"))
        rows = grouped.join(latest, "source_record_id")
        checks = {
            "repeated_row": F.col("_copies") - 1,
            "superseded_version": F.when(F.col("extracted_at") < F.col("_latest"), 1).otherwise(0),
            "unparsable_dob": F.when(parsed_dob(F.col("date_of_birth")).isNull(), F.col("_copies")).otherwise(0),
            "missing_amount": F.when(F.col(amount).isNull(), F.col("_copies")).otherwise(0),
            "missing_contact": F.when(blank("email") & blank("phone") & blank("address"),
                                      F.col("_copies")).otherwise(0),
        }
        if type_check is not None:
            checks["unknown_record_type"] = F.when(type_check, F.col("_copies")).otherwise(0)
        sums = rows.groupBy("subsidiary").agg(*[F.sum(v).alias(k) for k, v in checks.items()])
        stack = ", ".join(f"'{k}', `{k}`" for k in checks)
        long = sums.select("subsidiary", F.expr(f"stack({len(checks)}, {stack}) as (check_name, failing_rows)"))
        return (long.filter(F.col("failing_rows") > 0)
                .select(F.lit(name).alias("feed"), "subsidiary", "check_name",
                        F.col("failing_rows").cast("bigint").alias("failing_rows")))

    unknown = ~normalised_record_type(F.col("record_type")).isin(*PRODUCT_TYPES) | F.col("record_type").isNull()
    return (per_feed(payroll, "payroll", "annual_salary", None)
            .unionByName(per_feed(product, "product", "balance", unknown)))
