"""Structured Streaming: keep the records table current and monitor deliveries.

Both jobs read the feeds as file streams with the declared schemas, keep
their progress and state in a checkpoint folder (so a stop and restart
neither loses nor repeats rows) and write with ``foreachBatch``.  Every write is
idempotent: a micro-batch replayed after a failure replaces its own rows.

A micro-batch writes no more than its own rows.  The records table takes them all in
one rewrite once the delivered files are through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.sources.feeds import (extract_day, PAYROLL_SCHEMA, PRODUCT_SCHEMA, RECORD_COLUMNS, RECORD_TYPES,
                                   split_quarantine, unify_feeds)
from kinlink.sources.tables import current_version, read_table, subfolders, table_exists, write_table


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is; a single file as a
    one-file glob (file streams list folders or globs, not plain files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile() and path and path[-1] not in "]*?}":
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_streams(spark: SparkSession, payroll_path: str, product_path: str,
                      max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both feeds as streams with their declared schemas."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return r
    return (reader(PAYROLL_SCHEMA).parquet(stream_path(spark, payroll_path)),
            reader(PRODUCT_SCHEMA).parquet(stream_path(spark, product_path)))


def _upsert(table_path: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` and add new ones."""
    spark = updates.sparkSession
    if table_exists(spark, table_path):
        old = read_table(spark, table_path)
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = updates
    write_table(merged, table_path)


def keep_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to the log in ``folder``."""
    write_table(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{folder}/batch-{batch_id}")


def read_batches(spark: SparkSession, folder: str, after: int = -1) -> DataFrame | None:
    """The logged rows of all micro-batches with an id above ``after``; None if there are none."""
    batches = [name for name in subfolders(spark, folder) if int(name.removeprefix("batch-")) > after]
    versions = [v for name in batches if (v := current_version(spark, f"{folder}/{name}"))]
    return spark.read.parquet(*versions) if versions else None


def merge_changes(spark: SparkSession, changes_path: str, records_path: str) -> None:
    """Take the logged changes that the records table doesn't have yet into it.

    Each record keeps the id of the batch that changed it last, so the highest one tells how
    far the table has come, also after a stop between the stream and this step."""
    old = read_table(spark, records_path) if table_exists(spark, records_path) else None
    done = old.agg(F.max("batch_id")).first()[0] if old is not None else None
    changes = read_batches(spark, changes_path, after=-1 if done is None else done)
    if changes is None or (old is not None and changes.isEmpty()):
        return
    payload = [c for c in changes.columns if c != "source_record_id"]
    merged = (changes.groupBy("source_record_id").agg(F.max_by(F.struct(*payload), "batch_id").alias("_v"))
              .select("source_record_id", "_v.*"))
    if old is not None:
        merged = old.join(changes.select("source_record_id"), "source_record_id", "left_anti").unionByName(merged)
    write_table(merged, records_path)


def stream_ingest_records(spark: SparkSession, payroll_path: str, product_path: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available feed rows into ``work_dir``/records and return it.

    The current version per source record is a streaming ``max_by``
    aggregation whose state (in the checkpoint) is the latest version seen;
    in update mode each micro-batch emits only the records that changed,
    which are logged in ``work_dir``/changes and merged at the end.  Late rows never
    win over a newer version and exact repeats change nothing, whatever the batch
    boundaries.  Quarantined rows are logged in ``work_dir``/quarantine; ``read_batches``
    reads them.
    """
    payroll, product = read_feed_streams(spark, payroll_path, product_path, max_files_per_trigger)
    rows = unify_feeds(payroll, product)
    payload = [c for c in RECORD_COLUMNS if c != "source_record_id"]
    latest = (rows.filter(F.col("record_type").isin(*RECORD_TYPES))
              .groupBy("source_record_id")
              .agg(F.max_by(F.struct(*payload), F.col("extracted_at")).alias("_v"))
              .select("source_record_id", *[F.col(f"_v.{c}").alias(c) for c in payload]))
    records_path, changes_path = f"{work_dir}/records", f"{work_dir}/changes"

    def keep_changes(batch: DataFrame, batch_id: int) -> None:
        keep_batch(batch.select(*RECORD_COLUMNS), changes_path, batch_id)

    def keep_quarantine(batch: DataFrame, batch_id: int) -> None:
        keep_batch(split_quarantine(batch)[1], f"{work_dir}/quarantine", batch_id)

    q1 = (latest.writeStream.outputMode("update").foreachBatch(keep_changes)
          .option("checkpointLocation", f"{work_dir}/_checkpoints/records")
          .trigger(availableNow=True).start())
    q2 = (rows.writeStream.foreachBatch(keep_quarantine)
          .option("checkpointLocation", f"{work_dir}/_checkpoints/quarantine")
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    merge_changes(spark, changes_path, records_path)
    if not table_exists(spark, records_path):
        return spark.createDataFrame([], rows.schema).select(*RECORD_COLUMNS)
    return read_table(spark, records_path).select(*RECORD_COLUMNS)


def feed_volume_by_day(spark: SparkSession, payroll_path: str, product_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct records per extraction day, feed and subsidiary.

    Two streaming aggregations with state in ``work_dir``: delivered rows are
    a running count per group; distinct records count the (group, id) keys
    that streaming deduplication lets through for the first time.  Both emit
    running totals in update mode, so replays are idempotent.
    """
    payroll, product = read_feed_streams(spark, payroll_path, product_path, max_files_per_trigger)
    tagged = (payroll.select(F.lit("payroll").alias("feed"), "subsidiary", "source_record_id", "extracted_at")
              .unionByName(product.select(F.lit("product").alias("feed"), "subsidiary", "source_record_id",
                                          "extracted_at"))
              .withColumn("extract_day", extract_day(F.col("extracted_at"))))
    keys = ["extract_day", "feed", "subsidiary"]
    delivered = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("delivered_rows"))
    distinct_ids = (tagged.dropDuplicates(keys + ["source_record_id"])
                    .groupBy(*keys).agg(F.count(F.lit(1)).alias("records")))
    rows_path, ids_path = f"{work_dir}/delivered", f"{work_dir}/records"

    def sink(path):
        def upsert(batch: DataFrame, batch_id: int) -> None:
            _upsert(path, batch, keys)
        return upsert

    qs = [delivered.writeStream.outputMode("update").foreachBatch(sink(rows_path))
          .option("checkpointLocation", f"{work_dir}/_checkpoints/delivered")
          .trigger(availableNow=True).start(),
          distinct_ids.writeStream.outputMode("update").foreachBatch(sink(ids_path))
          .option("checkpointLocation", f"{work_dir}/_checkpoints/records")
          .trigger(availableNow=True).start()]
    for q in qs:
        q.awaitTermination()
    if not table_exists(spark, rows_path):
        return spark.createDataFrame([], "extract_day date, feed string, subsidiary string, "
                                         "delivered_rows bigint, records bigint")
    return (read_table(spark, rows_path).join(read_table(spark, ids_path), keys)
            .select(*keys, "delivered_rows", "records"))
