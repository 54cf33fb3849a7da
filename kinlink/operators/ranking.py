"""Distributed ranking without a single-task window.

A window ``ORDER BY`` without ``PARTITION BY`` moves every row into one task.
These helpers rank values instead by range-partitioning the distinct values,
counting per range partition (a handful of numbers, one per partition),
turning the counts into offsets on the driver and adding the offset to a
running count inside each partition.  Equal values share one range partition,
so ties rank equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.session import cut_lineage


#: Rows with one key that a join leaves to a single task.
HOT_ROWS = 1_000_000


def join_spread(rows: DataFrame, table: DataFrame, key: str, sizes: DataFrame, spread: str) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row a key, with hot keys split.

    ``sizes`` has the key and its number of ``rows``.  A key with more than ``HOT_ROWS``
    is cut into parts by a hash of the column ``spread``, and its row of ``table`` is
    copied to each.  No more than one key in ``HOT_ROWS`` rows is hot, so their list is
    small enough to broadcast."""
    hot = F.broadcast(sizes.filter(F.col("rows") > HOT_ROWS).select(
        F.col(key).alias("_hot"), F.ceil(F.col("rows") / HOT_ROWS).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    left = rows.join(hot, F.col(key) == F.col("_hot"), "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts).cast("int"))
    right = table.join(hot, F.col(key) == F.col("_hot"), "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.drop("_hot", "_parts").join(right.drop("_hot", "_parts"), [key, "_part"], "left").drop("_part")


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def weighted_positions(values: DataFrame, key: str, weight: str) -> DataFrame:
    """For distinct ``key`` values with a ``weight``, return (key, before, total, weight).

    ``before`` = sum of weights of strictly smaller keys; ``total`` = sum of all
    weights.  ``values`` must hold each key once.
    """
    spark = values.sparkSession
    ranged = cut_lineage(
        values.select(key, weight)
        .repartitionByRange(_partitions(values), F.col(key))
        .withColumn("_pid", F.spark_partition_id()))
    # one row per range partition: bounded by the partition count, not the data
    sizes = sorted((r["_pid"], r["_w"] or 0) for r in
                   ranged.groupBy("_pid").agg(F.sum(weight).alias("_w")).collect())
    offsets, running = [], 0
    for pid, w in sizes:
        offsets.append((pid, running))
        running += w
    total = running
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    w_in = Window.partitionBy("_pid").orderBy(F.col(key)).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offset_df), "_pid")
            .select(F.col(key),
                    (F.col("_offset") + F.coalesce(F.sum(weight).over(w_in), F.lit(0))).alias("before"),
                    F.lit(total).cast("long").alias("total"), F.col(weight)))


def dense_rank_of(df: DataFrame, key: str, out: str = "dense_rank") -> DataFrame:
    """(key, dense rank from 1 among distinct non-null keys in binary order)."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_one", F.lit(1))
    pos = weighted_positions(distinct, key, "_one")
    return pos.select(key, (F.col("before") + 1).alias(out))


def rank_counts_of(df: DataFrame, key: str) -> DataFrame:
    """(key, smaller, total, rows): rows with a strictly smaller key, all rows and the key's own."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    pos = weighted_positions(counts, key, "_n")
    return pos.select(key, F.col("before").alias("smaller"), "total", F.col("_n").alias("rows"))


def row_index(df: DataFrame, key: str, out: str = "idx") -> DataFrame:
    """Dense 0-based index of the rows of ``df`` in ``key`` order (``key`` unique).

    One range shuffle: rows are range-partitioned and sorted within
    partitions, materialised (so positions are stable), and a row's index is
    its partition's offset plus its position inside the partition, read from
    ``monotonically_increasing_id`` (partition index in the upper bits,
    position in the lower 33 bits).  Only one count per partition reaches
    the driver.
    """
    spark = df.sparkSession
    ranged = cut_lineage(
        df.repartitionByRange(_partitions(df), F.col(key)).sortWithinPartitions(key)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id()))
    sizes = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offset_df), "_pid")
            .withColumn(out, F.col("_offset") + position)
            .drop("_mid", "_pid", "_offset"))
