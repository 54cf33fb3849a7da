"""Joins on keys that may hold a large part of all rows.

A key is large if it holds more than a quarter of an even share of the rows for each task.
There are at most four large keys a task, however many rows there are, so their list is
small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEWEST_ROWS = 1000


def parts_of_large_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, parts) of the large keys; ``sizes`` has one row a key with its number of ``rows``."""
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    most = max(FEWEST_ROWS, total // (4 * tasks))
    return F.broadcast(sizes.filter(F.col("rows") > most).select(*keys, F.ceil(F.col("rows") / most).cast("int").alias("parts")))


def part_of(spread: str) -> Column:
    """The part of a row's key that it belongs to, by a hash of the column ``spread``."""
    return F.pmod(F.xxhash64(spread), F.coalesce("parts", F.lit(1))).cast("int")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row a key and the number of ``rows`` with it.

    The rows of a large key are spread over parts, and its group is copied to each."""
    large = parts_of_large_keys(groups, [key])
    left = rows.join(large, key, "left").withColumn("part", part_of(spread)).drop("parts")
    right = groups.join(large, key, "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    return left.join(right, [key, "part"], "left").drop("part")
