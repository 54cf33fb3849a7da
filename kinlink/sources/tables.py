"""Stage tables with atomic replacement.

A table is a folder holding immutable versions (``v-<id>/`` parquet folders)
and a small ``_CURRENT`` file naming the live version.  A writer writes a new
version completely, then replaces ``_CURRENT`` by a rename, so a reader sees
either the old or the new table, never a mix.  Older versions are left for
readers still using them.  File operations go through Hadoop's FileSystem
API, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm, fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it doesn't exist."""
    _, fs, hpath = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the live version of a table, or None when never written."""
    name = read_text(spark, f"{table_path}/_CURRENT")
    return f"{table_path}/{name}" if name else None


def write_table(df: DataFrame, table_path: str, fmt: str = "parquet",
                options: dict | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and make it current atomically.

    Returns the folder of the new version.  Nothing is deleted: the previous
    version stays in place for readers that still hold it.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{table_path}/{version}")
    tmp = f"{table_path}/_CURRENT.{uuid.uuid4().hex}.tmp"
    write_text(spark, tmp, version)
    jvm, fs, _ = _fs(spark, table_path)
    target = jvm.org.apache.hadoop.fs.Path(f"{table_path}/_CURRENT")
    src = jvm.org.apache.hadoop.fs.Path(tmp)
    # rename over the pointer: FileContext supports an overwriting rename
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if o.toString() == "OVERWRITE"][0]
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(src, target, arr)
    return f"{table_path}/{version}"


def read_table(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Read the live version of a table."""
    folder = current_version(spark, table_path)
    if folder is None:
        raise FileNotFoundError(f"table {table_path} has no current version")
    return spark.read.format(fmt).load(folder)


def replace_table(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the table's new version and return the stored rows."""
    return df.sparkSession.read.parquet(write_table(df, table_path))


def table_exists(spark: SparkSession, table_path: str) -> bool:
    return current_version(spark, table_path) is not None
