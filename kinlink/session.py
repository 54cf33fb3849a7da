"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import gc
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the library's plans are written for.  AQE coalesces small shuffle
# partitions and splits skewed join partitions at run time; the session time
# zone is pinned so that extraction days are UTC calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kinlink", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set on
    the SparkContext).  Iterative operators cut their lineage there, so it must
    be a shared, reliable file system on a cluster, where an unset folder is an
    error.  Only in local mode, where everything runs in one process, does an
    unset folder fall back to a fresh temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative operators need a shared "
                "checkpoint folder (set spark.checkpoint.dir on the session)")
        # local mode: driver and executors share one machine, so a private
        # temporary folder is as reliable as the process itself
        configured = tempfile.mkdtemp(prefix="kinlink-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: Folder of each table that ``cut_lineage`` has written in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a parquet table in the shared checkpoint folder
    and continue from that table, with no lineage behind it.

    Survives executor loss: the data lives in the shared folder, not in an
    executor's block manager.  Unlike ``Dataset.checkpoint``, which computes
    its input once to count it and again to save it, the write is one job,
    and later reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/kinlink-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``cut_lineage`` has written and nothing reads any more, and the
    shuffle files of finished steps.

    Takes the very DataFrames that ``cut_lineage`` returned; others are left alone.  Spark
    deletes shuffle files once the driver's garbage collector finds them unused, which on a
    quiet driver can take long, so both collectors are asked to run.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path:
            spark = table.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if tables:
        spark = tables[0].sparkSession
        gc.collect()
        spark.sparkContext._jvm.System.gc()
