"""Session settings and the shared work folder.

Jobs write tables and checkpoints under one shared folder: the session's
``leadflow.warehouse.dir`` when set, else ``<spark.checkpoint.dir>/leadflow``.  On a
cluster ``spark.checkpoint.dir`` names a shared file system (HDFS, S3, ...), which is what
makes written tables and streaming checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC session zone (timestamps are parsed zone-explicitly,
# but date rendering of instants follows the session), adaptive execution for runtime
# coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Lead rows take about 13 times their Parquet size in memory, where tasks sort them.  So
    # tasks read 32 MB of a table or about 64 MB of a shuffle, and sort without spilling.  The
    # initial partition count should be set per cluster to roughly total shuffle bytes / 64 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (all are runtime settings)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def fit_shuffles(spark: SparkSession, path: str) -> None:
    """Size the session's shuffles for jobs over the lead table at ``path``, so that the memory of a
    task stays the same however large the table is.

    Shuffles start with one partition per 8 MB of the table, at least the session's own number;
    adaptive execution merges small ones up to 16 MB.  Projections over all lead columns exceed what
    the JVM compiles as one method, so Spark is told to split these."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    needed = files.getContentSummary(location).getLength() // (8 << 20) + 1
    partitions = max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's table storage
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used and recorded as the
    session's checkpoint folder."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_leadflow_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", d)
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the raw, clean and delivery layers."""
    d = spark.conf.get("leadflow.warehouse.dir", None)
    return d.rstrip("/") if d else checkpoint_dir(spark) + "/leadflow"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the warehouse for one run of a job."""
    return f"{warehouse_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the warehouse and read back.

    For loops that join a table with itself: a checkpoint cuts the lineage too, but keeps the
    planner's size estimate, which every join multiplies until planning stalls.  A stored table
    has the size of its files."""
    folder = fresh_dir(df.sparkSession, "steps")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
