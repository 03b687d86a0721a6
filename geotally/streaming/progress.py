"""Idempotent micro-batch output and progress markers.

A micro-batch may run more than once: a restart replays the batch that was in
flight.  Its outputs are therefore written into a partition named by the batch
id with dynamic partition overwrite, so a replay replaces rather than adds, and
a finished batch leaves an empty marker file named by its id.  Batches run one
after another, so the latest marker tells which output is complete.  Markers
are created and listed through the Hadoop file system of the folder, so keeping
progress costs no Spark job and works on any shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of ``folder`` with ``df``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(folder))


def record_progress(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Mark ``batch_id`` finished."""
    fs, path = _fs(spark, f"{folder}/{batch_id:012d}")
    fs.create(path, True).close()


def last_finished(spark: SparkSession, folder: str) -> int:
    """The latest finished batch, -1 if there is none."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return -1
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def committed(spark: SparkSession, data_folder: str, progress_folder: str, schema: str) -> DataFrame:
    """Rows of ``data_folder`` written by finished batches, without those of a batch in flight."""
    last = last_finished(spark, progress_folder)
    fs, path = _fs(spark, data_folder)
    if last < 0 or not fs.exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(data_folder)
    return rows.where(F.col("batch_id") <= last).drop("batch_id")
