"""Session settings and shared storage locations.

Jobs never invent machine-local folders: durable output goes to the
folder the cluster names in ``spark.checkpoint.dir`` or, when that is not
set, under the catalog warehouse, both of which are shared storage on a
real cluster.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting), UTC wall clock
# so that calendar days of timestamps do not depend on the host, and Arrow
# for the few vectorized Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "geotally",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Root of durable job output: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share; "
                               f"the warehouse {root} is local to each of them")
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a configured folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or (
        shared_root(spark) + "/_checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def namespace_for(base_dir: str, prefix: str = "geotally") -> str:
    """A catalog database name unique to one input folder.

    Model tables built from different inputs must not overwrite each
    other, so the name carries the folder's base name and a short digest
    of its full path.
    """
    base = os.path.basename(os.path.normpath(base_dir))
    slug = re.sub(r"[^0-9a-zA-Z]+", "_", base).strip("_").lower() or "feeds"
    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:8]
    return f"{prefix}_{slug}_{digest}"


def job_folder(spark: SparkSession, base_dir: str, job: str) -> str:
    """Durable folder for one job's files (dumps, streams, partitioned output)."""
    return f"{shared_root(spark)}/{namespace_for(base_dir)}/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
