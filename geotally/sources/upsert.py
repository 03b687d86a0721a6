"""A stored current state of case reports, replaced date by date through a manifest.

Every commit writes the dates it touches to a new folder, once, and then
publishes a manifest that says where each date lives and what has been
applied.  Readers follow the newest manifest, so a commit that stops half-way
leaves nothing behind that anyone reads, and is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.timeseries import latest_case_restatement
from geotally.sources.feeds import CASE_COLUMNS, CASE_SCHEMA
from geotally.sources.manifest import Manifest, new_version, publish, read_manifest

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def stored_rows(spark: SparkSession, manifest: Manifest, dates: list[str] | None = None) -> DataFrame:
    """Current rows, of some dates or of all."""
    folders = [x for d, x in manifest.parts.items() if dates is None or d in dates]
    if not folders:
        return spark.createDataFrame([], CASE_SCHEMA)
    return spark.read.schema(CASE_SCHEMA).parquet(*folders).select(*CASE_COLUMNS)


def upsert_latest(spark: SparkSession, folder: str, batch: DataFrame, applied: dict[str, int]) -> None:
    """Merge ``batch`` into the state and record what was ``applied``, both in one commit.

    Only the dates in the batch are read and written.  Merging the same rows
    again changes nothing, as the winning version of a report doesn't depend
    on the order of arrival.
    """
    manifest = read_manifest(spark, folder)
    part = F.coalesce(F.col("date").cast("string"), F.lit(NO_DATE))
    # one row per calendar day
    dates = [r[0] for r in batch.select(part).distinct().collect()]
    if dates:
        rows = batch.select(*CASE_COLUMNS).unionByName(stored_rows(spark, manifest, dates))
        version = new_version(folder)
        (latest_case_restatement(rows).withColumn("part", part).hint("rebalance", "part")
         .write.partitionBy("part").parquet(version))
        manifest.parts |= {d: f"{version}/part={d}" for d in dates}
    publish(spark, folder, Manifest(manifest.number + 1, manifest.parts, manifest.applied | applied))
