"""Per-country daily case totals maintained from a stream of case reports.

Reports arrive as files of case rows in publication order.  A report is
late when it is published ``lateness_days`` days or more after the end of
the day it reports (at or after midnight starting date + lateness + 1);
late reports go to a side output.  Every other report is upserted into a
date-partitioned state that keeps the winning version of each (place,
date), and the totals are computed from that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.dates import utc_midnight
from geotally.sources.feeds import CASE_SCHEMA
from geotally.sources.manifest import read_manifest
from geotally.sources.upsert import stored_rows, upsert_latest
from geotally.streaming.progress import committed, record_progress, write_batch_partition


def case_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Streaming DataFrame of case rows, up to ``files_per_batch`` arriving files per micro-batch."""
    return (spark.readStream.schema(CASE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def is_late(lateness_days: int) -> F.Column:
    return F.col("last_update") >= utc_midnight(F.date_add(F.col("date"), lateness_days + 1))


def case_report_stream(spark: SparkSession, landing: str, folder: str, lateness_days: int = 14,
                       files_per_batch: int = 100) -> DataFrame:
    """Run the stream over the files present and return the per-country totals."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, f"batch-{batch_id}"
        if name not in read_manifest(session, folder).applied:
            flagged = batch.withColumn("_late", is_late(lateness_days)).persist()
            write_batch_partition(flagged.where("_late").drop("_late"), f"{folder}/late", batch_id)
            upsert_latest(session, folder, flagged.where(~F.col("_late")).drop("_late"), {name: flagged.count()})
            flagged.unpersist()
        record_progress(session, f"{folder}/progress", batch_id)

    query = (case_stream(spark, landing, files_per_batch).writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return case_report_totals(spark, folder)


def case_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (country, date): confirmed and deaths over the kept latest versions, and places."""
    state = stored_rows(spark, read_manifest(spark, folder))
    return state.groupBy("country_region", "date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"),
        F.count(F.lit(1)).alias("places"))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports the stream ignored as late."""
    return committed(spark, f"{folder}/late", f"{folder}/progress", CASE_SCHEMA)
