"""Streams of delivered mobility CSV files.

The source is a folder where deliveries arrive as files of (file_name,
line_no, line) records.  Spark's file source picks them up in arrival order,
many per micro-batch, and its checkpoint records which are done.  A delivery
may consist of several files.  Lines are parsed with the same column
expressions as the batch ingestion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.sources import csv_lines
from geotally.streaming.progress import committed, record_progress, write_batch_partition

LINE_SCHEMA = "file_name string, line_no bigint, line string"
PARTIAL_SCHEMA = ("country_region string, date date, w_sum bigint, w_n bigint, r_sum bigint, r_n bigint, "
                  "lines bigint")
DATES_SCHEMA = "file_name string, last date, batch_id bigint"
LATE_SCHEMA = ("file_name string, line_no bigint, country_region string, date date, workplaces bigint, "
               "residential bigint")


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Streaming DataFrame of delivered lines, up to ``files_per_batch`` arriving files per micro-batch."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- staging ingestion -------------------------------------------------------------

def ingest_stream(spark: SparkSession, landing: str, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Load arriving lines, accepted and rejected, into ``folder``/lines; return the accepted ones.

    Rows are written under the id of their micro-batch, so a replayed batch
    replaces its own rows: each file is loaded exactly once however often the
    stream stops and restarts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(csv_lines.parsed_lines(batch), f"{folder}/lines", batch_id)
        record_progress(batch.sparkSession, f"{folder}/progress", batch_id)

    _run(line_stream(spark, landing, files_per_batch), handle, f"{folder}/checkpoint")
    return csv_lines.accepted_of(committed(spark, f"{folder}/lines", f"{folder}/progress", csv_lines.STORED_SCHEMA))


# --- daily country means with an event-time watermark ------------------------------

def watermarks(dates: DataFrame, names: list[str], delay_days: int) -> DataFrame:
    """``(file_name, watermark)`` for the deliveries ``names``.

    The watermark of a delivery is the greatest date in ``dates`` of those
    whose name sorts before its own, less ``delay_days``; null if there is none.
    """
    names = sorted(names)
    # Deliveries fall between the given names, so one row for each gap is enough.
    gap = F.size(F.filter(F.lit(names), lambda name: name <= F.col("file_name")))
    latest = {r.gap: r.last for r in dates.groupBy(gap.alias("gap")).agg(F.max("last").alias("last")).collect()}
    marks, greatest = [], None
    for i, name in enumerate(names):
        greatest = max((d for d in (greatest, latest.get(i)) if d is not None), default=None)
        marks.append((name, greatest and greatest - timedelta(days=delay_days)))
    return dates.sparkSession.createDataFrame(marks, "file_name string, watermark date")


def daily_country_stream(spark: SparkSession, landing: str, folder: str, delay_days: int = 30,
                         files_per_batch: int = 100) -> DataFrame:
    """Per (country, date) means of workplaces and residential over kept lines.

    The watermark of a delivery is the greatest date among accepted lines of
    all earlier ones minus ``delay_days``; lines dated before it go to
    ``folder``/late.  Each micro-batch writes its partial sums and the greatest
    date of each of its deliveries under its batch id.  These dates are the
    watermark's state, so neither a restart nor the number of files per batch
    changes the result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The parsed batch feeds four outputs; keep it for the batch's duration.
        rows = csv_lines.accepted_rows(batch).select(
            "file_name", "line_no", "country_region", "date",
            F.col("workplaces_percent_change_from_baseline").alias("workplaces"),
            F.col("residential_percent_change_from_baseline").alias("residential")).persist()
        write_batch_partition(rows.groupBy("file_name").agg(F.max("date").alias("last")), f"{folder}/dates", batch_id)
        dates = session.read.schema(DATES_SCHEMA).parquet(f"{folder}/dates").where(F.col("batch_id") <= batch_id)
        names = [r.file_name for r in dates.where(F.col("batch_id") == batch_id).collect()]
        if names:
            late = F.coalesce(F.col("date") < F.col("watermark"), F.lit(False))
            marked = rows.join(watermarks(dates, names, delay_days), "file_name", "left").withColumn("_late", late)
            write_batch_partition(marked.where("_late").drop("_late", "watermark"), f"{folder}/late", batch_id)
            partial = marked.where(~F.col("_late")).groupBy("country_region", "date").agg(
                F.sum("workplaces").alias("w_sum"), F.count("workplaces").alias("w_n"),
                F.sum("residential").alias("r_sum"), F.count("residential").alias("r_n"),
                F.count(F.lit(1)).alias("lines"))
            write_batch_partition(partial, f"{folder}/partials", batch_id)
        record_progress(session, f"{folder}/progress", batch_id)
        rows.unpersist()

    _run(line_stream(spark, landing, files_per_batch), handle, f"{folder}/checkpoint")
    return daily_country_result(spark, folder)


def daily_country_result(spark: SparkSession, folder: str) -> DataFrame:
    """The current result of :func:`daily_country_stream` from its committed partials."""
    partials = committed(spark, f"{folder}/partials", f"{folder}/progress", PARTIAL_SCHEMA)
    return partials.groupBy("country_region", "date").agg(
        F.try_divide(F.sum("w_sum").cast("double"), F.sum("w_n").cast("double")).alias("workplaces"),
        F.try_divide(F.sum("r_sum").cast("double"), F.sum("r_n").cast("double")).alias("residential"),
        F.sum("lines").cast("bigint").alias("lines"))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the daily-country stream dropped as late."""
    return committed(spark, f"{folder}/late", f"{folder}/progress", LATE_SCHEMA)
