"""Load delivered mobility CSV files straight into the typed staging table.

For deliveries that arrive as files rather than line records: Spark's CSV
reader splits the files across tasks, skips each file's header, honours
double-quoted fields with doubled quotes, and applies the feed's schema
instead of inferring one (inference would read codes such as '01' as
numbers and needs an extra pass).  'NA' stays text, and an empty field is
null.  ``mode`` decides what a malformed line does: 'FAILFAST' fails the
load, 'DROPMALFORMED' skips it; for per-line reject reasons use
``geotally.sources.csv_lines`` on line records instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.sources.feeds import MOBILITY_COLUMNS, MOBILITY_SCHEMA
from geotally.sources.sinks import create_namespace, write_table


def read_mobility_csv(spark: SparkSession, paths: str | list[str], mode: str = "FAILFAST") -> DataFrame:
    """Typed mobility rows of the CSV files at ``paths`` (files, folders or globs)."""
    return (spark.read.schema(MOBILITY_SCHEMA)
            .option("header", "true")
            .option("quote", '"').option("escape", '"')
            .option("mode", mode)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(paths)
            .select(*MOBILITY_COLUMNS))


def load_mobility_csv(spark: SparkSession, paths: str | list[str], namespace: str,
                      table: str = "mobility_report", mode: str = "FAILFAST") -> DataFrame:
    """Replace ``namespace.table`` with the rows of the CSV files, with their source file."""
    create_namespace(spark, namespace)
    rows = read_mobility_csv(spark, paths, mode).withColumn("source_file", F.input_file_name())
    return write_table(rows, namespace, table)
