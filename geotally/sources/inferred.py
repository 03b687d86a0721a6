"""CSV deliveries without a declared schema, in one table that widens to fit them.

Values are stored as the text they came in, with the column names of their
delivery.  The types that fit all deliveries so far are applied when the table is
read, so a column that widens needs no rewriting, and a code such as '01' that
turns up late finds earlier values unharmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.sources.csv_lines import DATE_TEXT, split_lines
from geotally.sources.manifest import Manifest, new_version, part_folder, publish, read_manifest

STORED_SCHEMA = "file_name string, line_no bigint, names array<string>, fields array<string>, line string, reason string"
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)\z"
DECIMAL_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def named_lines(lines: DataFrame) -> DataFrame:
    """Lines under ``STORED_SCHEMA``: ``fields`` if accepted, else a reason.

    Line 1 of a file names its columns; its reason is ``header``.  Blank lines
    and copies of it are left out.  Lines with another number of fields are rejected.
    """
    split = split_lines(lines)
    heads = split.where("line_no = 1").select("file_name", F.col("_f").alias("names"), F.col("_l").alias("_head"))
    kept = split.join(heads, "file_name").where("line_no = 1 OR _l != '' AND _l != _head")
    reason = F.when(F.col("line_no") == 1, "header").when(F.size("_f") != F.size("names"), "field_count")
    return kept.withColumn("reason", reason).select(
        "file_name", "line_no", "names", F.when(F.col("reason").isNull(), F.col("_f")).alias("fields"),
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason")


def fitting_type(value: Column) -> Column:
    """The narrowest type that holds all values of a group, null without any."""
    def every(fits: Column) -> Column:
        return F.bool_and(F.coalesce(fits, F.lit(False)) | value.isNull())

    return (F.when(F.count(value) == 0, None)
            .when(every(value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()), "bigint")
            .when(every(value.rlike(DECIMAL_NUMBER)), "double")
            .when(every(value.rlike(DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()), "date")
            .otherwise("string"))


def column_types(stored: DataFrame) -> DataFrame:
    """Per delivery and column: the type of its own values, and the one that fits all deliveries up to it."""
    # the header stands for columns without a value
    values = F.when(F.col("reason") == "header", F.transform("names", lambda x: F.lit(None).cast("string"))).otherwise(F.col("fields"))
    cells = stored.where("reason IS NULL OR reason = 'header'").select("file_name", F.posexplode(
        F.arrays_zip(F.col("names").alias("name"), values.alias("value"))).alias("at", "cell"))
    text = F.when(F.col("cell.value") != "", F.col("cell.value"))
    columns = cells.select("file_name", "at", F.col("cell.name").alias("column_name"), text.alias("_text")).groupBy(
        "file_name", "at", "column_name").agg(F.count("_text").alias("non_empty"), fitting_type(F.col("_text")).alias("inferred_type"))
    seen = F.collect_set("inferred_type").over(Window.partitionBy("column_name").orderBy("file_name"))
    numbers = F.array(F.lit("bigint"), F.lit("double"))
    stored_type = (F.when(F.size(seen) == 0, None).when(F.size(seen) == 1, F.get(seen, 0))
                   .when(F.size(F.array_except(seen, numbers)) == 0, "double").otherwise("string"))
    return columns.select("file_name", (F.col("at") + 1).alias("position"), "column_name", "non_empty", "inferred_type",
                          stored_type.alias("stored_type"))


def stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All stored lines; those with a reason ``field_count`` are rejects."""
    parts = read_manifest(spark, folder).parts.values()
    return spark.read.schema(STORED_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], STORED_SCHEMA)


def load_deliveries(spark: SparkSession, lines: DataFrame, folder: str, replace: bool = False) -> DataFrame:
    """Append ``lines(file_name, line_no, line)`` to the table in ``folder`` and return its column types.

    A delivery that was loaded before is replaced by the new one of its name, so a
    repeated load changes nothing.  With ``replace`` the table keeps the new deliveries only.
    """
    version, manifest = new_version(folder), read_manifest(spark, folder)
    named_lines(lines).withColumn("part", F.col("file_name")).write.partitionBy("part").parquet(version)
    # one row per delivery
    names = [r[0] for r in lines.where("line_no = 1").select("file_name").distinct().collect()]
    parts = {name: part_folder(spark, version, "part", name) for name in names}
    publish(spark, folder, Manifest(manifest.number + 1, parts if replace else manifest.parts | parts))
    return column_types(stored_lines(spark, folder))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The table: file, line number and every column that a delivery had, under the type that fits all of them."""
    stored = stored_lines(spark, folder)
    # one row per column
    types = column_types(stored).groupBy("column_name").agg(
        F.max_by("stored_type", "file_name").alias("type"), F.min(F.struct("file_name", "position")).alias("first")).orderBy("first").collect()
    value = lambda name: F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1)
    typed = [F.when(value(r.column_name) != "", value(r.column_name)).try_cast(r.type or "string").alias(r.column_name) for r in types]
    return stored.where("reason IS NULL").select("file_name", "line_no", *typed)
