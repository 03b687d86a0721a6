"""Writers: catalog namespaces, replaced tables, text dumps and stored views.

A table write replaces the previous contents, so rerunning a job never
doubles rows.  Dumps are JSON lines (one record per row, nulls kept) in a
folder named by the run's UTC timestamp, one folder per run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUN_STAMP_FORMAT = "%Y_%m_%d_%H_%M_%S_%f"


def run_stamp(now: datetime | None = None) -> str:
    """Folder name of one run, such as 2020_04_02_13_05_59_000417."""
    return (now or datetime.now(timezone.utc)).strftime(RUN_STAMP_FORMAT)


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    """Folder that holds the versions of a stored table: ``<warehouse>/<namespace>.db/<name>``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{namespace}.db/{name}"


def write_table(df: DataFrame, namespace: str, name: str,
                schema: StructType | str | None = None) -> DataFrame:
    """Replace table ``namespace.name`` with ``df`` and return the rows written.

    Every write goes to a new folder, which the table then points at.  Frames
    read from an earlier version stay valid, and a write that fails changes
    nothing.  Old versions are left in place; remove them once no job reads
    them.  With ``schema`` the rows are first conformed to the declared schema
    (column order, types and nullability), failing on a mismatch.
    """
    spark = df.sparkSession
    if schema is not None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        df = df.to(schema)
    folder = f"{table_location(spark, namespace, name)}/version-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    stored = spark.read.schema(df.schema).parquet(folder)
    ident = f"`{namespace}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ident} ({columns}) USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {ident} SET LOCATION '{folder}'")
    return stored


def dump_records(df: DataFrame, folder: str) -> str:
    """Write ``df`` as JSON lines, one record per row, null fields kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
    return folder


def publish_view(spark: SparkSession, namespace: str, name: str, sql: str) -> str:
    """Create or replace the stored view ``namespace.name`` over catalog tables."""
    ident = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {ident} AS {sql}")
    return ident
