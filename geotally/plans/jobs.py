"""End-to-end jobs: full model build, view publishing, partitioned fact
export and the day-by-day upsert of case reports.

Every job is restartable: tables and folders are replaced, never appended
to, and the upsert records each committed batch so a restart resumes after
the last one and a re-applied batch changes nothing.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.dates import utc_day, utc_midnight
from geotally.plans import model as PM
from geotally.session import job_folder, namespace_for
from geotally.sources import feeds
from geotally.sources.manifest import Manifest, new_version, publish, read_manifest
from geotally.sources.sinks import create_namespace, publish_view, run_stamp
from geotally.sources.upsert import stored_rows, upsert_latest

log = logging.getLogger(__name__)

# The seven published views, over the modeled tables of one namespace.
VIEW_SQL = {
    "v_world_cases": """
        SELECT r.date, l.country_region, sum(r.confirmed) AS confirmed, sum(r.deaths) AS deaths,
               sum(r.recovered) AS recovered, sum(r.active) AS active
        FROM {ns}.cases_report r JOIN {ns}.cases_location_clean l ON r.location_id = l.id
        GROUP BY r.date, l.country_region""",
    "v_world_mobility": """
        SELECT e.date, l.country_region, avg(e.retail_and_rec) AS retail_and_rec,
               avg(e.grocery_and_pharm) AS grocery_and_pharm, avg(e.parks) AS parks,
               avg(e.transit_stations) AS transit_stations, avg(e.workplaces) AS workplaces,
               avg(e.residential) AS residential
        FROM {ns}.mobility_event e JOIN {ns}.mobility_location l ON e.location_id = l.id
        GROUP BY e.date, l.country_region""",
    "v_world_cross": """
        SELECT date, country_region, confirmed, workplaces, residential
        FROM {ns}.v_world_cases JOIN {ns}.v_world_mobility USING (date, country_region)""",
    "v_us_mobility": """
        SELECT e.date, avg(e.retail_and_rec) AS retail_and_rec, avg(e.grocery_and_pharm) AS grocery_and_pharm,
               avg(e.parks) AS parks, avg(e.transit_stations) AS transit_stations,
               avg(e.workplaces) AS workplaces, avg(e.residential) AS residential
        FROM {ns}.mobility_event e JOIN {ns}.mobility_location l ON e.location_id = l.id
        WHERE l.country_region_code = 'US'
        GROUP BY e.date""",
    "v_us_cases_by_state": """
        WITH covered AS (
            SELECT DISTINCT date, state FROM {ns}.county_report JOIN {ns}.state_dim_clean USING (state_fips_code))
        SELECT r.date, place.province_state AS state, sum(r.confirmed) AS confirmed, sum(r.deaths) AS deaths
        FROM {ns}.cases_us_location_clean place
        JOIN {ns}.cases_report r ON r.location_id = place.id
        JOIN covered ON covered.date = r.date AND covered.state = place.province_state
        GROUP BY ALL""",
    "v_tx_mobility": """
        SELECT date, retail_and_rec, grocery_and_pharm, parks, transit_stations, workplaces, residential
        FROM (SELECT e.date, l.country_region, avg(e.retail_and_rec) AS retail_and_rec,
                     avg(e.grocery_and_pharm) AS grocery_and_pharm, avg(e.parks) AS parks,
                     avg(e.transit_stations) AS transit_stations, avg(e.workplaces) AS workplaces,
                     avg(e.residential) AS residential
              FROM {ns}.mobility_event e JOIN {ns}.mobility_location l ON e.location_id = l.id
              WHERE l.sub_region_1 = 'Texas'
              GROUP BY e.date, l.country_region)""",
    "v_tx_cases_by_county": """
        SELECT c.date, d.county_name AS county, c.confirmed_cases AS confirmed, c.deaths
        FROM {ns}.county_report c
        JOIN {ns}.state_dim_clean s ON c.state_fips_code = s.state_fips_code
        JOIN {ns}.county_dim d ON c.county_fips_code = d.county_fips_code
        WHERE s.state = 'Texas'""",
}


def build_model(spark: SparkSession, base_dir: str, namespace: str | None = None) -> str:
    """Build the fourteen modeled tables in lineage order; return their namespace."""
    ns = namespace or namespace_for(base_dir)
    create_namespace(spark, ns)
    PM.build_mobility_model(spark, base_dir, ns)
    PM.build_case_model(spark, base_dir, ns)
    PM.build_county_model(spark, base_dir, ns)
    stamp = run_stamp()
    for cleanser in ("country", "us_label", "state_code"):
        PM.run_cleanser(spark, base_dir, cleanser, ns, stamp)
    return ns


def publish_all_views(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Create or replace the seven views over the namespace's tables."""
    return {name: publish_view(spark, namespace, name, sql.format(ns=f"`{namespace}`"))
            for name, sql in VIEW_SQL.items()}


def _counts(spark: SparkSession, idents: dict[str, str], label: str) -> DataFrame:
    parts = [spark.table(ident).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(label), "row_count") for name, ident in idents.items()]
    return reduce(DataFrame.unionByName, parts)


def full_model_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build every modeled and cleaned table, publish the views; one row per table with its count."""
    ns = build_model(spark, base_dir)
    publish_all_views(spark, ns)
    return _counts(spark, {t: f"`{ns}`.`{t}`" for t in PM.MODEL_TABLES}, "table_name")


def publish_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the seven views over freshly built tables; one row per view with its row count."""
    ns = build_model(spark, base_dir)
    return _counts(spark, publish_all_views(spark, ns), "view_name")


# --- partitioned export ------------------------------------------------------

def write_partitioned(df: DataFrame, folder: str, column: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Replace the contents of ``folder`` by ``df``, split into one partition per value of ``column``.

    The rebalance hint lets adaptive execution split a large value over
    several tasks and merge small ones, so neither one huge task per value
    nor one small file per task and value is written.  Earlier contents stay
    readable for those who hold them.
    """
    spark, version = df.sparkSession, new_version(folder)
    (df.hint("rebalance", column).write.option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(column).parquet(version))
    publish(spark, folder, Manifest(read_manifest(spark, folder).number + 1, {"all": version}))
    return read_partitioned(spark, folder)


def read_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """What was last written to ``folder`` by ``write_partitioned``."""
    return spark.read.parquet(read_manifest(spark, folder).parts["all"])


def write_partitioned_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the case fact partitioned by date; count rows per date from the written folder."""
    written = write_partitioned(PM.case_fact_rows(spark, base_dir), job_folder(spark, base_dir, "case_reports_by_date"), "date")
    return written.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


# --- day-by-day upsert ---------------------------------------------------------

def merge_case_updates(spark: SparkSession, base_dir: str, days_per_commit: int = 30,
                       folder: str | None = None) -> DataFrame:
    """Apply case reports in publication-day batches as upserts into a stored current-state table.

    A batch is the rows published on one UTC calendar day; batches are
    applied in day order, ``days_per_commit`` at most per commit, which
    doesn't change the result.  Each commit records its days with their row
    counts; a restart applies the days that are new or have grown since.  The
    state lives under ``folder`` (by default the job's shared folder).
    """
    folder = folder or job_folder(spark, base_dir, "case_merge")
    cases = feeds.case_summary(spark, base_dir)
    day = utc_day(F.col("last_update"))
    # the batch calendar: one row per publication day
    counts = {r[0]: r[1] for r in cases.groupBy(day).agg(F.count(F.lit(1))).collect()}
    applied = read_manifest(spark, folder).applied
    pending = sorted(d for d, rows in counts.items() if d is not None and applied.get(d.isoformat()) != rows)
    for start in range(0, len(pending), days_per_commit):
        chunk = pending[start:start + days_per_commit]
        # the range reaches the scan; the days pick from it
        published = F.col("last_update")
        batch = cases.where((published >= utc_midnight(F.lit(chunk[0])))
                            & (published < utc_midnight(F.lit(chunk[-1] + timedelta(days=1)))) & day.isin(chunk))
        upsert_latest(spark, folder, batch, {d.isoformat(): counts[d] for d in chunk})
        log.info("committed case batches of %s to %s", chunk[0], chunk[-1])
    return stored_rows(spark, read_manifest(spark, folder))
