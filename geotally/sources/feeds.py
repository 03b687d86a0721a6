"""Readers for the three daily feeds and the state-code lookup.

Each reader selects the feed's known columns by name, so a file with extra
or reordered columns still yields the same schema, and Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Mobility measures as delivered, in feed order, and their short names in
# the modeled fact (the suffix dropped, two categories shortened).
MOBILITY_MEASURES = [
    ("retail_and_recreation_percent_change_from_baseline", "retail_and_rec"),
    ("grocery_and_pharmacy_percent_change_from_baseline", "grocery_and_pharm"),
    ("parks_percent_change_from_baseline", "parks"),
    ("transit_stations_percent_change_from_baseline", "transit_stations"),
    ("workplaces_percent_change_from_baseline", "workplaces"),
    ("residential_percent_change_from_baseline", "residential"),
]
MOBILITY_RAW_MEASURES = [raw for raw, _ in MOBILITY_MEASURES]
MOBILITY_SHORT_MEASURES = [short for _, short in MOBILITY_MEASURES]

MOBILITY_COLUMNS = [
    "country_region_code", "country_region", "sub_region_1", "sub_region_2", "date",
    *MOBILITY_RAW_MEASURES,
]
MOBILITY_SCHEMA = (
    "country_region_code string, country_region string, sub_region_1 string, "
    "sub_region_2 string, date date, "
    + ", ".join(f"{m} bigint" for m in MOBILITY_RAW_MEASURES)
)

CASE_MEASURES = ["confirmed", "deaths", "recovered", "active"]
CASE_COLUMNS = [
    "province_state", "country_region", "date", "latitude", "longitude",
    *CASE_MEASURES, "fips", "admin2", "combined_key", "last_update",
]
CASE_SCHEMA = (
    "province_state string, country_region string, date date, latitude double, "
    "longitude double, confirmed bigint, deaths bigint, recovered bigint, active bigint, "
    "fips string, admin2 string, combined_key string, last_update timestamp"
)

COUNTY_COLUMNS = [
    "county_fips_code", "county_name", "state", "state_fips_code", "date",
    "confirmed_cases", "deaths",
]

STATE_CODE_COLUMNS = ["code", "name"]
LINE_COLUMNS = ["file_name", "line_no", "line"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any table of the input folder, as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def mobility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mobility_report").select(*MOBILITY_COLUMNS)


def case_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "case_summary").select(*CASE_COLUMNS)


def county_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "county_summary").select(*COUNTY_COLUMNS)


def state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_codes").select(*STATE_CODE_COLUMNS)


def mobility_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mobility_lines").select(*LINE_COLUMNS)
