"""Data checks as functions of (spark, feeds folder)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.keys import case_key_text, mobility_key_text
from geotally.operators import checks as C
from geotally.operators.model import strict_integer
from geotally.plans.model import mobility_location_dim
from geotally.session import namespace_for
from geotally.sources import feeds
from geotally.sources.sinks import create_namespace, write_table

RAW_FEEDS = ["mobility_report", "case_summary", "county_summary"]


def mobility_key_listing(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ids of the keyed mobility rows beside their place names."""
    return C.mobility_key_listing(feeds.mobility_report(spark, base_dir), n)


def case_key_listing(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ids of the keyed case rows beside province and country."""
    return C.case_key_listing(feeds.case_summary(spark, base_dir), n)


def date_extremes(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The mobility fact's earliest and latest rows."""
    return C.date_extremes(feeds.mobility_report(spark, base_dir), n)


def mobility_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mobility ids standing for more than one location row."""
    return C.mobility_key_collisions(mobility_location_dim(spark, base_dir))


def country_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mobility country names under more than one code."""
    return C.country_code_conflicts(feeds.mobility_report(spark, base_dir))


def county_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """County codes carrying more than one name."""
    return C.county_name_conflicts(feeds.county_summary(spark, base_dir))


def unmatched_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country names found in only one of the case and mobility feeds."""
    return C.unmatched_countries(feeds.case_summary(spark, base_dir), feeds.mobility_report(spark, base_dir))


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows of each raw feed."""
    parts = [C.repeat_counts(feeds.read_table(spark, base_dir, t), t) for t in RAW_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _quarantine(spark: SparkSession, base_dir: str, flagged: DataFrame, name: str) -> DataFrame:
    ns = namespace_for(base_dir)
    create_namespace(spark, ns)
    return write_table(flagged, ns, name)


def validate_case_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag implausible case rows and store them in the quarantine table."""
    flagged = C.validate_case_feed(feeds.case_summary(spark, base_dir))
    return _quarantine(spark, base_dir, flagged, "case_quarantine")


def validate_county_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag malformed or implausible county rows and store them in the quarantine table."""
    flagged = C.validate_county_feed(feeds.county_summary(spark, base_dir), feeds.state_codes(spark, base_dir))
    return _quarantine(spark, base_dir, flagged, "county_quarantine")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each raw feed and of each of the fourteen modeled tables.

    Counts come from the feeds without storing anything: an id is a
    function of the place names, so a dimension's distinct rows are the
    distinct rows of its name columns and no hash is needed.
    """
    mob = feeds.mobility_report(spark, base_dir)
    cases = feeds.case_summary(spark, base_dir)
    county = feeds.county_summary(spark, base_dir)
    county_code = strict_integer(F.col("county_fips_code"), "county_fips_code")
    state_code = strict_integer(F.col("state_fips_code"), "state_fips_code")
    case_loc = cases.select("province_state", "country_region").distinct()
    us_loc = cases.where(F.col("country_region") == "US").select("province_state").distinct()
    state_dim = county.select(state_code.alias("c"), "state").distinct()
    parts = [
        _count(mob, "mobility_report"),
        _count(cases, "case_summary"),
        _count(county, "county_summary"),
        _count(mob, "mobility_keyed"),
        _count(mob.select("country_region_code", "sub_region_1", "sub_region_2", "country_region").distinct(),
               "mobility_location"),
        _count(mob, "mobility_event"),
        _count(cases, "cases_keyed"),
        _count(cases.select("province_state", "country_region", "latitude", "longitude", "fips", "admin2",
                            "combined_key").distinct(), "cases_location_detail"),
        _count(case_loc, "cases_location"),
        _count(us_loc, "cases_us_location"),
        _count(cases, "cases_report"),
        _count(case_loc, "cases_location_clean"),
        _count(us_loc, "cases_us_location_clean"),
        _count(county.select(county_code.alias("c"), "county_name").distinct(), "county_dim"),
        _count(state_dim, "state_dim"),
        _count(county.select(county_code.alias("c"), state_code.alias("s"), "date"), "county_report"),
        _count(state_dim, "state_dim_clean"),
    ]
    return reduce(DataFrame.unionByName, parts)


def null_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left without a place id after keying: those whose key text is null."""
    mob = feeds.mobility_report(spark, base_dir).agg(
        F.count_if(mobility_key_text().isNull()).alias("null_id_count")).select(
        F.lit("mobility_keyed").alias("table_name"), "null_id_count")
    cases = feeds.case_summary(spark, base_dir).agg(
        F.count_if(case_key_text().isNull()).alias("null_id_count")).select(
        F.lit("cases_keyed").alias("table_name"), "null_id_count")
    return mob.unionByName(cases)


def preview_rows(spark: SparkSession, base_dir: str, table: str = "mobility_report", n: int = 12) -> DataFrame:
    """A handful of arbitrary rows of a table."""
    return feeds.read_table(spark, base_dir, table).limit(n)
