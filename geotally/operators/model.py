"""Split the raw feeds into keyed tables, location dimensions and daily facts.

Every function maps DataFrames to a DataFrame.  Keying is one projection
(no update passes), each dimension is one ``distinct`` (nulls compare
equal, partial aggregation before the shuffle) and each fact a projection.
Values are never trimmed, case-folded or deduplicated beyond what the
dimension's ``distinct`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.cleanse import rename_us, split_county_label, with_state_name
from geotally.functions.keys import case_key_text, farm_fingerprint, mobility_key_text
from geotally.sources.feeds import (
    CASE_COLUMNS,
    CASE_MEASURES,
    MOBILITY_COLUMNS,
    MOBILITY_MEASURES,
)

MOBILITY_DIM_COLUMNS = ["id", "country_region_code", "sub_region_1", "sub_region_2", "country_region"]
CASE_DETAIL_COLUMNS = [
    "id", "province_state", "country_region", "latitude", "longitude", "fips", "admin2",
    "combined_key",
]

# Text of an integer code: optional sign, then digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


# --- mobility feed ---------------------------------------------------------

def key_mobility_rows(mobility: DataFrame) -> DataFrame:
    """Every mobility row with its place id in front; repeats kept."""
    return mobility.select(farm_fingerprint(mobility_key_text()).alias("id"), *MOBILITY_COLUMNS)


def mobility_location_dim(keyed: DataFrame) -> DataFrame:
    """Distinct (id, code, sub_region_1, sub_region_2, country); an id may have several rows."""
    return keyed.select(*MOBILITY_DIM_COLUMNS).distinct()


def mobility_fact(keyed: DataFrame) -> DataFrame:
    """One row per keyed row: location id, date and the six renamed measures."""
    return keyed.select(
        F.col("id").alias("location_id"),
        "date",
        *[F.col(raw).alias(short) for raw, short in MOBILITY_MEASURES],
    )


# --- worldwide case feed ---------------------------------------------------

def key_case_rows(cases: DataFrame) -> DataFrame:
    """Every case row with its province-grain id in front; repeats and restatements kept."""
    return cases.select(farm_fingerprint(case_key_text()).alias("id"), *CASE_COLUMNS)


def case_location_detail(keyed: DataFrame) -> DataFrame:
    """Distinct place rows with coordinates and county fields; never join facts to it."""
    return keyed.select(*CASE_DETAIL_COLUMNS).distinct()


def case_location_dim(detail: DataFrame) -> DataFrame:
    """Distinct (id, province_state, country_region)."""
    return detail.select("id", "province_state", "country_region").distinct()


def case_us_location_dim(keyed: DataFrame, country: str = "US") -> DataFrame:
    """Distinct (id, province_state) of rows whose raw country is exactly ``country``."""
    return keyed.where(F.col("country_region") == country).select("id", "province_state").distinct()


def case_fact(keyed: DataFrame) -> DataFrame:
    """One row per keyed row: location id, date and the four case measures."""
    return keyed.select(F.col("id").alias("location_id"), "date", *CASE_MEASURES)


# --- US county feed --------------------------------------------------------

def strict_integer(column: Column, what: str) -> Column:
    """Integer value of a code's text; any other text fails the job.

    Leading zeros are dropped ('01001' gives 1001).  Unlike a plain cast,
    surrounding spaces, decimals and empty text raise instead of giving
    null or a truncated value.
    """
    return F.when(column.isNull(), F.lit(None).cast("bigint")).when(
        column.rlike(INTEGER_TEXT), column.cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), column)).cast("bigint"))


def county_dim(county: DataFrame) -> DataFrame:
    """Distinct (integer county code, county name)."""
    return county.select(
        strict_integer(F.col("county_fips_code"), "county_fips_code").alias("county_fips_code"),
        "county_name",
    ).distinct()


def state_dim(county: DataFrame) -> DataFrame:
    """Distinct (integer state code, two-letter state)."""
    return county.select(
        strict_integer(F.col("state_fips_code"), "state_fips_code").alias("state_fips_code"),
        "state",
    ).distinct()


def county_fact(county: DataFrame) -> DataFrame:
    """One row per county row with both codes as integers."""
    return county.select(
        strict_integer(F.col("county_fips_code"), "county_fips_code").alias("county_fips_code"),
        strict_integer(F.col("state_fips_code"), "state_fips_code").alias("state_fips_code"),
        "date",
        "confirmed_cases",
        "deaths",
    )


# --- cleansed dimensions ---------------------------------------------------

def clean_case_locations(location_dim: DataFrame) -> DataFrame:
    """Country 'US' renamed 'United States'; ids still hash the raw name."""
    return location_dim.select("id", "province_state", rename_us(F.col("country_region")).alias("country_region"))


def clean_us_locations(us_location_dim: DataFrame, codes: DataFrame) -> DataFrame:
    """'County, ST' labels split into county and full state name."""
    return split_county_label(us_location_dim, "province_state", codes).select(
        "id", "city_county", "province_state")


def clean_state_dim(state_dim_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Two-letter state codes replaced by full names; unknown codes give null."""
    return with_state_name(state_dim_df, "state", codes, "_state_name").select(
        "state_fips_code", F.col("_state_name").alias("state"))
