"""Places shared by all three feeds, and everything the feeds say about them day by day.

The feeds spell places differently: by case and accents, as 'Korea, South', as
'US' or 'United States', as 'Travis, TX' or as a county of Texas.  A shared
place is (country, state, county) with these differences removed; levels that
a place doesn't have are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.names import plain_name
from geotally.operators.timeseries import version_rank
from geotally.sources.feeds import MOBILITY_MEASURES, MOBILITY_RAW_MEASURES, MOBILITY_SHORT_MEASURES

SHARED_PLACE = ["country", "state", "county"]
UNITED_STATES = "united states"
#: Two parts around a single comma; the other pattern also ignores white space beside it.
TURNED_NAME = r"^([^,]+), ([^,]+)$"
COUNTY_LABEL = r"^([^,]*[^, ]) ?, ?([^, ]+)$"


def with_shared_place(rows: DataFrame, country: Column, state: Column, county: Column, codes: DataFrame) -> DataFrame:
    """Add the shared place that three raw names lead to; its country is null where the raw one is.

    ``codes`` is the small lookup of US state codes.
    """
    named = rows.select("*", *(plain_name(raw).alias(name) for raw, name in zip((country, state, county), SHARED_PLACE, strict=True)))
    named = named.withColumn("country", F.when(F.col("country") == "us", UNITED_STATES)
                             .when(F.contains("country", F.lit(",")), F.regexp_replace("country", TURNED_NAME, "$2 $1"))
                             .otherwise(F.col("country")))
    in_us = F.col("country") == UNITED_STATES
    labelled = in_us & F.col("county").isNull() & F.contains("state", F.lit(",")) & F.col("state").rlike(COUNTY_LABEL)
    code = F.when(labelled, F.regexp_extract("state", COUNTY_LABEL, 2)).when(in_us, F.col("state"))
    lookup = codes.select(F.lower("code").alias("_code"), F.lower("name").alias("_name"))
    named = named.withColumn("_asked", code).join(lookup, F.col("_asked") == F.col("_code"), "left")
    known = F.col("_name").isNotNull()
    county = F.when(known & labelled, F.regexp_extract("state", COUNTY_LABEL, 1)).otherwise(F.col("county"))
    return named.withColumn("county", F.when(in_us & F.endswith(county, F.lit(" county")), F.regexp_replace(county, " county$", "")).otherwise(county)).withColumn(
        "state", F.coalesce("_name", "state")).drop("_asked", "_code", "_name")


def mobility_places(mobility: DataFrame, codes: DataFrame) -> DataFrame:
    return with_shared_place(mobility, F.col("country_region"), F.col("sub_region_1"), F.col("sub_region_2"), codes)


def case_places(cases: DataFrame, codes: DataFrame) -> DataFrame:
    return with_shared_place(cases, F.col("country_region"), F.col("province_state"), F.col("admin2"), codes)


def county_places(county: DataFrame, codes: DataFrame) -> DataFrame:
    # the feed's own column named state gives way to the shared one
    return with_shared_place(county.withColumnRenamed("state", "_state"), F.lit("US"), F.col("_state"), F.col("county_name"), codes)


def unified_place_dim(mobility: DataFrame, cases: DataFrame, county: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per shared place, with a flag for each feed that has it.

    Raw names are deduplicated first, so that names are compared once per place and not per day.
    """
    feeds = {
        "in_mobility": mobility_places(mobility.select("country_region", "sub_region_1", "sub_region_2").distinct(), codes),
        "in_cases": case_places(cases.select("country_region", "province_state", "admin2").distinct(), codes),
        "in_counties": county_places(county.select("state", "county_name").distinct(), codes),
    }
    parts = [df.select(*SHARED_PLACE, *(F.lit(name == flag).alias(flag) for flag in feeds)) for name, df in feeds.items()]
    return (reduce(DataFrame.unionByName, parts).where(F.col("country").isNotNull())
            .groupBy(*SHARED_PLACE).agg(*(F.max(flag).alias(flag) for flag in feeds)))


def place_day_panel(mobility: DataFrame, cases: DataFrame, county: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per shared place and date that any feed reports.

    Case totals come from the latest version of the place's report, whatever
    its spelling; county totals are the greatest reported; mobility measures are
    means over the place's rows.  The feeds are lined up in one shuffle: rows
    of all three go to their place and date, where repeats are dropped and the
    columns are worked out.
    """
    # what else the rank holds only decides between versions with equal totals
    rank = version_rank()
    version = F.struct(*(rank[x].alias(x) for x in ("last_update", "no_confirmed", "confirmed", "no_deaths", "deaths")))
    reports = [
        mobility_places(mobility, codes).select(
            *SHARED_PLACE, "date", F.struct("country_region_code", "country_region", "sub_region_1", "sub_region_2",
                                            *MOBILITY_RAW_MEASURES).alias("mobility")),
        case_places(cases, codes).select(*SHARED_PLACE, "date", version.alias("version")),
        county_places(county, codes).select(*SHARED_PLACE, "date", F.col("confirmed_cases").alias("county_confirmed")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports).where(F.col("country").isNotNull())
    key = [*SHARED_PLACE, "date"]
    met = rows.repartition(*key).distinct()
    return met.groupBy(*key).agg(
        F.min("version").alias("version"), F.max("county_confirmed").alias("county_confirmed"),
        *(F.avg(f"mobility.{raw}").alias(short) for raw, short in MOBILITY_MEASURES),
    ).select(*key, (-F.col("version.confirmed")).alias("confirmed"), (-F.col("version.deaths")).alias("deaths"),
             "county_confirmed", *MOBILITY_SHORT_MEASURES)
