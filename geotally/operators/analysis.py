"""World, country, state and county queries over the modeled feeds.

The functions here take the raw feeds and build each query in one plan.
Facts join their dimension on the place key; because the id is a pure
function of the key text, the plan joins on that text and never needs the
Python hash, keeping every stage in generated JVM code.

Two rewrites keep the plans cheap at scale without changing results:

* the dimension is reduced to (place key, group columns, multiplicity),
  the number of its distinct rows that a fact row would be repeated over,
  read from a narrow scan of the place columns.  Sums over the joined
  rows are then ``sum(value * multiplicity)`` and means
  ``sum(value * m) / sum(m over non-null values)``, which is what a join
  that repeats facts per dimension row computes;
* case facts are summed per (province, country, date) before the join, so
  counties sharing their state's key, restatements and repeats shrink to
  one row per place and day before any shuffle.  Mobility rows are about
  one per place and day already, so they go into the join unaggregated;
  the small dimension side is broadcast at run time when its measured
  size allows, and the per-(date, country) aggregate after the join is
  combined map-side.

Nulls are skipped by every sum and mean; a group with no values gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.cleanse import rename_us, split_county_label, with_state_name
from geotally.functions.keys import case_key_text, mobility_key_text
from geotally.operators.model import strict_integer
from geotally.sources.feeds import CASE_MEASURES, MOBILITY_MEASURES, MOBILITY_SHORT_MEASURES

KEY = "_place_key"
MULT = "_dim_rows"


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double"))


# --- fact partials ---------------------------------------------------------
#
# Case rows are summed per (province, country, date) before the join:
# counties share their state's key and restatements repeat a day, so this
# shrinks the fact side before any shuffle.  The dimension side reads only
# the place columns.

CASE_PLACE_COLUMNS = ["province_state", "country_region"]
MOBILITY_PLACE_COLUMNS = ["country_region_code", "sub_region_1", "sub_region_2", "country_region"]


def case_partials(cases: DataFrame, measures: list[str] = CASE_MEASURES) -> DataFrame:
    """Sum of each case measure per (province, country, date), with the place key.

    Rows without a country have no key and are dropped; the filter reaches
    the Parquet scan.
    """
    return (
        cases.where(F.col("country_region").isNotNull())
        .groupBy(*CASE_PLACE_COLUMNS, "date")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumn(KEY, case_key_text())
    )


def mobility_facts(mobility: DataFrame, measures: list[str] = MOBILITY_SHORT_MEASURES) -> DataFrame:
    """Keyed mobility rows with their measures, not pre-aggregated.

    Mobility rows are about one per place and day, so summing per place
    and day would not shrink them; they go straight into the join, whose
    dimension side is small, and are aggregated after it.
    """
    raw = dict((short, long) for long, short in MOBILITY_MEASURES)
    return (
        mobility.where(F.col("country_region").isNotNull())
        .select(mobility_key_text().alias(KEY), "date", *[F.col(raw[m]).alias(m) for m in measures])
    )


def mobility_places(mobility: DataFrame) -> DataFrame:
    """Distinct mobility place columns with their key, from a narrow scan."""
    return (
        mobility.where(F.col("country_region").isNotNull())
        .select(*MOBILITY_PLACE_COLUMNS).distinct()
        .withColumn(KEY, mobility_key_text())
    )


def _fact(partials: DataFrame, measures: list[str]) -> DataFrame:
    return partials.select(KEY, "date", *measures)


# --- dimensions as multiplicities ------------------------------------------

def case_dim_rows(partials: DataFrame) -> DataFrame:
    """Distinct (place key, province, cleaned country): clean_case_locations by key."""
    return (
        partials.select(KEY, *CASE_PLACE_COLUMNS)
        .distinct()
        .withColumn("country_region", rename_us(F.col("country_region")))
    )


def mobility_dim_rows(places: DataFrame) -> DataFrame:
    """Distinct (place key, code, regions, country): the location dimension by key."""
    return places.select(KEY, *MOBILITY_PLACE_COLUMNS)


def multiplicity(dim_rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """(place key, group columns, number of dimension rows)."""
    return dim_rows.groupBy(KEY, *group_cols).agg(F.count(F.lit(1)).alias(MULT))


def _sum_repeated(measures: list[str]) -> list[Column]:
    return [F.sum(F.col(m) * F.col(MULT)).alias(m) for m in measures]


def _mean_repeated(measures: list[str]) -> list[Column]:
    """Means over fact rows each repeated once per dimension row (``MULT`` times)."""
    return [
        _mean(F.sum(F.col(m) * F.col(MULT)), F.sum(F.when(F.col(m).isNotNull(), F.col(MULT)))).alias(m)
        for m in measures
    ]


# --- worldwide case totals -------------------------------------------------

def world_case_totals(cases: DataFrame) -> DataFrame:
    """Per (date, cleaned country): sums of the four case measures over joined facts."""
    partials = case_partials(cases)
    dims = multiplicity(case_dim_rows(partials), ["country_region"])
    return (
        _fact(partials, CASE_MEASURES).join(dims, KEY)
        .groupBy("date", "country_region")
        .agg(*_sum_repeated(CASE_MEASURES))
    )


def country_case_totals(cases: DataFrame, country: str = "United States") -> DataFrame:
    """Per date: case sums of places whose cleaned country equals ``country``."""
    partials = case_partials(cases)
    dims = multiplicity(case_dim_rows(partials).where(F.col("country_region") == country), [])
    return _fact(partials, CASE_MEASURES).join(dims, KEY).groupBy("date").agg(*_sum_repeated(CASE_MEASURES))


def state_label_case_totals(cases: DataFrame, state: str = "Texas", code: str = "TX") -> DataFrame:
    """Per date: case sums of places whose unsplit label is ``state`` or contains ``code``."""
    label = F.col("province_state")
    partials = case_partials(cases)
    dims = multiplicity(case_dim_rows(partials).where((label == state) | label.contains(code)), [])
    return _fact(partials, CASE_MEASURES).join(dims, KEY).groupBy("date").agg(*_sum_repeated(CASE_MEASURES))


# --- worldwide mobility means ----------------------------------------------

def world_mobility_means(mobility: DataFrame, by_code: bool = False,
                         measures: list[str] = MOBILITY_SHORT_MEASURES) -> DataFrame:
    """Per (date[, code], country): mobility means over joined facts, all grains mixed."""
    groups = (["country_region_code"] if by_code else []) + ["country_region"]
    dims = multiplicity(mobility_dim_rows(mobility_places(mobility)), groups)
    return (
        mobility_facts(mobility, measures).join(dims, KEY)
        .groupBy("date", *groups)
        .agg(*_mean_repeated(measures))
    )


def country_mobility_means(mobility: DataFrame, code: str = "US") -> DataFrame:
    """Per date: mobility means over places whose country code equals ``code``."""
    places = mobility_places(mobility.where(F.col("country_region_code") == code))
    dims = multiplicity(mobility_dim_rows(places), [])
    return (
        mobility_facts(mobility).join(dims, KEY)
        .groupBy("date").agg(*_mean_repeated(MOBILITY_SHORT_MEASURES))
    )


def region_mobility_means(mobility: DataFrame, region: str = "Texas") -> DataFrame:
    """Per (date, country) among places with ``sub_region_1 == region``; country dropped."""
    places = mobility_places(mobility.where(F.col("sub_region_1") == region))
    dims = multiplicity(mobility_dim_rows(places), ["country_region"])
    return (
        mobility_facts(mobility).join(dims, KEY)
        .groupBy("date", "country_region")
        .agg(*_mean_repeated(MOBILITY_SHORT_MEASURES))
        .drop("country_region")
    )


def cases_beside_mobility(cases: DataFrame, mobility: DataFrame, by_code: bool) -> DataFrame:
    """Confirmed sums beside workplace and residential means, matched on date and exact name.

    With ``by_code`` the mobility side keeps the country code as a group,
    so a country published under two codes gives two rows.
    """
    case_side = world_case_totals(cases).select("date", "country_region", "confirmed")
    mob_side = world_mobility_means(mobility, by_code, ["workplaces", "residential"])
    return case_side.join(mob_side, ["date", "country_region"]).select(
        "date", "country_region", "confirmed", "workplaces", "residential")


# --- US states and counties ------------------------------------------------

def county_state_names(county: DataFrame, codes: DataFrame) -> DataFrame:
    """The cleaned state dimension: distinct (integer state code, full state name)."""
    dim = county.select(
        strict_integer(F.col("state_fips_code"), "state_fips_code").alias("state_fips_code"),
        "state",
    ).distinct()
    return with_state_name(dim, "state", codes, "state_name").select("state_fips_code", "state_name")


def state_totals_covered_by_county_feed(cases: DataFrame, county: DataFrame,
                                        codes: DataFrame) -> DataFrame:
    """Per (date, state) worldwide-feed sums of confirmed and deaths for US places,
    kept where the county feed has a row for the same date and state name."""
    partials = case_partials(cases, ["confirmed", "deaths"])
    us_dims = (
        partials.where(F.col("country_region") == "US")
        .select(KEY, "province_state")
        .distinct()
    )
    split = split_county_label(us_dims, "province_state", codes).select(
        KEY, F.col("province_state").alias("state"))
    dims = multiplicity(split, ["state"])
    totals = (
        _fact(partials, ["confirmed", "deaths"]).join(dims, KEY)
        .groupBy("date", "state")
        .agg(*_sum_repeated(["confirmed", "deaths"]))
    )
    county_days = (
        county.select(
            strict_integer(F.col("state_fips_code"), "state_fips_code").alias("state_fips_code"),
            "date")
        .distinct()
        .join(county_state_names(county, codes), "state_fips_code")
        .select("date", F.col("state_name").alias("state"))
        .where(F.col("state").isNotNull())
        .distinct()
    )
    return totals.join(county_days, ["date", "state"], "left_semi")


def state_county_rows(county: DataFrame, codes: DataFrame, state: str = "Texas") -> DataFrame:
    """County feed rows of one state, named through the state and county dimensions.

    Not aggregated: each fact row appears once per matching dimension row,
    so a county code with two names gives two rows.  The published query
    also left-joins the worldwide feed's sums per date and county; that
    side is unique on its key and none of its columns are returned, so the
    join cannot change the rows and is left out.
    """
    fact = county.select(
        strict_integer(F.col("county_fips_code"), "county_fips_code").alias("county_fips_code"),
        strict_integer(F.col("state_fips_code"), "state_fips_code").alias("state_fips_code"),
        "date", "confirmed_cases", "deaths",
    )
    states = county_state_names(county, codes).where(F.col("state_name") == state)
    counties = county.select(
        strict_integer(F.col("county_fips_code"), "county_fips_code").alias("county_fips_code"),
        "county_name",
    ).distinct()
    return (
        fact.join(states, "state_fips_code")
        .join(counties, "county_fips_code")
        .select("date", F.col("county_name").alias("county"),
                F.col("confirmed_cases").alias("confirmed"), "deaths")
    )


def top_by_date(df: DataFrame, tie_breakers: list[str], limit: int) -> DataFrame:
    """Latest dates first, then ``tie_breakers`` ascending with nulls first; first ``limit`` rows."""
    return df.orderBy(F.col("date").desc(), *[F.col(c).asc_nulls_first() for c in tie_breakers]).limit(limit)
