"""Daily time-series operators on the case and mobility feeds.

A case place is (province_state, country_region, admin2) and a mobility
place (country_region_code, country_region, sub_region_1, sub_region_2);
nulls equal nulls and text compares exactly.  Window operators partition
by place or by country, whose groups hold at most one row per calendar day
after deduplication, so no task ever receives more than a place's or a
country's day count, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.cleanse import rename_us
from geotally.functions.dates import utc_day
from geotally.operators.model import strict_integer
from geotally.operators.shuffles import spread_by
from geotally.sources.feeds import CASE_COLUMNS, MOBILITY_MEASURES, MOBILITY_SHORT_MEASURES

CASE_PLACE = ["province_state", "country_region", "admin2"]
MOBILITY_PLACE = ["country_region_code", "country_region", "sub_region_1", "sub_region_2"]

# Order of versions of one (place, date) report: the latest publication
# wins, then the greater counts (null lowest), then the smaller
# coordinates and codes (null first).
def restatement_order() -> list[Column]:
    """Order of versions of one (place, date) report, winner first."""
    return [
        F.col("last_update").desc(),
        F.col("confirmed").desc_nulls_last(),
        F.col("deaths").desc_nulls_last(),
        F.col("recovered").desc_nulls_last(),
        F.col("active").desc_nulls_last(),
        F.col("latitude").asc_nulls_first(),
        F.col("longitude").asc_nulls_first(),
        F.col("fips").asc_nulls_first(),
        F.col("combined_key").asc_nulls_first(),
    ]


def version_rank() -> Column:
    """Sorts as ``restatement_order`` does, winner smallest, for use in ``min``.

    Counts are negated, and a null one comes after all others.
    """
    def greatest_first(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"no_{c}"), (-F.col(c)).alias(c)]

    return F.struct((-F.unix_micros("last_update")).alias("last_update"),
                    *(x for c in ("confirmed", "deaths", "recovered", "active") for x in greatest_first(c)),
                    "latitude", "longitude", "fips", "combined_key")


def day_number(column: Column) -> Column:
    """Days since 1970-01-01, for calendar range windows."""
    return F.unix_date(column)


def latest_case_restatement(cases: DataFrame) -> DataFrame:
    """The winning version of each (place, date) report; exact repeats collapse."""
    w = Window.partitionBy(*CASE_PLACE, "date").orderBy(*restatement_order())
    return cases.withColumn("_version", F.row_number().over(w)).where("_version = 1").select(*CASE_COLUMNS)


def latest_place_snapshot(latest: DataFrame) -> DataFrame:
    """Each case place's report with the greatest date.

    A grouped ``max_by`` instead of a window: partial aggregation keeps
    one candidate per place per task before the shuffle.
    """
    picked = F.max_by(F.struct("date", "confirmed", "deaths", "recovered", "active", "last_update"),
                      F.col("date"))
    return latest.groupBy(*CASE_PLACE).agg(picked.alias("_s")).select(
        *CASE_PLACE, "_s.date", "_s.confirmed", "_s.deaths", "_s.recovered", "_s.active",
        "_s.last_update")


def daily_new_cases(latest: DataFrame) -> DataFrame:
    """Daily increments of confirmed and deaths against the place's previous report."""
    w = Window.partitionBy(*CASE_PLACE).orderBy("date")

    def increment(c: str) -> Column:
        prev = F.lag(c).over(w)
        first = F.lag("date").over(w).isNull()
        return F.when(first, F.col(c)).otherwise(F.col(c) - prev)

    return latest.select(*CASE_PLACE, "date", "confirmed", "deaths",
                         increment("confirmed").alias("new_confirmed"),
                         increment("deaths").alias("new_deaths"))


def country_new_cases(new_cases: DataFrame) -> DataFrame:
    """Per (non-null country, date): new confirmed summed over places, nulls as 0."""
    return (new_cases.where(F.col("country_region").isNotNull())
            .groupBy("country_region", "date")
            .agg(F.sum(F.coalesce(F.col("new_confirmed"), F.lit(0))).alias("new_confirmed")))


def rolling_week_new_cases(new_cases: DataFrame) -> DataFrame:
    """Country daily new cases with the mean over the seven calendar days ending that day."""
    daily = country_new_cases(new_cases)
    w = Window.partitionBy("country_region").orderBy(day_number(F.col("date"))).rangeBetween(-6, 0)
    return daily.select("country_region", "date", "new_confirmed",
                        (F.sum("new_confirmed").over(w) / F.lit(7.0)).alias("avg_7d"))


def fill_missing_case_days(latest: DataFrame) -> DataFrame:
    """One row per place and calendar day between its first and last report.

    Each report is followed by copies of itself for the days up to the
    place's next report, so gaps carry the latest earlier row forward
    (nulls included) without a calendar join.
    """
    w = Window.partitionBy(*CASE_PLACE).orderBy("date")
    nxt = F.lead("date").over(w)
    spans = latest.select(*CASE_PLACE, "date", "confirmed", "deaths", nxt.alias("_next"))
    days = F.sequence(F.col("date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date")))
    return spans.select(*CASE_PLACE, F.explode(days).alias("_day"), "date", "confirmed", "deaths").select(
        *CASE_PLACE, F.col("_day").alias("date"), "confirmed", "deaths",
        (F.col("_day") != F.col("date")).alias("filled"))


def location_coordinate_history(latest: DataFrame) -> DataFrame:
    """Runs of unchanged (latitude, longitude) per place as versions with validity dates."""
    rows = latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    w = Window.partitionBy(*CASE_PLACE).orderBy("date")
    changed = (F.lag("latitude").over(w).isNull()
               | (F.lag("latitude").over(w) != F.col("latitude"))
               | (F.lag("longitude").over(w) != F.col("longitude")))
    versions = rows.select(*CASE_PLACE, "date", "latitude", "longitude",
                           F.when(changed, 1).otherwise(0).alias("_start"))
    versions = versions.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return versions.groupBy(*CASE_PLACE, "_version").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        F.min("date").alias("valid_from"), F.max("date").alias("valid_to"),
    ).select(*CASE_PLACE, "latitude", "longitude", "valid_from", "valid_to")


def missing_report_days(mobility: DataFrame) -> DataFrame:
    """Calendar days strictly inside a mobility place's span on which it has no row."""
    dates = mobility.select(*MOBILITY_PLACE, "date")
    w = Window.partitionBy(*MOBILITY_PLACE).orderBy("date")
    gaps = dates.select(*MOBILITY_PLACE, "date", F.lead("date").over(w).alias("_next")).where(
        F.datediff("_next", "date") > 1)
    return gaps.select(*MOBILITY_PLACE, F.explode(
        F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("missing_date"))


# --- country totals ----------------------------------------------------------

def country_case_totals(latest: DataFrame, rename: bool = False) -> DataFrame:
    """Per (non-null country, date): sums of confirmed and deaths, nulls skipped.

    With ``rename`` the case feed's 'US' is read as 'United States' first,
    for matching against the mobility feed's names.
    """
    country = rename_us(F.col("country_region")) if rename else F.col("country_region")
    return (latest.select(country.alias("country_region"), "date", "confirmed", "deaths")
            .where(F.col("country_region").isNotNull())
            .groupBy("country_region", "date")
            .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")))


def case_fatality_ratio(latest: DataFrame) -> DataFrame:
    totals = country_case_totals(latest)
    ratio = F.when((F.col("confirmed") > 0) & F.col("deaths").isNotNull(),
                   F.col("deaths") / F.col("confirmed"))
    return totals.select("country_region", "date", "confirmed", "deaths", ratio.alias("ratio"))


def first_case_dates(latest: DataFrame) -> DataFrame:
    positive = country_case_totals(latest).where(F.col("confirmed") > 0)
    return positive.groupBy("country_region").agg(
        F.min("date").alias("first_date"), F.min_by("confirmed", "date").alias("confirmed"))


def days_since_threshold(latest: DataFrame, threshold: int = 100) -> DataFrame:
    totals = country_case_totals(latest)
    w = Window.partitionBy("country_region")
    t0 = F.min(F.when(F.col("confirmed") >= threshold, F.col("date"))).over(w)
    return (totals.select("country_region", "date", "confirmed", t0.alias("_t0"))
            .where(F.col("date") >= F.col("_t0"))
            .select("country_region", "date",
                    F.datediff("date", "_t0").cast("int").alias("day_number"), "confirmed"))


def top_growth_countries(latest: DataFrame, last_date: Column, k: int = 10, window_days: int = 7) -> DataFrame:
    """The ``k`` countries whose total grew most from ``last_date - window_days`` to ``last_date``."""
    totals = country_case_totals(latest).where(F.col("confirmed").isNotNull())
    end = totals.where(F.col("date") == last_date).select("country_region", F.col("confirmed"))
    start = totals.where(F.col("date") == F.date_sub(last_date, window_days)).select(
        "country_region", F.col("confirmed").alias("_start"))
    return (end.join(start, "country_region")
            .select("country_region", "confirmed", (F.col("confirmed") - F.col("_start")).alias("growth"))
            .orderBy(F.col("growth").desc(), F.col("country_region").asc())
            .limit(k))


# --- county feed -------------------------------------------------------------

def state_daily_rank(county: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (date, state name): confirmed sum and its competition rank that day."""
    lookup = codes.select(F.col("code").alias("state"), F.col("name").alias("_name"))
    named = county.distinct().join(lookup, "state")
    sums = named.groupBy("date", F.col("_name").alias("state")).agg(
        F.sum("confirmed_cases").alias("confirmed"))
    w = Window.partitionBy("date").orderBy(F.col("confirmed").desc())
    return sums.select("date", "state", "confirmed", F.rank().over(w).cast("int").alias("rank"))


def case_hierarchy_rollup(county: DataFrame) -> DataFrame:
    """County, state and national daily totals of the county feed in one table."""
    rolled = county.distinct().rollup("date", "state", "county_fips_code").agg(
        F.sum("confirmed_cases").alias("confirmed_cases"), F.sum("deaths").alias("deaths"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "county").when(F.col("_gid") == 1, "state")
             .when(F.col("_gid") == 3, "nation"))
    return rolled.where(F.col("_gid") <= 3).select(
        "date", level.alias("level"), "state", "county_fips_code", "confirmed_cases", "deaths")


# --- mobility feed -------------------------------------------------------------

def mobility_weekly_country(mobility: DataFrame) -> DataFrame:
    week = F.trunc("date", "week")
    return (mobility.where(F.col("country_region").isNotNull())
            .groupBy("country_region", week.alias("week_start"))
            .agg(*[F.avg(raw).alias(short) for raw, short in MOBILITY_MEASURES]))


def mobility_long_format(fact: DataFrame) -> DataFrame:
    """One row per fact row and non-null measure."""
    return (fact.unpivot(["location_id", "date"], MOBILITY_SHORT_MEASURES, "category", "value")
            .where(F.col("value").isNotNull()))


def mobility_grain(mobility: DataFrame) -> Column:
    return (F.when(F.col("sub_region_1").isNull() & F.col("sub_region_2").isNull(), "country")
            .when(F.col("sub_region_2").isNull(), "province").otherwise("district"))


def mobility_grain_rollup(mobility: DataFrame) -> DataFrame:
    return (mobility.where(F.col("country_region").isNotNull())
            .groupBy("country_region", "date", mobility_grain(mobility).alias("grain"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("workplaces_percent_change_from_baseline").alias("workplaces")))


def mobility_recovery_date(mobility: DataFrame, start: str = "2020-04-01", level: float = -10,
                           days: int = 7) -> DataFrame:
    """First day from ``start`` closing ``days`` consecutive days of country-level workplace
    mobility at or above ``level``; null when there is none."""
    daily = (mobility.where(F.col("sub_region_1").isNull() & F.col("sub_region_2").isNull()
                            & F.col("country_region").isNotNull())
             .groupBy("country_region", "date")
             .agg(F.avg("workplaces_percent_change_from_baseline").alias("_value")))
    w = Window.partitionBy("country_region").orderBy(day_number(F.col("date"))).rangeBetween(-(days - 1), 0)
    good = F.count(F.when(F.col("_value") >= level, 1)).over(w) == days
    flagged = daily.select("country_region", "date", good.alias("_ok"))
    return flagged.groupBy("country_region").agg(
        F.min(F.when(F.col("_ok") & (F.col("date") >= F.lit(start).cast("date")), F.col("date")))
        .alias("recovery_date"))


DOUBLING_SCHEMA = "country_region string, date date, confirmed bigint, doubling_days int"


def _doubling_days(pdf):
    """For each date with a positive total C, days back to the latest earlier date whose
    total is at most C / 2.

    Earlier dates are kept on a stack of strictly increasing totals: a date
    followed by a later date with a total no greater can never be the
    latest qualifying date again.  Each query is a binary search on it.
    """
    import bisect

    import pandas as pd

    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    totals, dates, answers = [], [], []
    for day, total in zip(pdf["date"], pdf["confirmed"]):
        has_total = not pd.isna(total)
        days = None
        if has_total and total > 0:
            pos = bisect.bisect_right(totals, int(total) // 2)
            if pos > 0:
                days = (day - dates[pos - 1]).days
        answers.append(days)
        if has_total:
            while totals and totals[-1] >= total:
                totals.pop()
                dates.pop()
            totals.append(int(total))
            dates.append(day)
    out = pdf.assign(doubling_days=pd.array(answers, dtype="Int32"))
    out = out[out["confirmed"].notna() & (out["confirmed"] > 0)]
    return out[["country_region", "date", "confirmed", "doubling_days"]]


def doubling_time(latest: DataFrame) -> DataFrame:
    """Per (country, date) with a positive total: days since the total was at most half."""
    totals = country_case_totals(latest).select("country_region", "date", "confirmed")
    return totals.groupBy("country_region").applyInPandas(_doubling_days, DOUBLING_SCHEMA)


COUNTY_PLACE = ["state", "county_fips_code"]


def county_daily_new_cases(county: DataFrame) -> DataFrame:
    """Daily increments of the county feed per (state, integer county code).

    Exact repeated rows count once.  A county code carried under two names
    on one day sums both rows, as the state and national rollups do.  The
    increment is against the county's previous reported day (not
    necessarily the calendar day before); on its first day it is the total.
    Statewide unallocated rows (code 0) are one place per state.
    """
    daily = (county.distinct()
             .select("state", strict_integer(F.col("county_fips_code"), "county_fips_code").alias("county_fips_code"),
                     "date", "confirmed_cases", "deaths")
             .groupBy(*COUNTY_PLACE, "date")
             .agg(F.sum("confirmed_cases").alias("confirmed_cases"), F.sum("deaths").alias("deaths")))
    w = Window.partitionBy(*COUNTY_PLACE).orderBy("date")
    first = F.lag("date").over(w).isNull()

    def increment(c: str) -> Column:
        return F.when(first, F.col(c)).otherwise(F.col(c) - F.lag(c).over(w))

    return daily.select(*COUNTY_PLACE, "date", "confirmed_cases", "deaths",
                        increment("confirmed_cases").alias("new_cases"), increment("deaths").alias("new_deaths"))


def place_reporting_lag(cases: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per case place: how many days after the reported day its reports are published.

    The lag of a report is the UTC calendar day of last_update minus its
    date, over every published version (repeats and restatements
    included).  ``late_share`` is the share of reports published more
    than ``late_after_days`` days after their date, which a stream with
    that lateness would set aside.  Each group holds one place's reports,
    bounded by its days times its restatements.
    """
    lag = F.datediff(utc_day(F.col("last_update")), F.col("date"))
    return (cases.select(*CASE_PLACE, lag.alias("_lag"))
            .groupBy(*CASE_PLACE)
            .agg(F.count(F.lit(1)).alias("reports"), F.min("_lag").alias("min_lag_days"),
                 F.median("_lag").alias("median_lag_days"), F.max("_lag").alias("max_lag_days"),
                 F.avg(F.when(F.col("_lag") > late_after_days, 1.0).otherwise(0.0)).alias("late_share")))


def mobility_place_coverage(mobility: DataFrame) -> DataFrame:
    """Per country and day, the places that report each measure beside all places the country has.

    Region names that differ in case or outer spaces are one place.  Every
    country has a row for every day on which any country reports.
    """
    level = lambda c: F.lower(F.trim(c)).alias(c)
    rows = mobility.where(F.col("country_region").isNotNull()).select(
        "country_region", level("sub_region_1"), level("sub_region_2"), "date",
        *(F.col(raw).isNotNull().alias(short) for raw, short in MOBILITY_MEASURES))
    place_day = ["country_region", "sub_region_1", "sub_region_2", "date"]
    place_days = spread_by(rows, *place_day, count=mobility.count()).groupBy(*place_day).agg(
        *(F.max(c).cast("bigint").alias(c) for c in MOBILITY_SHORT_MEASURES))
    reported = place_days.groupBy("country_region", "date").agg(
        F.count(F.lit(1)).alias("reporting"), *(F.sum(c).alias(c) for c in MOBILITY_SHORT_MEASURES))
    # one entry per calendar day
    days = sorted(r.date for r in rows.select("date").distinct().collect())
    places = (rows.select("country_region", "sub_region_1", "sub_region_2").distinct()
              .groupBy("country_region").agg(F.count(F.lit(1)).alias("places")))
    grid = places.select("*", F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("date"))
    return grid.join(reported, ["country_region", "date"], "left").select(
        "country_region", "date", "places", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("reporting", *MOBILITY_SHORT_MEASURES)))
