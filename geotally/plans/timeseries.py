"""Time-series jobs over the case and mobility feeds, each a function of (spark, feeds folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import timeseries as T
from geotally.plans.model import mobility_fact_rows
from geotally.sources import feeds


def latest_case_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest published version of each place's daily case report."""
    return T.latest_case_restatement(feeds.case_summary(spark, base_dir))


def latest_place_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent report of every case place."""
    return T.latest_place_snapshot(latest_case_restatement(spark, base_dir))


def daily_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily increments of each place's cumulative confirmed and deaths."""
    return T.daily_new_cases(latest_case_restatement(spark, base_dir))


def rolling_week_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily new cases per country with their trailing seven-day mean."""
    return T.rolling_week_new_cases(daily_new_cases(spark, base_dir))


def fill_missing_case_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar day of each case place's span, gaps carried forward."""
    return T.fill_missing_case_days(latest_case_restatement(spark, base_dir))


def location_coordinate_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of each case place's coordinates with validity dates."""
    return T.location_coordinate_history(latest_case_restatement(spark, base_dir))


def missing_report_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days missing inside each mobility place's reporting span."""
    return T.missing_report_days(feeds.mobility_report(spark, base_dir))


def case_fatality_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily deaths over confirmed per country."""
    return T.case_fatality_ratio(latest_case_restatement(spark, base_dir))


def first_case_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first date each country's total is positive."""
    return T.first_case_dates(latest_case_restatement(spark, base_dir))


def days_since_hundredth_case(spark: SparkSession, base_dir: str, threshold: int = 100) -> DataFrame:
    """Country curves aligned on the day each first reached ``threshold`` cases."""
    return T.days_since_threshold(latest_case_restatement(spark, base_dir), threshold)


def top_growth_countries(spark: SparkSession, base_dir: str, k: int = 10, window_days: int = 7) -> DataFrame:
    """Countries with the greatest confirmed growth over the last week of data."""
    cases = feeds.case_summary(spark, base_dir)
    last = cases.select(F.max("date")).scalar()
    return T.top_growth_countries(T.latest_case_restatement(cases), last, k, window_days)


def state_daily_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """US states ranked by the county feed's confirmed total each day."""
    return T.state_daily_rank(feeds.county_summary(spark, base_dir), feeds.state_codes(spark, base_dir))


def case_hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """County, state and national daily totals of the county feed."""
    return T.case_hierarchy_rollup(feeds.county_summary(spark, base_dir))


def mobility_weekly_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mobility means per country."""
    return T.mobility_weekly_country(feeds.mobility_report(spark, base_dir))


def mobility_long_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mobility fact unpivoted to one row per place, day and category."""
    return T.mobility_long_format(mobility_fact_rows(spark, base_dir))


def mobility_grain_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily workplace mobility per country and place grain."""
    return T.mobility_grain_rollup(feeds.mobility_report(spark, base_dir))


def mobility_recovery_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """First week-long return of country-level workplace mobility to near baseline."""
    return T.mobility_recovery_date(feeds.mobility_report(spark, base_dir))


def doubling_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each country's confirmed total took to double, per day."""
    return T.doubling_time(latest_case_restatement(spark, base_dir))


def county_daily_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily increments of confirmed cases and deaths per county from the county feed."""
    return T.county_daily_new_cases(feeds.county_summary(spark, base_dir))


def place_reporting_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per case place: publication delay of its reports in days."""
    return T.place_reporting_lag(feeds.case_summary(spark, base_dir))


def mobility_place_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places that report each mobility measure, per country and day, beside all places of the country."""
    return T.mobility_place_coverage(feeds.mobility_report(spark, base_dir))
