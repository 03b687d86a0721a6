"""The published analysis queries and views, each a function of (spark, feeds folder).

Queries return their top rows (latest dates first, with every other output
column as an ascending tie-breaker so the cut is deterministic); views
return all rows and leave ordering to the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import analysis as A
from geotally.operators import reconcile as R
from geotally.operators import timeseries as T
from geotally.sources import feeds
from geotally.sources.feeds import CASE_MEASURES, MOBILITY_SHORT_MEASURES


def world_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """All daily case totals per cleaned country (view v_world_cases)."""
    return A.world_case_totals(feeds.case_summary(spark, base_dir)).select(
        "date", "country_region", *CASE_MEASURES)


def world_cases_top(spark: SparkSession, base_dir: str, limit: int = 12) -> DataFrame:
    """Latest worldwide case totals per date and cleaned country."""
    return A.top_by_date(world_cases(spark, base_dir), ["country_region", *CASE_MEASURES], limit)


def world_mobility(spark: SparkSession, base_dir: str) -> DataFrame:
    """All daily mobility means per country, grains mixed (view v_world_mobility)."""
    return A.world_mobility_means(feeds.mobility_report(spark, base_dir)).select(
        "date", "country_region", *MOBILITY_SHORT_MEASURES)


def world_mobility_top(spark: SparkSession, base_dir: str, limit: int = 12) -> DataFrame:
    """Latest worldwide mobility means per date and country."""
    return A.top_by_date(world_mobility(spark, base_dir), ["country_region", *MOBILITY_SHORT_MEASURES],
                         limit)


def cases_vs_mobility_top(spark: SparkSession, base_dir: str, limit: int = 12) -> DataFrame:
    """Confirmed cases beside workplace and residential means; mobility grouped by code too."""
    rows = A.cases_beside_mobility(feeds.case_summary(spark, base_dir),
                                   feeds.mobility_report(spark, base_dir), by_code=True)
    return A.top_by_date(rows, ["country_region", "confirmed", "workplaces", "residential"], limit)


def world_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """All matched (date, country) rows of cases beside mobility grouped by name (view v_world_cross)."""
    return A.cases_beside_mobility(feeds.case_summary(spark, base_dir),
                                   feeds.mobility_report(spark, base_dir), by_code=False)


def country_cases(spark: SparkSession, base_dir: str, country: str = "United States") -> DataFrame:
    return A.country_case_totals(feeds.case_summary(spark, base_dir), country).select(
        "date", *CASE_MEASURES)


def country_cases_top(spark: SparkSession, base_dir: str, country: str = "United States",
                      limit: int = 5) -> DataFrame:
    """One country's daily case totals, latest dates first."""
    return A.top_by_date(country_cases(spark, base_dir, country), CASE_MEASURES, limit)


def country_mobility(spark: SparkSession, base_dir: str, code: str = "US") -> DataFrame:
    """All dates of one country code's mobility means (view v_us_mobility)."""
    return A.country_mobility_means(feeds.mobility_report(spark, base_dir), code).select(
        "date", *MOBILITY_SHORT_MEASURES)


def country_mobility_top(spark: SparkSession, base_dir: str, code: str = "US",
                         limit: int = 5) -> DataFrame:
    """One country code's daily mobility means, latest dates first."""
    return A.top_by_date(country_mobility(spark, base_dir, code), MOBILITY_SHORT_MEASURES, limit)


def us_cases_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """All (date, state) worldwide-feed totals also covered by the county feed (view v_us_cases_by_state)."""
    return A.state_totals_covered_by_county_feed(
        feeds.case_summary(spark, base_dir), feeds.county_summary(spark, base_dir),
        feeds.state_codes(spark, base_dir)).select("date", "state", "confirmed", "deaths")


def state_cases_both_feeds_top(spark: SparkSession, base_dir: str, limit: int = 12) -> DataFrame:
    """Top rows of the state totals that both feeds cover."""
    return A.top_by_date(us_cases_by_state(spark, base_dir), ["state", "confirmed", "deaths"], limit)


def state_cases_top(spark: SparkSession, base_dir: str, state: str = "Texas", code: str = "TX",
                    limit: int = 5) -> DataFrame:
    """One state's daily case totals from unsplit labels, latest dates first."""
    rows = A.state_label_case_totals(feeds.case_summary(spark, base_dir), state, code).select(
        "date", *CASE_MEASURES)
    return A.top_by_date(rows, CASE_MEASURES, limit)


def region_mobility(spark: SparkSession, base_dir: str, region: str = "Texas") -> DataFrame:
    """All (date, hidden country) mobility means of one region (view v_tx_mobility)."""
    return A.region_mobility_means(feeds.mobility_report(spark, base_dir), region).select(
        "date", *MOBILITY_SHORT_MEASURES)


def state_mobility_top(spark: SparkSession, base_dir: str, region: str = "Texas",
                       limit: int = 5) -> DataFrame:
    """One region's daily mobility means, latest dates first."""
    return A.top_by_date(region_mobility(spark, base_dir, region), MOBILITY_SHORT_MEASURES, limit)


def state_counties(spark: SparkSession, base_dir: str, state: str = "Texas") -> DataFrame:
    """All county rows of one state, named through both dimensions (view v_tx_cases_by_county)."""
    return A.state_county_rows(feeds.county_summary(spark, base_dir),
                               feeds.state_codes(spark, base_dir), state)


def state_counties_top(spark: SparkSession, base_dir: str, state: str = "Texas",
                       limit: int = 12) -> DataFrame:
    """Top county rows of one state."""
    return A.top_by_date(state_counties(spark, base_dir, state), ["county", "confirmed", "deaths"], limit)


def state_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each US state's daily confirmed totals from the worldwide feed beside the county feed's."""
    return R.state_feed_reconciliation(feeds.case_summary(spark, base_dir), feeds.county_summary(spark, base_dir),
                                       feeds.state_codes(spark, base_dir))


def county_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each US county's daily confirmed totals from both feeds, by county code."""
    return R.county_feed_reconciliation(T.latest_case_restatement(feeds.case_summary(spark, base_dir)),
                                        feeds.county_summary(spark, base_dir))


def state_mobility_vs_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each US state's daily workplace and residential mobility beside its county-feed confirmed total."""
    return R.state_mobility_vs_cases(feeds.mobility_report(spark, base_dir), feeds.county_summary(spark, base_dir),
                                     feeds.state_codes(spark, base_dir))
