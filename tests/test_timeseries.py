"""Time-series jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from geotally.operators import shuffles
from geotally.operators.timeseries import mobility_place_coverage
from geotally.sources.feeds import MOBILITY_RAW_MEASURES

CASES = [
    "latest_case_restatement", "latest_place_snapshot", "daily_new_cases", "rolling_week_new_cases",
    "fill_missing_case_days", "location_coordinate_history", "missing_report_days",
    "case_fatality_ratio", "first_case_dates", "days_since_hundredth_case", "doubling_time",
    "top_growth_countries", "state_daily_rank", "case_hierarchy_rollup", "mobility_weekly_country",
    "mobility_grain_rollup", "mobility_recovery_date", "county_daily_new_cases",
    "place_reporting_lag", "mobility_place_coverage",
]
ORDERED = {"top_growth_countries"}


def test_coverage_groups_places_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 100)
    place = "'XX' AS country_region_code, 'X' AS country_region, CAST(id % 50 AS string) AS sub_region_1, '' AS sub_region_2"
    rows = spark.range(1000).selectExpr(*place.split(", "), "date_add(DATE'2020-03-01', CAST(id % 3 AS int)) AS date",
                                        *(f"id AS {raw}" for raw in MOBILITY_RAW_MEASURES))
    out = mobility_place_coverage(rows)
    assert ", 10), REPARTITION_BY_NUM" in out._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[2:] for r in out.collect()} == {(50,) * 8}
