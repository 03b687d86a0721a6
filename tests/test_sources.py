"""CSV file loading round trip and plan properties of the analysis queries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from geotally.plans import analysis as P

from .conftest import data_dir


QUERIES = [P.world_cases_top, P.world_mobility_top, P.cases_vs_mobility_top, P.country_cases_top,
           P.country_mobility_top, P.state_cases_both_feeds_top, P.state_cases_top, P.state_mobility_top,
           P.state_counties_top, P.state_feed_reconciliation, P.county_feed_reconciliation]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_analysis_plans_stay_in_the_jvm(spark, query):
    base = data_dir("sf0.01")
    plan = query(spark, base)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("EvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "PushedFilters" in plan or "Scan parquet" in plan
