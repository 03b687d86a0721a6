"""Jobs on case reports as they were known at past times, each a function of (spark, feeds folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.dates import utc_midnight
from geotally.operators import revisions as R
from geotally.sources import feeds


def case_reporting_triangle(spark: SparkSession, base_dir: str, delays: tuple[int, ...] = R.DELAYS) -> DataFrame:
    """Each country's daily totals as known 2 to 56 days after the date."""
    cases = feeds.case_summary(spark, base_dir)
    newest = cases.agg(F.unix_micros(F.max("last_update"))).first()[0]
    return R.case_reporting_triangle(cases, F.timestamp_micros(F.lit(newest).cast("bigint")), delays)


def nowcast_recent_cases(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each country's recent totals corrected for reports still to come.

    ``as_of`` is the day whose start (UTC) ends what is known, by default two days after the last date.
    """
    cases = feeds.case_summary(spark, base_dir)
    if as_of is None:
        as_of = cases.agg(F.date_add(F.max("date"), 2)).first()[0]
    return R.nowcast_recent_cases(cases, utc_midnight(F.lit(as_of).cast("date")))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the weekly case forecast would have been off on past dates."""
    cases = feeds.case_summary(spark, base_dir)
    first, last = cases.agg(F.min("date"), F.max("date")).first()
    return R.forecast_backtest(cases, first or dt.date(2020, 1, 1), last or dt.date(2020, 1, 1))
