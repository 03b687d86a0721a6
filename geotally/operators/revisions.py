"""Case reports as they were known at past times.

Reports come late and are restated.  Each version of a report is the current
one from its publication until the next version's, so a single pass over the
feed tells what was known at any number of past times at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.dates import utc_midnight
from geotally.operators.statistics import expected_total, fit_trend
from geotally.operators.timeseries import (
    CASE_PLACE,
    country_case_totals,
    fill_missing_case_days,
    latest_case_restatement,
    restatement_order,
)

DELAYS = (2, 7, 14, 28, 56)


def known_versions(cases: DataFrame) -> DataFrame:
    """Versions that were ever the current one of their (place, date) report, exact repeats once.

    ``replaced`` is when the next version was published, null for the last
    one; ``first`` marks a report's first version.  At a cut-off, rows published
    before it are known, so the current one has ``last_update < cut-off`` and
    isn't ``replaced`` before it.
    """
    report = Window.partitionBy(*CASE_PLACE, "date")
    newest_first = report.orderBy(*restatement_order())
    newer = F.lag("last_update").over(newest_first)
    rows = cases.withColumn("replaced", newer).withColumn("first", F.col("last_update") == F.min("last_update").over(report))
    return rows.where(F.col("replaced").isNull() | (F.col("replaced") != F.col("last_update")))


def case_reporting_triangle(cases: DataFrame, as_of: Column, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """Per country, date and delay: totals over its places as known ``delay`` days after the date.

    Only delays whose end is not after ``as_of`` appear.  Before any of a
    country's places has reported, ``places`` is 0 and the totals are null.
    """
    end = lambda delay: utc_midnight(F.date_add("date", delay))
    known = lambda delay: F.col("last_update") < end(delay)
    current = lambda delay: known(delay) & (F.col("replaced").isNull() | (F.col("replaced") >= end(delay)))
    # a first version also stands for the delays before it, so that no cell is missing
    told = F.filter(F.array(*map(F.lit, delays)), lambda d: (end(d) <= as_of) & (current(d) | F.col("first") & ~known(d)))
    rows = known_versions(cases).select("country_region", "date", "last_update", "confirmed", "deaths", F.explode(told).alias("delay"))
    is_known = known(F.col("delay"))
    return rows.groupBy("country_region", "date", "delay").agg(
        F.count_if(is_known).alias("places"), F.sum(F.when(is_known, F.col("confirmed"))).alias("confirmed"),
        F.sum(F.when(is_known, F.col("deaths"))).alias("deaths"))


def nowcast_recent_cases(cases: DataFrame, as_of: Column, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """Recent totals of each country, raised by what reports added later to earlier dates.

    From one delay to the next a country's totals grow by a factor, worked out
    over all dates that have both.  A date that hasn't reached the last delay
    is multiplied by the factors of the steps ahead.
    """
    cells = case_reporting_triangle(cases.where(F.col("last_update") < as_of), as_of, delays).where("country_region IS NOT NULL")
    day = Window.partitionBy("country_region", "date").orderBy("delay")
    measures = ("confirmed", "deaths")
    cells = cells.select("*", *(F.lead(m).over(day).alias(f"later_{m}") for m in measures), F.lead("delay").over(day).isNull().alias("newest"))
    both = lambda m, c: F.sum(F.when(F.col(m).isNotNull() & F.col(f"later_{m}").isNotNull(), F.col(c)))
    grown = lambda m: F.when((both(m, m) > 0) & (both(m, f"later_{m}") > 0), both(m, f"later_{m}") / both(m, m)).otherwise(1.0)
    steps = cells.groupBy("country_region", "delay").agg(*(grown(m).alias(m) for m in measures))
    steps = steps.groupBy("country_region").agg(F.collect_list(F.struct("delay", *measures)).alias("steps"))

    def expected(m: str) -> Column:
        ahead = F.filter("steps", lambda x: x["delay"] >= F.col("delay"))
        return (F.col(m) * F.aggregate(ahead, F.lit(1.0), lambda product, x: product * x[m])).alias(f"expected_{m}")

    recent = cells.where(F.col("newest") & (F.col("delay") < max(delays)))
    return recent.join(steps, "country_region").select("country_region", "date", "delay", *measures, *map(expected, measures))


def forecast_backtest(cases: DataFrame, first_date: dt.date, last_date: dt.date, warm_up: int = 56, horizon: int = 7,
                      history_days: int = 14) -> DataFrame:
    """Forecasts of the past, made each Monday from what was published by then, beside what came.

    Mondays lie at least ``warm_up`` days after ``first_date`` and ``horizon``
    days before ``last_date``.  A version counts for all Mondays on which it was
    the current one, so the feed is read once.  Of a place's series only the
    days that a trend is fitted on are worked out for each Monday.
    """
    start = first_date + dt.timedelta(days=warm_up)
    start += dt.timedelta(days=-start.weekday() % 7)
    origins = max(0, (last_date - dt.timedelta(days=horizon) - start).days // 7 + 1)
    # number of the first Monday that comes after an instant
    week = 7 * 86_400_000_000
    since = lambda at: F.greatest(F.lit(0), F.floor((F.unix_micros(at) - F.unix_micros(utc_midnight(F.lit(start)))) / week) + 1).cast("int")
    place, report = Window.partitionBy(*CASE_PLACE), [*CASE_PLACE, "date"]
    versions = known_versions(cases.where("country_region IS NOT NULL AND date IS NOT NULL")).select(
        *report, "confirmed", since(F.col("last_update")).alias("since"),
        F.when(F.col("replaced").isNull(), origins).otherwise(F.least(F.lit(origins), since(F.col("replaced")))).alias("until"))
    reports = versions.groupBy(*report).agg(
        F.collect_list(F.struct("since", "until", "confirmed")).alias("versions"), F.min("since").alias("known"),
        # from here on the report always has a total
        F.greatest(F.min("since"), F.max(F.when(F.col("confirmed").isNull(), F.col("until")))).alias("counted"))

    # per country, a date with a total for each Monday: its trend ends there or later
    counted = reports.where(F.col("counted") < origins).groupBy("country_region", "counted").agg(F.max("date").alias("date"))
    ends = counted.groupBy("country_region").agg(F.collect_list(F.struct("counted", "date")).alias("ends"))
    end = lambda origin: F.array_max(F.transform(F.filter("ends", lambda x: x["counted"] <= origin), lambda x: x["date"]))
    ends = ends.select("country_region", F.transform(F.sequence(F.lit(0), F.lit(max(0, origins - 1))), end).alias("ends"))

    following = place.orderBy("date")
    reports = reports.select("*", F.lead("date").over(following).alias("next"), F.lead("known").over(following).alias("next_known"))
    version = reports.join(ends, "country_region").select("*", F.explode("versions").alias("v")).where("v.since < v.until")

    def needed(origin: Column) -> Column:
        begin = F.date_sub(F.get("ends", origin), history_days)
        replaced = (F.col("next") <= begin) & (F.col("next_known") <= origin)
        return begin.isNotNull() & ((F.col("date") >= begin) | ~F.coalesce(replaced, F.lit(False)))

    rows = version.select(*CASE_PLACE, "date", "v.confirmed", "ends", F.explode(
        F.filter(F.sequence("v.since", F.col("v.until") - 1), needed)).alias("number"))
    following = Window.partitionBy(*CASE_PLACE, "number").orderBy("date")
    begin = F.greatest("date", F.date_sub(F.get("ends", "number"), history_days))
    until = F.coalesce(F.date_sub(F.lead("date").over(following), 1), F.col("date"))
    days = rows.select("country_region", "number", "confirmed", begin.alias("begin"), until.alias("end")).where("begin <= end")
    totals = days.select("country_region", "number", "confirmed", F.explode(F.sequence("begin", "end")).alias("date")).groupBy(
        "country_region", "number", "date").agg(F.sum("confirmed").alias("confirmed"))
    trends = fit_trend(totals, ["country_region", "number"], history_days)

    number = F.floor((F.datediff("date", F.lit(start)) - 1) / 7).cast("int")
    actual = country_case_totals(fill_missing_case_days(latest_case_restatement(cases))).where("confirmed IS NOT NULL").select(
        "country_region", "date", F.col("confirmed").alias("actual"), number.alias("number")).where(F.col("number").between(0, origins - 1))
    origin = F.date_add(F.lit(start), F.col("number") * 7)
    return (actual.join(trends, ["country_region", "number"], "left")
            .select("country_region", origin.alias("origin"), F.datediff("date", origin).alias("horizon"), "actual",
                    expected_total(F.col("date")).alias("forecast"))
            .where(F.col("horizon") <= horizon)
            .withColumn("absolute_error", F.abs(F.col("forecast") - F.col("actual"))))
