"""Shared places and the panel over them against plain Python, on feeds made up here."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from geotally.operators import places as P
from geotally.operators.timeseries import CASE_PLACE, latest_case_restatement, version_rank
from geotally.plans import places as jobs
from geotally.sources import feeds
from geotally.sources.feeds import CASE_SCHEMA, MOBILITY_MEASURES, MOBILITY_SCHEMA

from .conftest import data_dir, rows_of

CODES = {"tx": "texas", "dc": "district of columbia", "ny": "new york"}
COUNTY_SCHEMA = "county_fips_code string, county_name string, state string, state_fips_code string, date date, confirmed_cases bigint, deaths bigint"


def shared(country, state, county, codes=CODES):
    """The shared place of three raw names."""
    def plain(x):
        x = "".join(c for c in unicodedata.normalize("NFD", (x or "").lower()) if unicodedata.category(c) != "Mn")
        return " ".join(x.split()) or None

    country, state, county = map(plain, (country, state, county))
    if country == "us":
        country = "united states"
    elif country and country.count(",") == 1 and all(country.split(", ")) and ", " in country:
        country = " ".join(reversed(country.split(", ")))
    if country == "united states":
        parts = [x.strip() for x in (state or "").split(",")]
        if county is None and len(parts) == 2 and parts[0] and parts[1] in codes:
            county, state = parts
        state = codes.get(state, state)
        county = county.removesuffix(" county") if county else None
    return country, state, county


def random_feeds(spark):
    rng = random.Random(9)
    countries = ["US", "us ", "United  States", "Korea, South", "South Korea", "KOREA, SOUTH", "Córdoba", "cordoba", "A, B, C", None, " "]
    states = ["Texas", "TEXAS", "tx", "Travis, TX", "Travis County,TX", "Travis , tx", ",TX", "Washington, D.C.", "NY", "Ñandú", None, ""]
    counties = ["Travis", "travis county", "Travis County ", "County", "King's", None, None, None, " "]
    place = lambda: (rng.choice(countries), rng.choice(states), rng.choice(counties))
    day = lambda: dt.date(2020, 4, rng.randrange(1, 4))
    count = lambda: rng.choice([None, *range(4)])
    at = lambda: dt.datetime(2020, 4, 5, rng.randrange(3), tzinfo=dt.timezone.utc)
    mobility = [("XX", *place(), day(), *(count() for _ in MOBILITY_MEASURES)) for _ in range(2500)]
    cases = [(s, c, day(), rng.choice([None, 1.5, 2.5]), None, *(count() for _ in range(4)), rng.choice([None, "1", "2"]), a, None, at())
             for c, s, a in (place() for _ in range(2500))]
    county = [("1", rng.choice([x for x in counties if x]), rng.choice([x for x in states if x]), "1", day(), rng.randrange(9), None) for _ in range(500)]
    mobility, cases, county = (rows + rows[:300] for rows in (mobility, cases, county))
    return mobility, cases, county


def frames(spark, mobility, cases, county):
    codes = spark.createDataFrame([(k.upper(), v.title()) for k, v in CODES.items()], "code string, name string")
    return (spark.createDataFrame(mobility, MOBILITY_SCHEMA), spark.createDataFrame(cases, CASE_SCHEMA),
            spark.createDataFrame(county, COUNTY_SCHEMA), codes)


def test_places_and_panel_on_odd_spellings(spark):
    mobility, cases, county = random_feeds(spark)
    tables = frames(spark, mobility, cases, county)
    places = [{shared(*r[1:4]) for r in mobility}, {shared(r[1], r[0], r[10]) for r in cases}, {shared("US", r[2], r[1]) for r in county}]
    want = {(*p, *(p in own for own in places)) for p in set().union(*places) if p[0]}
    got = P.unified_place_dim(*tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 60

    panel: dict[tuple, list] = {}
    for r in set(mobility):
        panel.setdefault((*shared(*r[1:4]), r[4]), [[], [], []])[0].append(r[5:])
    for r in cases:
        low = lambda x: (x is not None, x or 0)
        rank = (r[12].timestamp(), *(low(x) for x in r[5:9]), -(r[3] or 0), *((-ord(x) if x else 0) for x in r[9:10]))
        panel.setdefault((*shared(r[1], r[0], r[10]), r[2]), [[], [], []])[1].append((rank, r[5], r[6]))
    for r in county:
        panel.setdefault((*shared("US", r[2], r[1]), r[4]), [[], [], []])[2].append(r[5])
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    want = [(*key, *(max(c, key=lambda x: x[0])[1:] if c else (None, None)), max(n, default=None),
             *(mean([r[i] for r in m if r[i] is not None]) for i in range(6))) for key, (m, c, n) in panel.items() if key[0]]
    got = P.place_day_panel(*tables).collect()
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)


def test_panel_takes_one_shuffle(spark):
    base = data_dir("sf0.001")
    tables = (read(spark, base) for read in (feeds.mobility_report, feeds.case_summary, feeds.county_summary, feeds.state_codes))
    plan = P.place_day_panel(*tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_panel_moves_only_what_decides_totals(spark):
    plan = P.place_day_panel(*frames(spark, *random_feeds(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert "deaths, " in plan and "combined_key, combined_key#" not in plan and "latitude, latitude#" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_panel_covers_the_dimension(spark, folder):
    base = data_dir(folder)
    if not os.path.exists(base):
        pytest.skip("no such feeds")
    panel, places = jobs.place_day_panel(spark, base), jobs.unified_place_dim(spark, base)
    found = {tuple(r) for r in panel.select(*P.SHARED_PLACE).distinct().collect()}
    assert found == {tuple(r)[:3] for r in places.collect()} and panel.count() == panel.select(*P.SHARED_PLACE, "date").distinct().count()
    codes = dict(duckdb.sql(f"SELECT lower(code), lower(name) FROM '{base}/state_codes.parquet'").fetchall())
    raw = duckdb.sql(f"SELECT DISTINCT country_region, province_state, admin2 FROM '{base}/case_summary.parquet'").fetchall()
    assert {shared(*r, codes) for r in raw if shared(*r)[0]} == {tuple(r)[:3] for r in places.where("in_cases").collect()}


def test_version_rank_agrees_with_the_order_of_restatements(spark):
    cases = spark.createDataFrame(random_feeds(spark)[1], CASE_SCHEMA)
    best = cases.groupBy(*CASE_PLACE, "date").agg(F.min(version_rank()).alias("v")).select(
        *CASE_PLACE, "date", (-F.col("v.confirmed")).alias("confirmed"), (-F.col("v.deaths")).alias("deaths"), "v.latitude", "v.fips")
    latest = latest_case_restatement(cases).select(*best.columns)
    assert sorted(map(tuple, best.collect()), key=str) == sorted(map(tuple, latest.collect()), key=str)
