"""Small hand-made feeds with results worked out by hand.

All rows below are made up for the test: country, province and county
names and counts are invented; US state names and codes are real.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from geotally.plans import analysis as P
from geotally.plans import jobs as J
from geotally.plans import model as PM

from .conftest import data_dir, rows_of

MOBILITY = """country_region_code,country_region,sub_region_1,sub_region_2,date,retail_and_recreation_percent_change_from_baseline,grocery_and_pharmacy_percent_change_from_baseline,parks_percent_change_from_baseline,transit_stations_percent_change_from_baseline,workplaces_percent_change_from_baseline,residential_percent_change_from_baseline
US,United States,,,2020-04-02,-40,-10,-20,-50,-40,16
US,United States,Texas,,2020-04-02,-30,-20,,-40,-50,20
US,United States,Texas,Travis County,2020-04-02,-50,-30,,-60,-60,24
MX,Mexico,Texas,,2020-04-02,-5,-5,-5,-5,-5,5
IT,Italy,,,2020-04-01,-90,-50,-80,-85,-70,30
XX,Italy,Lazio,,2020-04-01,-80,-40,-70,-75,-50,20
KR,South Korea,,,2020-04-02,-10,5,40,-15,-10,5
NA,Namibia,,,2020-04-02,-40,-20,-30,-50,-80,15
NA,Namibia,Erongo,,2020-04-02,-60,-30,-40,-70,-20,10
NA,Namibia,,Erongo,2020-04-02,-20,-10,-20,-30,-40,20
,,Nowhere,,2020-04-02,1,1,1,1,1,1
"""

CASES = """province_state,country_region,date,latitude,longitude,confirmed,deaths,recovered,active,fips,admin2,combined_key,last_update
"Travis, TX",US,2020-04-01,30.3,-97.7,5,0,,,,,,2020-04-02 04:00:00
"Washington, D.C.",US,2020-04-01,38.9,-77.0,2,0,,,,,,2020-04-02 04:00:00
,Italy,2020-04-01,41.9,12.6,100,10,20,70,,,Italy,2020-04-02 04:00:00
Texas,US,2020-04-02,30.3,-97.7,10,1,2,7,48453,Travis,"Travis, Texas, US",2020-04-03 04:00:00
Texas,US,2020-04-02,29.9,-95.4,20,2,,18,48201,Harris,"Harris, Texas, US",2020-04-03 04:00:00
Washington,US,2020-04-02,47.5,-121.8,40,4,0,36,53033,King,"King, Washington, US",2020-04-03 04:00:00
,Italy,2020-04-02,41.9,12.6,150,15,30,105,,,Italy,2020-04-03 04:00:00
,"Korea, South",2020-04-02,35.9,127.8,50,1,9,40,,,"Korea, South",2020-04-03 04:00:00
Nowhere,,2020-04-02,,,999,9,,,,,,2020-04-03 04:00:00
"""

COUNTY = """county_fips_code,county_name,state,state_fips_code,date,confirmed_cases,deaths
48453,Travis County,TX,48,2020-04-01,6,0
48453,Travis County,TX,48,2020-04-02,11,1
48201,Harris County,TX,48,2020-04-02,22,2
00000,Statewide Unallocated,TX,48,2020-04-02,3,0
00000,Unallocated Cases,NY,36,2020-04-02,7,0
01001,Autauga County,AL,01,2020-04-02,4,0
99001,Unknown County,ZZ,99,2020-04-01,1,0
"""

D1, D2 = dt.date(2020, 4, 1), dt.date(2020, 4, 2)
EXPECTED = {
    "world_cases_top": [
        (D2, "Italy", 150, 15, 30, 105), (D2, "Korea, South", 50, 1, 9, 40),
        (D2, "United States", 70, 7, 2, 61), (D1, "Italy", 100, 10, 20, 70), (D1, "United States", 7, 0, None, None)],
    "world_mobility_top": [
        (D2, "Mexico", -5.0, -5.0, -5.0, -5.0, -5.0, 5.0), (D2, "Namibia", -40.0, -20.0, -30.0, -50.0, -40.0, 15.0),
        (D2, "South Korea", -10.0, 5.0, 40.0, -15.0, -10.0, 5.0),
        (D2, "United States", -40.0, -20.0, -20.0, -50.0, -50.0, 20.0),
        (D1, "Italy", -85.0, -45.0, -75.0, -80.0, -60.0, 25.0)],
    "cases_vs_mobility_top": [
        (D2, "United States", 70, -50.0, 20.0), (D1, "Italy", 100, -70.0, 30.0), (D1, "Italy", 100, -50.0, 20.0)],
    "world_cross": [(D2, "United States", 70, -50.0, 20.0), (D1, "Italy", 100, -60.0, 25.0)],
    "country_cases_top": [(D2, 70, 7, 2, 61), (D1, 7, 0, None, None)],
    "country_mobility_top": [(D2, -40.0, -20.0, -20.0, -50.0, -50.0, 20.0)],
    "state_cases_both_feeds_top": [(D2, "Texas", 30, 3), (D1, "Texas", 5, 0)],
    "state_cases_top": [(D2, 30, 3, 2, 25), (D1, 5, 0, None, None)],
    "state_mobility_top": [(D2, -40.0, -25.0, None, -50.0, -55.0, 22.0), (D2, -5.0, -5.0, -5.0, -5.0, -5.0, 5.0)],
    "state_counties_top": [
        (D2, "Harris County", 22, 2), (D2, "Statewide Unallocated", 3, 0), (D2, "Travis County", 11, 1),
        (D2, "Unallocated Cases", 3, 0), (D1, "Travis County", 6, 0)],
}
VIEWS = {
    "v_world_cases": "world_cases_top", "v_world_mobility": "world_mobility_top", "v_world_cross": "world_cross",
    "v_us_mobility": "country_mobility_top", "v_us_cases_by_state": "state_cases_both_feeds_top",
    "v_tx_mobility": "state_mobility_top", "v_tx_cases_by_county": "state_counties_top",
}
COUNTS = {"mobility_location": 11, "mobility_event": 11, "cases_location_detail": 8, "cases_location": 7,
          "cases_us_location": 4, "cases_report": 9, "county_dim": 6, "state_dim": 4, "county_report": 7}


def _write(spark, folder, name, text, schema):
    rows = list(csv.DictReader(io.StringIO(text)))
    cols = list(rows[0].keys())
    df = spark.createDataFrame([tuple(r[c] if r[c] != "" else None for c in cols) for r in rows],
                               ", ".join(f"`{c}` string" for c in cols))
    df.selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in schema.items()]).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    folder = os.path.join(scratch, "golden_feeds")
    measures = ["retail_and_recreation", "grocery_and_pharmacy", "parks", "transit_stations", "workplaces",
                "residential"]
    _write(spark, folder, "mobility_report", MOBILITY, {
        "country_region_code": "string", "country_region": "string", "sub_region_1": "string",
        "sub_region_2": "string", "date": "date", **{f"{m}_percent_change_from_baseline": "bigint" for m in measures}})
    _write(spark, folder, "case_summary", CASES, {
        "province_state": "string", "country_region": "string", "date": "date", "latitude": "double",
        "longitude": "double", "confirmed": "bigint", "deaths": "bigint", "recovered": "bigint", "active": "bigint",
        "fips": "string", "admin2": "string", "combined_key": "string", "last_update": "timestamp"})
    _write(spark, folder, "county_summary", COUNTY, {
        "county_fips_code": "string", "county_name": "string", "state": "string", "state_fips_code": "string",
        "date": "date", "confirmed_cases": "bigint", "deaths": "bigint"})
    spark.read.parquet(f"{data_dir('sf0.01')}/state_codes.parquet").coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, "state_codes.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_queries_on_hand_made_feeds(spark, feeds, name):
    got = rows_of(tuple(r) for r in getattr(P, name)(spark, feeds).collect())
    want = rows_of(EXPECTED[name])
    if name == "world_cross":
        assert sorted(got, key=str) == sorted(want, key=str)
    else:
        assert got == want


def test_stored_model_and_views(spark, feeds):
    counts = dict((r.table_name, r.row_count) for r in J.full_model_build(spark, feeds).collect())
    for table, n in COUNTS.items():
        assert counts[table] == n, table
    ns = PM.namespace_for(feeds)
    for table in ("mobility_keyed", "cases_keyed"):
        assert spark.table(f"`{ns}`.`{table}`").where("id IS NULL").count() == 1
    for view, query in VIEWS.items():
        got = sorted(rows_of(tuple(r) for r in spark.table(f"`{ns}`.`{view}`").collect()), key=str)
        assert got == sorted(rows_of(EXPECTED[query]), key=str), view
    again = dict((r.table_name, r.row_count) for r in J.full_model_build(spark, feeds).collect())
    assert again == counts
