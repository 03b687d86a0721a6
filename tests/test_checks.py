"""Data checks against plain SQL, or against a brute-force version where ids are shown."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotally.operators import checks as C
from geotally.operators import shuffles
from geotally.plans import checks as P
from geotally.plans import model as PM
from geotally.plans import reference_sql

from .conftest import assert_same_rows, data_dir, rows_of, sort_key

SQL_CASES = [
    "country_code_conflicts", "county_name_conflicts", "unmatched_countries", "duplicate_row_report",
    "validate_case_feed", "validate_county_feed", "table_row_counts", "null_key_counts",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_check_matches_sql(spark, folder, name):
    base = data_dir(folder)
    assert_same_rows(getattr(P, name)(spark, base), reference_sql(name), base)


def _sorted_keyed(df, cols, n):
    rows = rows_of(tuple(r) for r in df.select(*cols).collect())
    return sorted(rows, key=sort_key)[:n]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_listings_equal_full_sort(spark, folder):
    base = data_dir(folder)
    keyed = PM.key_mobility_rows(spark, base)
    cols = ["sub_region_1", "sub_region_2", "country_region", "id"]
    want = [(r[3], r[0], r[1], r[2]) for r in _sorted_keyed(keyed, cols, 5)]
    assert rows_of(tuple(r) for r in P.mobility_key_listing(spark, base).collect()) == want
    keyed = PM.key_case_rows(spark, base)
    cols = ["province_state", "country_region", "id"]
    want = [(r[2], r[0], r[1]) for r in _sorted_keyed(keyed, cols, 5)]
    assert rows_of(tuple(r) for r in P.case_key_listing(spark, base).collect()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_date_extremes_equal_full_sort(spark, folder):
    base = data_dir(folder)
    measures = ["retail_and_rec", "grocery_and_pharm", "parks", "transit_stations", "workplaces", "residential"]
    fact = PM.mobility_fact_rows(spark, base).select("date", "location_id", *measures)
    rows = rows_of(tuple(r) for r in fact.collect())
    asc = sorted(rows, key=sort_key)[:5]
    # Latest dates first, the other keys still ascending with nulls first.
    latest = max(r[0] for r in rows)
    desc = sorted(rows, key=lambda r: ((latest - r[0]).days, sort_key(r[1:])))[:5]
    got = rows_of(tuple(r) for r in P.date_extremes(spark, base).orderBy("end", "rank").collect())
    want = [("first", i + 1, r[1], r[0], *r[2:]) for i, r in enumerate(asc)]
    want += [("last", i + 1, r[1], r[0], *r[2:]) for i, r in enumerate(desc)]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_collisions_equal_grouped_dimension(spark, folder):
    base = data_dir(folder)
    groups: dict[int, list] = {}
    for r in PM.mobility_location_dim(spark, base).where("id IS NOT NULL").collect():
        groups.setdefault(r["id"], []).append(r)
    want = []
    for key, g in groups.items():
        if len(g) >= 2:
            places = len({(r["sub_region_1"], r["sub_region_2"]) for r in g})
            codes = len({r["country_region_code"] for r in g if r["country_region_code"] is not None})
            want.append((key, len(g), places, codes))
    got = rows_of(tuple(r) for r in P.mobility_key_collisions(spark, base).collect())
    assert sorted(got) == sorted(want)
    if folder == "odd":
        assert want, "the odd tables hold colliding key texts"


def test_preview_rows_are_table_rows(spark):
    base = data_dir("odd")
    preview = P.preview_rows(spark, base)
    assert preview.count() == 12
    table = spark.read.parquet(f"{base}/mobility_report.parquet")
    assert preview.exceptAll(table).count() == 0
    assert preview.where(F.col("date").isNull()).count() == 0


def test_repeats_are_counted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 100)
    rows = spark.range(1000).selectExpr("id % 700 AS a", "IF(id < 700, 0D, -0D) AS b", "IF(id % 7 = 0, NULL, 'x') AS c")
    out = C.repeat_counts(rows, "made_up")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(a#" in plan and ", 10), REPARTITION_BY_NUM" in plan
    assert out.collect() == [("made_up", 1000, 700, 300)]
