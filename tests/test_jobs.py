"""Stored jobs: cleanser outputs, partitioned export and the day-batch upsert."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from geotally.functions.rows import split_combined_area
from geotally.plans import jobs as J
from geotally.plans import model as PM
from geotally.plans import timeseries as TS
from geotally.session import job_folder, namespace_for

from .conftest import data_dir, rows_of, sort_key


def records(df) -> list[str]:
    return sorted(json.dumps(r.asDict(), sort_keys=True) for r in df.collect())


def dumped(spark, base: str, job: str, name: str) -> list[str]:
    """Records that the latest run of a job dumped under ``name``."""
    folder = max(glob.glob(f"{job_folder(spark, base, job)}/output/*/{name}"))
    return sorted(json.dumps(json.loads(line), sort_keys=True) for path in glob.glob(f"{folder}/*.json") for line in open(path))


def test_cleanser_writes_declared_table_and_dump(spark):
    base = data_dir("odd")
    out = PM.clean_us_locations(spark, base)
    assert [f.simpleString() for f in out.schema.fields] == ["id:bigint", "city_county:string",
                                                              "province_state:string"]
    assert dumped(spark, base, "cleanse", "cases_us_location_clean") == records(out)


def test_trial_run_renames_us_rows(spark):
    base = data_dir("odd")
    rows = PM.trial_cleanse_run(spark, base).collect()
    assert len(rows) == 20
    assert {r.country_region for r in rows} == {"United States"}
    assert len({(r.id, r.province_state) for r in rows}) == 20


def test_row_function_gives_no_row_one_or_two(spark):
    """A function made up for the test, on twenty rows and then on all."""
    base = data_dir("odd")
    source = spark.createDataFrame([(i, None if i % 4 == 0 else f"p{i % 3}") for i in range(50)], "id long, name string")
    give = lambda row: [{"name": row["name"], "half": row["id"] / 2, "day": dt.date(2020, 1, 1)}] * (row["id"] % 3)
    out = PM.cleanse_rows(spark, base, give, "name string, half double, day date, more long", source, "numbers", "halves")
    want = sorted(str((None if i % 4 == 0 else f"p{i % 3}", i / 2, dt.date(2020, 1, 1), None)) for i in range(50) for _ in range(i % 3))
    assert sorted(str(tuple(r)) for r in out.collect()) == want
    trial, full = (json.loads(f"[{','.join(dumped(spark, base, *x))}]") for x in (("trial", "numbers_input"), ("cleanse", "halves")))
    assert len(trial) == 20 and len(full) == len(want)
    tried = json.loads(f"[{','.join(dumped(spark, base, 'trial', 'halves_trial'))}]")
    assert len(tried) == sum(r["id"] % 3 for r in trial)
    stored = spark.table(f"`{namespace_for(base)}`.`halves_trial`")
    assert stored.count() == len(tried) and stored.columns == ["name", "half", "day", "more"]


def test_combined_areas_are_split(spark):
    base = data_dir("sf0.001")
    prefix, want = "Combined Statistical Area of ", []
    for r in PM.mobility_location_dim(spark, base).where("country_region IS NOT NULL").collect():
        names = r.sub_region_2[len(prefix):].split(" and ") if (r.sub_region_2 or "").startswith(prefix) else [r.sub_region_2]
        want += [(r.id, r.country_region_code, r.sub_region_1, name, r.country_region) for name in names]
    got = PM.custom_cleanse_run(spark, base)
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))
    assert dumped(spark, base, "cleanse", "mobility_location_split") == records(got)
    place = {"country_region": "X", "sub_region_2": prefix + "Velmar and Tordal"}  # made-up names
    assert [x["sub_region_2"] for x in split_combined_area(place)] == ["Velmar", "Tordal"]


def test_partitioned_reports_round_trip(spark):
    base = data_dir("odd")
    fact = PM.case_fact_rows(spark, base)
    counts = J.write_partitioned_reports(spark, base)
    want = {r.date: r["count"] for r in fact.groupBy("date").count().collect()}
    assert {r.date: r.rows for r in counts.collect()} == want
    again = {r.date: r.rows for r in J.write_partitioned_reports(spark, base).collect()}
    assert again == want
    # the first result stays readable after the rerun
    assert {r.date: r.rows for r in counts.collect()} == want
    stored = J.read_partitioned(spark, job_folder(spark, base, "case_reports_by_date")).select(*fact.columns)
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0


@pytest.mark.parametrize("days_per_commit", [7, 45])
def test_merge_equals_latest_restatement(spark, scratch, days_per_commit):
    base = data_dir("odd")
    folder = f"{scratch}/merge_{days_per_commit}"
    merged = J.merge_case_updates(spark, base, days_per_commit, folder)
    want = sorted(rows_of(TS.latest_case_restatement(spark, base).collect()), key=sort_key)
    assert sorted(rows_of(merged.collect()), key=sort_key) == want
    rerun = J.merge_case_updates(spark, base, days_per_commit, folder)
    assert sorted(rows_of(rerun.collect()), key=sort_key) == want


def test_merge_resumes_after_a_stop(spark, scratch):
    base = data_dir("odd")
    folder = f"{scratch}/merge_resume"
    cases = spark.read.parquet(f"{base}/case_summary.parquet")
    days = sorted(r.d for r in cases.selectExpr("to_date(last_update) AS d").distinct().collect())
    # A stop after the first commits: only the early publication days are in the log.
    first = cases.where(cases.last_update < str(days[40]))
    first_folder = f"{scratch}/merge_resume_feed"
    first.write.mode("overwrite").parquet(f"{first_folder}/case_summary.parquet")
    J.merge_case_updates(spark, first_folder, 15, folder)
    resumed = J.merge_case_updates(spark, base, 15, folder)
    want = sorted(rows_of(TS.latest_case_restatement(spark, base).collect()), key=sort_key)
    assert sorted(rows_of(resumed.collect()), key=sort_key) == want
