"""Stored tables, the upsert and ingestion under stops, reruns and parallel use, on small rows made up here."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from geotally.operators.timeseries import latest_case_restatement
from geotally.plans import jobs, model
from geotally.sources import upsert
from geotally.sources.feeds import CASE_COLUMNS, CASE_SCHEMA

from .conftest import data_dir, rows_of, sort_key


def rows(df):
    return sorted(rows_of(df.collect()), key=sort_key)


def test_results_outlive_later_writes(spark):
    base = data_dir("odd")
    fact = model.model_case_feed(spark, base)
    before = fact.count()
    model.clean_case_locations(spark, base)
    model.model_case_feed(spark, base)
    assert fact.count() == before > 0


def test_stored_tables_in_parallel(spark):
    base = data_dir("sf0.001")
    queries = [model.model_case_feed, model.clean_case_locations, model.clean_us_locations, model.clean_state_dim,
               model.model_case_feed]
    with ThreadPoolExecutor(5) as pool:
        counts = list(pool.map(lambda query: query(spark, base).count(), queries))
    assert all(counts) and counts[0] == counts[4]


def test_callers_own_cleanser(spark):
    step = model.CleanseStep("cases_location", "cases_location_loud", "id bigint, country_region string",
                             lambda df, codes: df.selectExpr("id", "upper(country_region) AS country_region"))
    source = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, country_region string")
    out = model.run_cleanser(spark, data_dir("odd"), step, source=source)
    assert rows(out) == [(1, "A"), (2, None)]
    assert model.trial_cleanse(spark, data_dir("odd"), step, 1, source=source).count() == 1


def feed(spark, folder, reports):
    """A case feed of (place, reported day, published day, confirmed)."""
    data = [(p, "X", d, c, f"{u} 06:00:00") for p, d, u, c in reports]
    df = spark.createDataFrame(data, "province_state string, country_region string, d string, confirmed bigint, u string")
    kinds = dict(x.strip().split(" ") for x in CASE_SCHEMA.split(","))
    known = {"date": "to_date(d)", "last_update": "to_timestamp(u)", "province_state": "province_state",
             "country_region": "country_region", "confirmed": "confirmed"}
    df = df.selectExpr(*(f"CAST({known.get(c, 'NULL')} AS {kinds[c]}) AS {c}" for c in CASE_COLUMNS))
    df.write.mode("overwrite").parquet(f"{folder}/case_summary.parquet")
    return df


FIRST = [("a", "2020-03-01", "2020-03-02", 1), ("b", "2020-03-01", "2020-03-02", 5), ("a", "2020-03-02", "2020-03-03", 2)]
LATER = [("c", "2020-03-01", "2020-03-02", 7), ("a", "2020-03-01", "2020-03-04", 3), ("d", "2020-03-03", "2020-03-04", 9)]


@pytest.mark.parametrize("days_per_commit", [1, 30])
def test_day_that_grows_is_applied_again(spark, tmp_path, days_per_commit):
    feed(spark, f"{tmp_path}/half", FIRST)
    jobs.merge_case_updates(spark, f"{tmp_path}/half", days_per_commit, f"{tmp_path}/state")
    whole = feed(spark, f"{tmp_path}/whole", FIRST + LATER)
    merged = jobs.merge_case_updates(spark, f"{tmp_path}/whole", days_per_commit, f"{tmp_path}/state")
    assert rows(merged) == rows(latest_case_restatement(whole))


def test_stop_before_publishing_loses_nothing(spark, tmp_path, monkeypatch):
    feed(spark, f"{tmp_path}/first", FIRST)
    jobs.merge_case_updates(spark, f"{tmp_path}/first", 1, f"{tmp_path}/state")
    whole = feed(spark, f"{tmp_path}/whole", FIRST + LATER)
    with monkeypatch.context() as stopped:
        stopped.setattr(upsert, "publish", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            jobs.merge_case_updates(spark, f"{tmp_path}/whole", 1, f"{tmp_path}/state")
    merged = jobs.merge_case_updates(spark, f"{tmp_path}/whole", 30, f"{tmp_path}/state")
    assert rows(merged) == rows(latest_case_restatement(whole))
