"""Reports as known at past times, against direct computation from the rows published by then.

Feeds made up here have gaps, late reports, restatements, nulls and repeats.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from geotally.operators import revisions as R
from geotally.operators.timeseries import latest_case_restatement
from geotally.sources.feeds import CASE_SCHEMA

from .conftest import rows_of

START = dt.date(2020, 3, 2)
DAYS = 90


def midnight(day: dt.date, days: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=days)


def case(province, country, day, confirmed, deaths, published):
    return (province, country, day, None, None, confirmed, deaths, None, None, None, None, None, published)


def reports() -> list[tuple]:
    rng, rows = random.Random(2), []
    for country, province in [("A", None), ("A", "x"), ("A", "y"), ("B", None), (None, "z"), ("C", "gone"), ("C", "late")]:
        total = 0
        for i in range(DAYS):
            total += rng.randrange(40)
            day = START + dt.timedelta(days=i)
            if rng.random() < 0.15 or (province == "gone" and i > 40) or (province == "late" and i < 60):
                continue
            for version in range(rng.choice([1, 1, 1, 2, 3])):
                late = rng.choice([1, 1, 1, 2, 9, 30]) if version == 0 else rng.randrange(1, 70)
                at = midnight(day, late) + dt.timedelta(hours=rng.choice([0, 5]))
                value = rng.choice([None, total + version, total + version, total - version, total])
                rows.append(case(province, country, day, value, rng.choice([None, total // 9]), at))
    return rows + rows[::7]


def as_known(rows, cut):
    """Winning (confirmed, deaths) of every (country, province, date) among rows published before ``cut``."""
    best = {}
    for r in rows:
        if r[12] < cut:
            rank = (r[12], *((x is not None, x or 0) for x in r[5:7]))
            key = (r[1], r[0], r[2])
            if key not in best or rank > best[key][0]:
                best[key] = rank, r[5], r[6]
    return {k: v[1:] for k, v in best.items()}


def total(values):
    values = [x for x in values if x is not None]
    return sum(values) if values else None


def triangle(rows, as_of, delays=R.DELAYS):
    out = {}
    for delay in delays:
        for country, day in {(r[1], r[2]) for r in rows}:
            if midnight(day, delay) <= as_of:
                known = [v for k, v in as_known(rows_by_cell[country, day], midnight(day, delay)).items()]
                out[country, day, delay] = (len(known), total(v[0] for v in known), total(v[1] for v in known))
    return out


rows_by_cell = defaultdict(list)
for row in reports():
    rows_by_cell[row[1], row[2]].append(row)


def test_triangle(spark):
    rows = reports()
    as_of = max(r[12] for r in rows)
    got = R.case_reporting_triangle(spark.createDataFrame(rows, CASE_SCHEMA).repartition(5), F.lit(as_of)).collect()
    want = triangle(rows, as_of)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    assert any(not v[0] for v in want.values())
    # what is published later leaves earlier answers alone
    cut = midnight(START, 60)
    early = R.case_reporting_triangle(spark.createDataFrame([r for r in rows if r[12] < cut], CASE_SCHEMA), F.lit(cut)).collect()
    assert {tuple(r) for r in early if r.places} <= {tuple(r) for r in got}


def test_nowcast(spark):
    rows, as_of = reports(), midnight(START, DAYS + 1)
    cells = {k: v for k, v in triangle([r for r in rows if r[12] < as_of], as_of).items() if k[0]}
    want = []
    for country, day in {k[:2] for k in cells}:
        delay = max(d for c, x, d in cells if (c, x) == (country, day))
        if delay == max(R.DELAYS):
            continue
        values = cells[country, day, delay][1:]
        expected = list(values)
        for a, b in zip(R.DELAYS, R.DELAYS[1:]):
            for m in (0, 1):
                pairs = [(cells[c, x, a][m + 1], cells[c, x, b][m + 1]) for c, x, d in cells if c == country and d == a and (c, x, b) in cells]
                low, high = (sum(p[i] for p in pairs if None not in p) for i in (0, 1))
                if a >= delay and expected[m] is not None:
                    expected[m] *= high / low if low > 0 and high > 0 else 1
        want.append((country, day, delay, *values, *(None if x is None else float(x) for x in expected)))
    got = R.nowcast_recent_cases(spark.createDataFrame(rows, CASE_SCHEMA), F.lit(as_of)).collect()
    assert [tuple(map(lambda x: pytest.approx(x) if isinstance(x, float) else x, r)) for r in sorted(want)] == sorted(map(tuple, got)) and want


def test_steady_growth_is_forecast_closely(spark):
    days = [START + dt.timedelta(days=i) for i in range(80)]
    steady = spark.createDataFrame([case(None, "S", d, 50 * i, 0, midnight(d, 1)) for i, d in enumerate(days)], CASE_SCHEMA)
    got = R.forecast_backtest(steady, days[0], days[-1]).collect()
    assert len(got) == 21 and all(r.absolute_error <= 0.05 * r.actual for r in got)
    assert rows_of(R.forecast_backtest(steady.limit(0), days[0], days[-1]).collect()) == []
