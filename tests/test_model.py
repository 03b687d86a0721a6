"""Keying, dimensions, facts and cleansers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotally.functions.cleanse import rename_us, split_county_label, with_state_name
from geotally.operators import model as M
from geotally.plans import model as PM
from geotally.plans import reference_sql

from .conftest import assert_same_rows, data_dir, rows_of

# Published test vectors of the fingerprint (text, signed id).
VECTORS = [
    ("", -7286425919675154353),
    ("US", -3135242802568536781),
    ("Italy", 7430223413705102985),
    ("TexasUS", -7927029950822897516),
    ("Travis, TXUS", 2828124457695709969),
    ("Côte d'Ivoire", -6495187757242683953),
    ("TexasUnited States", 2391627800665377938),
    ("TexasTravis CountyUnited States", 8040158400161448055),
    ("District of ColumbiaWashingtonUnited States", 2552321142099285559),
    ("a" * 64, 5893282057753879417),
    ("a" * 65, 7778058094944459892),
    ("a" * 200, -3725412643449386719),
]


def _guava(spark, text):
    jvm = spark.sparkContext._jvm
    utf8 = jvm.java.nio.charset.StandardCharsets.UTF_8
    return jvm.com.google.common.hash.Hashing.farmHashFingerprint64().hashString(text, utf8).asLong()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimensions_equal_distinct_keyed_rows(spark, folder):
    base = data_dir(folder)
    mob = PM.key_mobility_rows(spark, base)
    cases = PM.key_case_rows(spark, base)
    pairs = [
        (PM.mobility_location_dim(spark, base), M.mobility_location_dim(mob)),
        (PM.case_location_detail(spark, base), M.case_location_detail(cases)),
        (PM.case_location_dim(spark, base), M.case_location_dim(M.case_location_detail(cases))),
        (PM.case_us_location_dim(spark, base), M.case_us_location_dim(cases)),
    ]
    for fast, plain in pairs:
        assert fast.columns == plain.columns
        assert sorted(rows_of(fast.collect()), key=str) == sorted(rows_of(plain.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["county_dim", "state_dim"])
def test_county_dimensions_match_sql(spark, folder, name):
    base = data_dir(folder)
    assert_same_rows(getattr(PM, name)(spark, base), reference_sql(name), base)


@pytest.mark.parametrize("bad", [" 12", "1.5", "", "x", "12\n"])
def test_strict_codes_fail_the_job(spark, bad):
    df = spark.createDataFrame([("01001", "A County", "AL", bad)],
                               "county_fips_code string, county_name string, state string, state_fips_code string")
    with pytest.raises(Exception):
        M.state_dim(df).collect()


def test_strict_codes_drop_leading_zeros(spark):
    df = spark.createDataFrame([("01001", "A County", "AL", "01"), ("1001", "A County", "AL", "+1"),
                                ("0", "Statewide Unallocated", "AL", "-0")],
                               "county_fips_code string, county_name string, state string, state_fips_code string")
    assert sorted(tuple(r) for r in M.county_dim(df).collect()) == [(0, "Statewide Unallocated"), (1001, "A County")]
    assert sorted(tuple(r) for r in M.state_dim(df).collect()) == [(0, "AL"), (1, "AL")]


@pytest.fixture(scope="module")
def codes(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/state_codes.parquet")


def test_country_rename(spark):
    df = spark.createDataFrame([("US",), ("us",), ("USA",), ("Italy",), (None,), ("United States",)], "c string")
    got = [r[0] for r in df.select(rename_us(F.col("c"))).collect()]
    assert got == ["United States", "us", "USA", "Italy", None, "United States"]


def test_state_code_lookup(spark, codes):
    df = spark.createDataFrame([(1, "TX"), (2, "DC"), (3, "NA"), (4, "ZZ"), (5, "tx"), (6, "Texas"), (7, None)],
                               "k int, code string")
    got = dict((r.k, r.name) for r in with_state_name(df, "code", codes, "name").collect())
    assert got == {1: "Texas", 2: "District of Columbia", 3: "National", 4: None, 5: None, 6: None, 7: None}


def test_label_split(spark, codes):
    cases = [
        ("Travis, TX", "Travis", "Texas"), ("Texas", None, "Texas"), ("TX", None, "TX"),
        ("Travis,TX", None, "Travis,TX"), ("Washington, D.C.", "Washington", None),
        ("Travis, TX (ship)", "Travis", None), ("Travis, TX, US", "Travis", "Texas"),
        ("Travis, ", "Travis", None), (", TX", "", "Texas"), ("", None, ""), (None, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id int, province_state string")
    got = {r.id: (r.city_county, r.province_state)
           for r in split_county_label(df, "province_state", codes).collect()}
    assert got == {i: (c[1], c[2]) for i, c in enumerate(cases)}


def test_cleansers_keep_row_count(spark, codes):
    base = data_dir("odd")
    loc = PM.case_location_dim(spark, base)
    us = PM.case_us_location_dim(spark, base)
    sd = PM.state_dim(spark, base)
    assert M.clean_case_locations(loc).count() == loc.count()
    assert M.clean_us_locations(us, codes).count() == us.count()
    assert M.clean_state_dim(sd, codes).count() == sd.count()
    twice = M.clean_state_dim(M.clean_state_dim(sd, codes), codes)
    assert twice.where("state IS NOT NULL").count() == 0
