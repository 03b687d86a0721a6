"""Deliveries without a schema: inferred types, widening, new columns and reloads, on lines made up here."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb
from geotally.sources import inferred


def lines(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def types(report) -> dict:
    return {(r.file_name, r.column_name): (r.position, r.non_empty, r.inferred_type, r.stored_type) for r in report.collect()}


FIRST = {"a.csv": ["﻿id,code,day,x,none\r", "1,7,2020-01-01,9223372036854775807,", "", "-2,0,2020-02-29,3,", "id,code,day,x,none", "1,2"]}
SECOND = {"b.csv": ['id,"day",code,new', '2.50,2020-02-30,01,"a ""b"", c"', "3,2020-01-01,2,"], "c.csv": ["x,id", "9223372036854775808,"], "d.csv": ["empty"]}


def test_table_widens(spark, tmp_path):
    folder = str(tmp_path)
    first = types(inferred.load_deliveries(spark, lines(spark, FIRST), folder))
    assert first == {("a.csv", "id"): (1, 2, "bigint", "bigint"), ("a.csv", "code"): (2, 2, "bigint", "bigint"),
                     ("a.csv", "day"): (3, 2, "date", "date"), ("a.csv", "x"): (4, 2, "bigint", "bigint"), ("a.csv", "none"): (5, 0, None, None)}
    before = inferred.read_deliveries(spark, folder)
    assert sorted(map(tuple, before.collect())) == [("a.csv", 2, 1, 7, dt.date(2020, 1, 1), 2**63 - 1, None), ("a.csv", 4, -2, 0, dt.date(2020, 2, 29), 3, None)]
    both = types(inferred.load_deliveries(spark, lines(spark, SECOND), folder))
    assert both == first | {
        ("b.csv", "id"): (1, 2, "double", "double"), ("b.csv", "day"): (2, 2, "string", "string"), ("b.csv", "code"): (3, 2, "string", "string"),
        ("b.csv", "new"): (4, 1, "string", "string"), ("c.csv", "x"): (1, 1, "double", "double"), ("c.csv", "id"): (2, 0, None, "double"),
        ("d.csv", "empty"): (1, 0, None, None)}
    assert types(inferred.load_deliveries(spark, lines(spark, SECOND), folder)) == both
    table = inferred.read_deliveries(spark, folder)
    assert dict(table.dtypes) == {"file_name": "string", "line_no": "bigint", "id": "double", "code": "string", "day": "string", "x": "double",
                                  "none": "string", "new": "string", "empty": "string"}
    assert [(r.id, r.code, r.day, r.new) for r in table.orderBy("file_name", "line_no").collect()] == [
        (1.0, "7", "2020-01-01", None), (-2.0, "0", "2020-02-29", None), (2.5, "01", "2020-02-30", 'a "b", c'), (3.0, "2", "2020-01-01", None),
        (None, None, None, None)]
    assert before.count() == 2 and [r.line for r in inferred.stored_lines(spark, folder).where("reason = 'field_count'").collect()] == ["1,2"]
    assert set(types(inferred.load_deliveries(spark, lines(spark, FIRST), folder, replace=True))) == set(first)
