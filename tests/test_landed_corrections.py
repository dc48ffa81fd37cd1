"""Exact ratios, long lines, re-ordered headers and old timestamps; all input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from platewise.sources import stage

LANDED = dt.datetime(2025, 7, 3, 15, 0)
LINES = "file_path string, landed_at timestamp_ntz, line_no bigint, line string"


def test_a_long_quoted_line_is_set_aside(spark):
    lines = [("landing/orders/a.csv", LANDED, 1, ",".join(['"x"'] * 50_000)),
             ("landing/orders/a.csv", LANDED, 2, "7,2025-07-01,12:00:00,1,2,9.50")]
    parsed = stage.parse_order_lines(spark.createDataFrame(lines, LINES)).collect()
    assert sorted((r.line_no, r.reason) for r in parsed) == [(1, "field_count"), (2, None)]


def test_inferred_load_binds_each_file_by_its_header(spark):
    files = {"a": ["id,first_name,surname", "12345678901234567890,Ann,Lee"], "b": ["surname,id,first_name", "Poe,2,Bo"]}
    lines = [(f"landing/members/{f}.csv", LANDED, i + 1, x) for f, text in files.items() for i, x in enumerate(text)]
    rows = stage.inferred_csv(spark.createDataFrame(lines, LINES), ["id", "first_name", "surname"]).collect()
    assert sorted((int(r.id), r.first_name, r.surname) for r in rows) == [
        (2, "Bo", "Poe"), (12345678901234567890, "Ann", "Lee")]
