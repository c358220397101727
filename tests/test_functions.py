"""Marker parsing, flooring, day strings and exact amounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.functions.numbers import to_money
from cardlake.functions.time import (day_string, floor_second, parse_marker,
                                     parse_marker_text)

# Marker texts as a producer may have written them, plus broken ones.
MARKERS = ["2024-01-24 12:00:00.500000", "2024-01-24 12:00:00", "2024-01-24T12:00:00.5",
           "  2024-01-24 12:00:01.123456 ", "", "   ", "junk", "2024-13-40 12:00:00",
           "2024-01-24 12:00", "2024-01-24 12:00:00.1234567", None]


def test_marker_parsing_agrees_with_the_scalar_form(spark):
    df = spark.createDataFrame([(m,) for m in MARKERS], "v string")
    got = {r.v: r.m for r in df.select("v", parse_marker(F.col("v")).alias("m")).collect()}
    for m in MARKERS:
        assert got[m] == parse_marker_text(m), m
    assert parse_marker_text("2024-01-24T12:00:00.5") == dt.datetime(2024, 1, 24, 12, 0, 0,
                                                                      500000)
    assert parse_marker_text("2024-13-40 12:00:00") is None


def test_floor_and_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59, 59, 999999),)],
                               "t timestamp_ntz")
    r = df.select(floor_second(F.col("t")).alias("f"), day_string(F.col("t")).alias("d")).first()
    assert r.f == dt.datetime(2024, 1, 31, 23, 59, 59) and r.d == "2024-01-31"


def test_amounts_convert_exactly(spark):
    values = [float(2 ** 62), -9.0e15, 1.0, None, 12.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.m for r in df.select(to_money(F.col("v")).alias("m")).collect()]
    assert got == [Decimal(2 ** 62), Decimal("-9000000000000000"), Decimal("1"), None,
                   Decimal("12.5")]
