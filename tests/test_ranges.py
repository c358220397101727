"""Ranges cut at sampled points, and the curve made of them."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from cardlake.operators.ranges import curve_position, range_number, split_points
from tests.cases import T


def test_range_numbers_equal_a_search_by_hand(spark):
    times = [None, T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 2, 5)]
    rows = [(times[i * i % 4 if i % 3 else 2], None if i % 11 == 0 else f"k{i * 7 % 100:02d}'\\") for i in range(400)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, k string")

    def order(row):
        return tuple((v is not None, v or "") if not isinstance(v, T) else (True, v.isoformat()) for v in row)

    for ranges in (1, 2, 7, 32):
        points = split_points(df, ["t", "k"], ranges)
        assert len(points) < ranges and [order(p) for p in points] == sorted(order(p) for p in points)
        got = df.select("t", "k", range_number(df, ["t", "k"], points).alias("n")).collect()
        assert all(r["n"] == bisect.bisect_right([order(p) for p in points], order((r["t"], r["k"]))) for r in got)
    empty = df.where(F.lit(False))
    assert split_points(empty, ["t"], 8) == [] and empty.select(range_number(empty, ["t"], [])).collect() == []


def test_curve_keeps_neighbours_in_both_columns(spark):
    df = spark.range(64 * 64).select((F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    rows = df.withColumn("z", curve_position(df, ["x", "y"], bits=3)).collect()
    blocks = {}
    for r in rows:
        blocks.setdefault(r["z"] // 4, []).append(r)
    assert len(blocks) == 16
    for own in blocks.values():
        assert max(r["x"] for r in own) - min(r["x"] for r in own) < 32
        assert max(r["y"] for r in own) - min(r["y"] for r in own) < 32
