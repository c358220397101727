"""Ranges of nearly equal size, cut at points taken from a sample.

A row's range follows from its values alone, not from how the rows happen to
be laid out, so separate passes over the same rows agree on it and nothing has
to be written in between. The sample only decides how even the ranges are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SAMPLED = 50  # sampled rows for each range


def shuffle_width(df: DataFrame) -> int:
    """As many ranges as a shuffle of this session has partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_points(df: DataFrame, columns: list[str], ranges: int, rows: int | None = None) -> list[Row]:
    """At most ``ranges - 1`` points, ascending, between ranges of nearly equal
    size in the order of ``columns``. A value that many rows share can be several
    of them, with empty ranges in between. What reaches the driver is about ``SAMPLED * ranges`` keys."""
    keys = df.select(*columns)
    rows = keys.count() if rows is None else rows
    if ranges < 2 or not rows:
        return []
    share = min(1.0, SAMPLED * ranges / rows)
    sample = (keys if share == 1.0 else keys.sample(share, seed=7)).orderBy(*columns).collect()
    return [sample[len(sample) * k // ranges] for k in range(1, ranges)] if sample else []


def range_number(df: DataFrame, columns: list[str], points: list[Row]) -> Column:
    """How many of the points are not above the row: a binary search, nulls
    being lowest as in Spark's order."""
    if not points:
        return F.lit(0)
    types = [df.schema[c].dataType for c in columns]
    known = F.array(*[F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(p, types, strict=True))])
                      for p in points])
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)])
    steps = [1 << k for k in reversed(range(len(points).bit_length()))]

    def narrow(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(points)) & (F.get(known, at + step - 1) <= key), at + step).otherwise(at)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), narrow)


def curve_position(df: DataFrame, columns: list[str], bits: int = 8) -> Column:
    """Place of a row on a Z-order curve over ``columns``: rows near each other
    on it are near each other in every column. Each column counts by its rank,
    in ``2 ** bits`` ranges, so that skewed values don't spoil the curve."""
    rows = df.count()
    numbers = [range_number(df, [c], split_points(df, [c], 1 << bits, rows)) for c in columns]
    place = F.lit(0).cast("bigint")
    for bit in range(bits):
        for k, number in enumerate(numbers):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint")
            place = place.bitwiseOR(F.shiftleft(one, bit * len(columns) + k))
    return place
