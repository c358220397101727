"""Keyed hashes and identifiers that do not depend on how data is split.

``keyed_hash(seed, purpose, *keys)`` reads the first 15 hex digits of
``md5("seed:purpose:key...")`` as a non-negative ``bigint``. The same seed and
keys give the same value on any cluster layout, unlike ``rand`` or ``uuid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digest(seed: int, purpose: str, *keys: Column) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k.cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def keyed_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """Non-negative 60-bit hash of the keys."""
    return F.conv(F.substring(_digest(seed, purpose, *keys), 1, 15), 16, 10).cast("bigint")


def uniform_int(h: Column, low: int | Column, high: int | Column) -> Column:
    """Integer in ``[low, high]`` (both ends included) from a hash."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    return low_c + F.pmod(h, high_c - low_c + 1)


def uuid_text(seed: int, purpose: str, *keys: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex digits) from the keys' digest."""
    d = _digest(seed, purpose, *keys)
    return F.concat_ws("-", F.substring(d, 1, 8), F.substring(d, 9, 4), F.substring(d, 13, 4),
                       F.substring(d, 17, 4), F.substring(d, 21, 12))


def pick(h: Column, values: list[str]) -> Column:
    """One of ``values`` chosen by a hash."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, len(values)) + 1).cast("int"))
