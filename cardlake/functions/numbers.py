"""Exact conversion of stored amounts to decimals.

Amounts are stored as doubles holding whole numbers. A plain cast of a
double to a decimal goes through the double's shortest decimal text, which
differs from its exact value above 2^53; a whole double is converted through
a 64-bit integer instead, which is exact. Anything else falls back to the
plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake import schemas as S

_LONG_SAFE = 9.0e18


def to_money(c: str | Column) -> Column:
    """``decimal(28,2)`` of an amount, exact for whole doubles."""
    col = F.col(c) if isinstance(c, str) else c
    whole = (F.abs(col) < F.lit(_LONG_SAFE)) & ((col % F.lit(1)) == F.lit(0))
    return F.when(whole, col.cast("bigint").cast(S.MONEY)).otherwise(col.cast(S.MONEY))
