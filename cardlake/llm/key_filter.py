"""A filter of 64-bit keys whose size is fixed, whatever the number of keys.

A key sets one of 64 bits in one of ``WORDS`` words. A test for a key that is
in the filter always succeeds; for another it succeeds as often as bits are
set. So a filter can only save work, never lose a row, and it is small enough
to send to every task: 2 MB here.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_root

WORD_BITS = 18
WORDS = 1 << WORD_BITS


def word(key: Column) -> Column:
    return key.bitwiseAND(F.lit(WORDS - 1))


def bit(key: Column) -> Column:
    return F.shiftright(key, WORD_BITS).bitwiseAND(F.lit(63)).cast("int")


def build(keys: DataFrame, key: str) -> DataFrame:
    """The words that are not zero, as ``word`` and ``bits``: ``WORDS`` rows at
    most. They are kept in the shared folder, so the keys are found once."""
    shared_root(keys.sparkSession)
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col(key)))
    return keys.groupBy(word(F.col(key)).alias("word")).agg(F.bit_or(set_bit).alias("bits")).checkpoint()


def mark(rows: DataFrame, key: Column, words: DataFrame, name: str) -> DataFrame:
    """Add whether the filter may hold each row's key."""
    held = words.select(F.col("word").alias(f"{name}_word"), F.col("bits").alias(f"{name}_bits"))
    found = rows.join(F.broadcast(held), word(key) == F.col(f"{name}_word"), "left")
    may = F.coalesce(F.getbit(f"{name}_bits", bit(key)) == 1, F.lit(False))
    return found.withColumn(name, may).drop(f"{name}_word", f"{name}_bits")


def as_array(words: DataFrame) -> np.ndarray:
    """The whole filter for use in Python tasks."""
    bits = np.zeros(WORDS, dtype=np.int64)
    rows = words.toPandas()
    bits[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bits


def test(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of these keys (signed 64-bit)."""
    return (bits[keys & (WORDS - 1)] >> ((keys >> WORD_BITS) & 63)) & 1 == 1
