"""Monitoring aggregates for card activity at scale.

Both run as map-side partial aggregates: a HyperLogLog++ sketch per day for
distinct cards, and per-card counts for the heaviest cards, so a hot card or
a busy day never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import day_string
from cardlake.operators.ledger import distinct_transactions


def active_cards_per_day(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct card numbers per day (HyperLogLog++, relative
    standard deviation ``rsd``); unknown numbers count too."""
    return (txns.select(day_string(F.col("transaction_time")).alias(S.TXN_DAY), "card_no")
            .groupBy(S.TXN_DAY)
            .agg(F.greatest(F.approx_count_distinct("card_no", rsd), F.lit(1))
                 .cast("bigint").alias("active_cards")))


def top_cards(txns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` card numbers with the most distinct transactions.

    Counts are exact (an estimate with zero error): transactions are
    deduplicated on their id, counted per card with a partial aggregate, and
    the top ``k`` is taken per task before a final merge.
    """
    t = distinct_transactions(txns, ["transaction_id", "card_no"])
    counts = t.groupBy("card_no").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("card_no").asc()).limit(k)
