"""Totals in the currency of the card: daily turnover and holder statements.

Transactions carry no currency; it comes from the card they were made with.
Both reports sum the log per card number first, so a busy card is a few rows
before it meets the card table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import day_string
from cardlake.operators.ledger import distinct_transactions, money, unique_cards

UNKNOWN = "unknown"


def currency_code(c: str) -> Column:
    """A currency without surrounding white space, in upper case;
    ``unknown`` when there is none."""
    return F.coalesce(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(UNKNOWN))


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(S.MONEY_SUM).alias(c)


def _credits_and_debits() -> list[Column]:
    value = money("value")
    return [F.sum(F.when(value > 0, value)).alias("credits"), F.sum(F.when(value < 0, value)).alias("debits")]


def currency_turnover(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions, cards used, credits and debits per day and currency.

    A number that no card or several cards hold has the currency ``unknown``.
    """
    t = distinct_transactions(txns, ["transaction_id", "card_no", "transaction_time", "value"])
    per_card = (t.groupBy(day_string(F.col("transaction_time")).alias(S.TXN_DAY), "card_no")
                .agg(F.count(F.lit(1)).alias("n"), *_credits_and_debits()))
    known = unique_cards(cards).select("card_no", currency_code("currency").alias("currency"))
    return (per_card.join(known, "card_no", "left").fillna(UNKNOWN, ["currency"])
            .groupBy(S.TXN_DAY, "currency")
            .agg(F.sum("n").alias("n_transactions"), F.count("card_no").alias("n_cards"),
                 _total("credits"), _total("debits")))


def holder_statements(people: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Per holder, currency and month with a posting: opening balance,
    credits, debits and closing balance over all the holder's cards.

    Each transaction is judged at its own commit time and belongs to that
    month. The first opening balance is what the cards hold in the store.
    """
    t = distinct_transactions(txns, ["transaction_id", "card_no", "value", "loaded_at"])
    per_batch = (t.where(F.col("value").isNotNull()).groupBy("card_no", "loaded_at")
                 .agg(F.count(F.lit(1)).alias("n"), *_credits_and_debits()))
    holders = people.select(F.col("customer_id").alias("holder_id"))
    held = (cards.join(holders, "holder_id", "left_semi")
            .withColumn("currency", currency_code("currency")))
    accepted = (per_batch.join(unique_cards(cards).select("card_id", "card_no", "valid_until"), "card_no")
                .where(F.col("valid_until") > F.col("loaded_at"))
                .join(held.select("card_id", "holder_id", "currency"), "card_id"))
    months = (accepted.groupBy("holder_id", "currency", F.date_format("loaded_at", "yyyy-MM").alias("month"))
              .agg(F.sum("n").alias("n_transactions"), _total("credits"), _total("debits")))
    stored = held.groupBy("holder_id", "currency").agg(F.sum(money("amount")).alias("stored"))
    moved = F.col("credits") + F.col("debits")
    so_far = (Window.partitionBy("holder_id", "currency").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, 0))
    closing = F.coalesce(F.col("stored"), F.lit(0)) + F.sum(moved).over(so_far)
    return (months.join(stored, ["holder_id", "currency"])
            .withColumn("closing", closing.cast(S.MONEY_SUM))
            .select(F.col("holder_id").alias("customer_id"), "currency", "month", "n_transactions",
                    (F.col("closing") - moved).cast(S.MONEY_SUM).alias("opening"),
                    "credits", "debits", "closing"))
