"""Row-level selections and derived columns used by the exports.

The marker bound is passed as a literal so the comparison reaches the Parquet
scan as a pushed filter; the column itself is never floored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.numbers import to_money
from cardlake.functions.time import (as_datetime, day_string, floor_second_value,
                                     parse_marker_text, ts_literal)


def since(df: DataFrame, time_col: str, bound: dt.datetime | None) -> DataFrame:
    """Rows with ``time_col >= bound``; no bound keeps every row."""
    if bound is None:
        return df
    return df.where(F.col(time_col) >= ts_literal(bound))


def since_marker(df: DataFrame, time_col: str, marker: str | None) -> DataFrame:
    """Rows at or after a marker text floored to the whole second (inclusive).

    A blank or unreadable marker means no bound, i.e. a full load.
    """
    return since(df, time_col, floor_second_value(parse_marker_text(marker)))


def between_days(df: DataFrame, time_col: str, first_day: str, last_day: str) -> DataFrame:
    """Rows whose timestamp falls on a day in ``[first_day, last_day]``.

    Expressed on the raw timestamp (half-open interval) so the range is
    pushed to the scan, which a predicate on the day string would not be.
    """
    start = dt.datetime.fromisoformat(first_day)
    end = dt.datetime.fromisoformat(last_day) + dt.timedelta(days=1)
    return df.where((F.col(time_col) >= ts_literal(start)) & (F.col(time_col) < ts_literal(end)))


def with_day(df: DataFrame, time_col: str, name: str) -> DataFrame:
    """Add the calendar day of ``time_col`` as ``yyyy-MM-dd`` text."""
    return df.withColumn(name, day_string(F.col(time_col)))


def with_transaction_day(df: DataFrame) -> DataFrame:
    return with_day(df, "transaction_time", S.TXN_DAY)


def with_card_day(df: DataFrame) -> DataFrame:
    return with_day(df, "created_on", S.CARD_DAY)


def valid_cards(cards: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Cards whose expiry is strictly after ``as_of``.

    A card expires at midnight on the first of its printed month, so a card
    with ``valid_until == as_of`` is no longer valid.
    """
    return cards.where(F.col("valid_until") > ts_literal(as_datetime(as_of)))


def with_card_defaults(cards: DataFrame) -> DataFrame:
    """Column defaults of a new card: a missing amount is 0.00, no last use."""
    return cards.select(
        "card_id", "holder_id", "card_no", "currency",
        F.coalesce(to_money("amount"), F.lit(0).cast(S.MONEY)).alias("amount"),
        "valid_until", "created_on",
        F.lit(None).cast("timestamp_ntz").alias("last_used_on"))


def with_amount_default(cards: DataFrame) -> DataFrame:
    """Insert-time default only: a missing amount becomes 0.00; every other
    column is kept as given."""
    return cards.select(
        "card_id", "holder_id", "card_no", "currency",
        F.coalesce(to_money("amount"), F.lit(0).cast(S.MONEY)).alias("amount"),
        "valid_until", "created_on", "last_used_on")
