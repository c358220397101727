"""Current totals of a stream, read from its checkpoint.

An aggregate that runs in update mode keeps one row per key in its state. That
row is the key's current total, so reading the state costs as much as there are
keys, however many updates the stream has written. It is the state after the
last micro-batch that was completed, so it never shows half of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from cardlake import schemas as S
from cardlake.functions.time import ts_literal
from cardlake.sources.lake import path_exists


def aggregate_state(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The state of a stream's aggregate, with the key and value columns named
    and typed in the order in which the aggregate has them. A sum takes two
    value columns: the sum, and whether it is still without any value."""
    key, value = (_parse_datatype_string(c) if c else StructType() for c in (keys, values))
    if not path_exists(spark, f"{checkpoint}/state"):  # nothing has arrived yet
        return spark.createDataFrame([], StructType([*key, *value]))
    operator = (spark.read.format("state-metadata").load(checkpoint)
                .where("operatorName = 'stateStoreSave'").select("operatorId").first()[0])
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select(F.col("key").cast(key).alias("key") if len(key) else F.lit(None).alias("key"),
                        F.col("value").cast(value).alias("value")).select(
        *[f"key.{f.name}" for f in key], *[f"value.{f.name}" for f in value])


def current_balances(spark: SparkSession, checkpoint: str, postable_path: str, opening_path: str,
                     as_of: dt.datetime) -> DataFrame:
    """The cards that ``fixed_time_balances_stream`` has posted to, with their balances."""
    posted = aggregate_state(spark, checkpoint, "card_no string",
                             "posted decimal(38,2), none boolean, n_posted bigint")
    touched = spark.read.parquet(postable_path).join(posted, "card_no")
    return (spark.read.parquet(opening_path).join(touched, "card_id")
            .select("card_id", (F.col("opening") + F.col("posted")).cast(S.MONEY_SUM).alias("amount"), "n_posted",
                    ts_literal(as_of).alias("last_used_on")))


def current_daily_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The days that ``daily_totals_stream`` has counted."""
    days = aggregate_state(spark, checkpoint, f"{S.TXN_DAY} string",
                           "n_transactions bigint, net_value decimal(38,2), none boolean, n_null_value bigint")
    net = F.when(~F.col("none"), F.col("net_value"))
    return days.select(S.TXN_DAY, "n_transactions", F.coalesce(net, F.lit(0)).cast(S.MONEY_SUM).alias("net_value"),
                       "n_null_value")


def current_marks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """How far ``high_water_mark_stream`` has read: one row, or none before the first."""
    return aggregate_state(spark, checkpoint, "", "max_transaction_time timestamp_ntz, max_loaded_at timestamp_ntz, "
                                                  "rows_read bigint")
