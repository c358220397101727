"""A transaction lake that several writers fill: batches up to a switch, a
stream from then on, and backfills of single days.

Each writer has a folder of its own, because Spark reads a streamed folder
only through the stream's own list of files. A backfill notes, for each day it
rebuilt, up to which commit time the log was complete. Readers take such a day
from the backfill up to that time, and from the other writers after it, so
late rows that the stream adds afterwards are seen and nothing is seen twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas as S
from cardlake.functions.time import ts_literal
from cardlake.operators.ledger import distinct_transactions, money
from cardlake.operators.transforms import between_days, with_transaction_day
from cardlake.sources.lake import path_exists, read_lake, replace_days, write_lake
from cardlake.streaming.sinks import run_to_end, start_file_sink

BATCH, STREAM, BACKFILL = "batch", "stream", "backfill"
ROWS = T.StructType([*S.TRANSACTIONS.fields, T.StructField("loaded_at", T.TimestampNTZType()),
                     T.StructField(S.TXN_DAY, T.StringType())])
REBUILT = "partition_date string, complete_to timestamp_ntz"


def _lake_rows(txns: DataFrame) -> DataFrame:
    return with_transaction_day(txns.withColumn("value", money("value"))).select(*ROWS.fieldNames())


def export_before(txns: DataFrame, root: str, switch: dt.datetime) -> None:
    """The batches' part: every transaction committed before the switch."""
    rows = distinct_transactions(txns.where(F.col("loaded_at") < ts_literal(switch)), S.TXNS_SOURCE.fieldNames())
    write_lake(_lake_rows(rows), f"{root}/{BATCH}", S.TXN_DAY, sort_cols=["transaction_time"])


def stream_after(txns: DataFrame, root: str, checkpoint: str, switch: dt.datetime) -> None:
    """The stream's part: what was committed from the switch on, each
    transaction once. Continues from its checkpoint."""
    rows = txns.where(F.col("loaded_at") >= ts_literal(switch)).dropDuplicates(["transaction_id"])
    run_to_end(start_file_sink(_lake_rows(rows), f"{root}/{STREAM}", checkpoint, S.TXN_DAY))


def rebuild_days(txns: DataFrame, root: str, first_day: str, last_day: str) -> None:
    """Rebuild a range of days from the log, then note how far it reached."""
    complete_to = txns.agg(F.max("loaded_at")).first()[0]
    if complete_to is None:
        return
    spark = txns.sparkSession
    seen = between_days(txns, "transaction_time", first_day, last_day).where(
        F.col("loaded_at") <= ts_literal(complete_to))
    replace_days(_lake_rows(distinct_transactions(seen, S.TXNS_SOURCE.fieldNames())), f"{root}/{BACKFILL}",
                 S.TXN_DAY, first_day, last_day, sort_cols=["transaction_time"])
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = [((first + dt.timedelta(days=i)).isoformat(), complete_to) for i in range((last - first).days + 1)]
    spark.createDataFrame(days, REBUILT).coalesce(1).write.mode("append").parquet(f"{root}/rebuilt")


def read_mixed_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of the lake once, with the writer it is read from."""
    path = f"{root}/rebuilt"
    rebuilt = spark.read.schema(REBUILT).parquet(path) if path_exists(spark, path) else spark.createDataFrame(
        [], REBUILT)
    rebuilt = rebuilt.groupBy(S.TXN_DAY).agg(F.max("complete_to").alias("complete_to"))

    def part(writer: str) -> DataFrame:
        rows = read_lake(spark, f"{root}/{writer}", ROWS, S.TXN_DAY).join(rebuilt, S.TXN_DAY, "left")
        covered = F.coalesce(F.col("loaded_at") <= F.col("complete_to"), F.lit(False))
        return rows.where(covered if writer == BACKFILL else ~covered).withColumn("writer", F.lit(writer))

    return part(BATCH).unionByName(part(STREAM)).unionByName(part(BACKFILL)).select(
        *S.TRANSACTIONS_LAKE.fieldNames(), "writer")
