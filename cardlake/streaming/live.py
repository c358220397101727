"""One continuous job for export and posting.

Each transaction goes to the lake at its first arrival. It is posted to its
card, or listed as refused with the reason, judged at its own commit time.
The balances of the cards follow from what was posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas as S
from cardlake.functions.time import day_string
from cardlake.operators.ledger import (AMBIGUOUS_CARD, EXPIRED_CARD, NULL_VALUE, UNKNOWN_CARD, card_index, money)
from cardlake.streaming.jobs import posted_balances
from cardlake.streaming.sinks import BATCH_COL, latest_per_key, read_batches, run_to_end, write_batch

RECEIVED = T.StructType([*S.TRANSACTIONS.fields, T.StructField("loaded_at", T.TimestampNTZType()),
                         T.StructField(S.TXN_DAY, T.StringType())])
POSTED = T.StructType([T.StructField(S.TXN_DAY, T.StringType()), *S.POSTINGS.fields])
REFUSED = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("card_no", T.StringType()),
                        T.StructField("reason", T.StringType()), T.StructField(S.TXN_DAY, T.StringType())])


def prepare_cards(cards: DataFrame, path: str) -> None:
    """Write the card numbers that the job looks up and, beside them, the
    opening balances, once per run."""
    ids = cards.groupBy("card_no").agg(F.max("card_id").alias("card_id"))
    card_index(cards).join(ids, "card_no").write.parquet(path)
    cards.select("card_id", money("amount").alias("opening")).write.parquet(f"{path}_opening")


def live_ledger(txns: DataFrame, cards_path: str, root: str, checkpoint: str) -> None:
    """Read what arrived since the last start, write the balances, then stop.

    A micro-batch is first written to the lake and read back from there, as a
    plain table whose joins adaptive execution can split where a card is busy.
    All three writes replace what an earlier attempt at the same micro-batch
    left, so a stop between two of them changes nothing."""
    spark = txns.sparkSession
    index = spark.read.parquet(cards_path)
    reason = (F.when(F.col("n_cards").isNull(), UNKNOWN_CARD).when(F.col("n_cards") > 1, AMBIGUOUS_CARD)
              .when(F.col("valid_until") <= F.col("loaded_at"), EXPIRED_CARD)
              .when(F.col("value").isNull(), NULL_VALUE))

    def enter(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("transaction_id", "card_no", "transaction_time", "comment", money("value").alias("value"),
                            "loaded_at", day_string(F.col("transaction_time")).alias(S.TXN_DAY))
        write_batch(rows, f"{root}/lake", batch_id, S.TXN_DAY)
        judged = (read_batches(spark, f"{root}/lake", RECEIVED).where(F.col(BATCH_COL) == batch_id)
                  .join(index, "card_no", "left").withColumn("reason", reason))
        # Few transactions share a day and a card, so adding them up here would move more than it saves.
        posted = judged.where(F.col("reason").isNull()).select(
            S.TXN_DAY, "card_id", F.col("value").cast(S.MONEY_SUM).alias("posted"),
            F.lit(1).cast("bigint").alias("n_posted"), F.col("loaded_at").alias("last_used_on"))
        write_batch(posted, f"{root}/posted", batch_id)
        write_batch(judged.where(F.col("reason").isNotNull()).select(*REFUSED.fieldNames()),
                    f"{root}/refused", batch_id)

    run_to_end(txns.dropDuplicates(["transaction_id"]).writeStream.foreachBatch(enter)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    postings = read_batches(spark, f"{root}/posted", POSTED)
    last = postings.agg(F.max(BATCH_COL)).first()[0]
    if last is not None:
        balances = posted_balances(postings, spark.read.parquet(f"{cards_path}_opening"))
        write_batch(balances, f"{root}/balances", last)


def card_balances(spark: SparkSession, root: str) -> DataFrame:
    """The current balance of every card that received any transaction."""
    return latest_per_key(read_batches(spark, f"{root}/balances", S.BALANCES), ["card_id"])


def ledger_days(spark: SparkSession, root: str) -> DataFrame:
    """Exported, posted and refused transactions per day, each counted in the
    table that it was written to."""
    none = F.lit(0).cast("bigint")
    exported = read_batches(spark, f"{root}/lake", RECEIVED).select(
        S.TXN_DAY, F.lit(1).alias("e"), none.alias("p"), none.alias("r"), F.lit(0).cast(S.MONEY_SUM).alias("v"))
    posted = read_batches(spark, f"{root}/posted", POSTED).select(
        S.TXN_DAY, none.alias("e"), F.col("n_posted").alias("p"), none.alias("r"), F.col("posted").alias("v"))
    refused = read_batches(spark, f"{root}/refused", REFUSED).select(
        S.TXN_DAY, none.alias("e"), none.alias("p"), F.lit(1).alias("r"), F.lit(0).cast(S.MONEY_SUM).alias("v"))
    return exported.unionByName(posted).unionByName(refused).groupBy(S.TXN_DAY).agg(
        F.sum("e").alias("n_exported"), F.sum("p").alias("n_posted"), F.sum("r").alias("n_refused"),
        F.sum("v").cast(S.MONEY_SUM).alias("posted_value"))
