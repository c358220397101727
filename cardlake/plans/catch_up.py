"""Batches that were never posted or exported although newer ones were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.numbers import to_money
from cardlake.functions.time import utc_now
from cardlake.operators.ledger import accepted_by_batch, batch_changes, distinct_transactions
from cardlake.operators.transforms import with_transaction_day
from cardlake.plans.jobs import SEVERAL, Store, run_label
from cardlake.sources import current
from cardlake.sources.lake import read_lake, write_lake

FILES = 8  # most files that an export writes into a day
LATE = "loaded_at timestamp_ntz, n_transactions bigint, n_posted bigint, n_cards bigint, posted_value decimal(38,2)"


def enter_batches(cards: DataFrame, txns: DataFrame, store: Store, run_at: dt.datetime) -> None:
    """Post many batches in one run, each judged at its own commit time. None
    of them may have been entered before."""
    label = f"{run_label(run_at)}-{current.new_write()}"
    known = store.known_cards(cards, label)
    rows = distinct_transactions(txns, [*S.TXN_COLUMNS, "loaded_at"]).withColumn("value", to_money("value"))
    store.enter(rows, lambda entered: batch_changes(known, entered), label, SEVERAL)


def export_batches(txns: DataFrame, lake_path: str) -> None:
    """Append the transactions of these batches to the lake, each once.

    Rows are dealt to the tasks that write them, up to ``FILES`` for a day.
    Copies meet there, so they are dropped without moving the rows again."""
    rows = with_transaction_day(txns.select(*S.TXN_COLUMNS)).withColumn(
        "_share", F.pmod(F.xxhash64("transaction_id"), F.lit(FILES)))
    once = rows.repartition(S.TXN_DAY, "_share").distinct().withColumn("value", to_money("value")).drop("_share")
    write_lake(once, lake_path, S.TXN_DAY, sort_cols=["transaction_time"], rebalance=False)


def catch_up(cards: DataFrame, txns: DataFrame, store: Store, lake_path: str, report: str,
             run_at: dt.datetime | None = None) -> DataFrame:
    """Enter what the log has and the store or the lake lacks.

    The ids are compared once, and the missing ones written beside the new
    folder ``report``; only the batches that have any are read as a whole. Store
    and lake are looked at separately, so a run that stopped between the two is
    completed by the next one, which enters nothing twice. Returns a row for
    each batch entered late, read from ``report``.
    """
    spark = txns.sparkSession
    held = {"store": store.entered(spark, store.runs(spark)),
            "lake": read_lake(spark, lake_path, S.TRANSACTIONS_LAKE, S.TXN_DAY)}
    ids = txns.select("transaction_id", "loaded_at")
    for name, rows in held.items():
        ids = ids.join(rows.select("transaction_id", F.lit(True).alias(name)), "transaction_id", "left")
    ids.where(F.col("store").isNull() | F.col("lake").isNull()).distinct().write.parquet(f"{report}_missing")
    lacking = spark.read.schema("transaction_id string, loaded_at timestamp_ntz, store boolean, lake boolean").parquet(
        f"{report}_missing")
    late = {name: [r[0] for r in lacking.where(F.col(name).isNull()).select("loaded_at").distinct().collect()]
            for name in held}

    def missing(name: str) -> DataFrame:
        return txns.where(F.col("loaded_at").isin(late[name])).join(
            lacking.where(F.col(name).isNull()), "transaction_id", "left_semi")

    batches = txns.where(F.col("loaded_at").isin(sorted({*late["store"], *late["lake"]})))
    known = store.known_cards(cards, run_label(run_at or utc_now()))
    sizes = distinct_transactions(batches, ["transaction_id", "loaded_at"]).groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("n_transactions"))
    none = F.lit(0).cast("bigint")
    (sizes.join(accepted_by_batch(known, batches), "loaded_at", "left")
     .select("loaded_at", "n_transactions", F.coalesce("n_posted", none).alias("n_posted"),
             F.coalesce("n_cards", none).alias("n_cards"),
             F.coalesce("posted_value", none).cast(S.MONEY_SUM).alias("posted_value")).write.parquet(report))
    if late["store"]:
        enter_batches(cards, missing("store"), store, run_at or utc_now())
    if late["lake"]:
        export_batches(missing("lake"), lake_path)
    return spark.read.schema(LATE).parquet(report)
