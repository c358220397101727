"""Committed transaction batches: their sizes, markers and time order.

A batch is the set of log rows sharing one ``loaded_at`` (commit time). The
producer takes a batch's *earliest* transaction time as its marker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.time import ts_literal
from cardlake.operators.ledger import money
from cardlake.operators.ranges import range_number, shuffle_width, split_points
from cardlake.session import shared_root


def latest_batch_time(txns: DataFrame) -> dt.datetime | None:
    """Commit time of the latest batch (None for an empty log)."""
    return txns.agg(F.max("loaded_at").alias("t")).first()["t"]


def batch_rows(txns: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Rows of one committed batch; the equality is pushed to the scan."""
    return txns.where(F.col("loaded_at") == ts_literal(loaded_at))


def batch_start(txns: DataFrame) -> dt.datetime | None:
    """Earliest transaction time of a batch: the producer's marker."""
    return txns.agg(F.min("transaction_time").alias("t")).first()["t"]


def transaction_batch_marker(txns: DataFrame) -> DataFrame:
    """Top-1 of the latest batch: its earliest transaction (ties by id) and
    the number of distinct transactions in the batch."""
    latest = latest_batch_time(txns)
    if latest is None:
        return txns.sparkSession.createDataFrame(
            [], "transaction_id string, transaction_time timestamp_ntz, "
                "loaded_at timestamp_ntz, batch_transactions bigint")
    b = batch_rows(txns, latest)
    top = b.agg(F.min(F.struct("transaction_time", "transaction_id")).alias("first"),
                F.count_distinct("transaction_id").alias("batch_transactions"))
    return top.select(F.col("first.transaction_id").alias("transaction_id"),
                      F.col("first.transaction_time").alias("transaction_time"),
                      ts_literal(latest).alias("loaded_at"), "batch_transactions")


def card_batch_marker(new_cards: DataFrame) -> DataFrame:
    """Start time and size of an incoming card batch."""
    return new_cards.agg(F.min("created_on").alias("batch_start"),
                         F.count(F.lit(1)).alias("batch_rows"),
                         F.count_distinct("card_id").alias("distinct_cards"))


def run_batch_sizes(txns: DataFrame, late_after: str = "1 day") -> DataFrame:
    """Per committed batch: rows, distinct transactions, time range and the
    transactions that are late (older than ``late_after`` at commit).

    Copies are counted per (batch, id) first, so the per-batch aggregate
    needs no distinct aggregate and a very large batch is pre-aggregated in
    every task.
    """
    per_txn = (txns.groupBy("loaded_at", "transaction_id")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("transaction_time").alias("t")))
    late = F.col("t") < F.col("loaded_at") - F.expr(f"INTERVAL {late_after}")
    return (per_txn.groupBy("loaded_at")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_transactions"),
                 F.min("t").alias("earliest"), F.max("t").alias("latest"),
                 F.count_if(late).alias("n_late")))


def with_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in a total order, without moving all
    rows through one task.

    For rows that cost much to compute; ``stored_position`` needs no copy of
    them. The rows are range-partitioned and sorted, each row is tagged with its
    partition and offset inside it, and the tagged rows are checkpointed to
    the shared checkpoint folder so every later pass sees the same layout.
    Per-partition counts (one row per partition, a bound known from the plan)
    give each partition's starting offset, which is broadcast back. Partitions
    stay in rank order, so the result also reads back in that order.
    """
    shared_root(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
              .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
              .drop("_mid", "_part", "_off"))
    return ranked.sortWithinPartitions(name)


def stored_position(df: DataFrame, order_cols: list[str], name: str = "position", distinct: bool = False) -> DataFrame:
    """The same rank for rows that can be read twice, without a copy of them.
    With ``distinct``, repeated rows count once.

    Rows are dealt to ranges of the order, cut at sampled points. One pass
    counts the rows of each range, which gives the rank it starts at; the other
    ranks the rows inside. Ranges follow each other, so the result reads back
    in rank order. The rows have to be the same in both passes: stored ones, or
    such as are computed from them without chance.
    """
    points = split_points(df, order_cols, shuffle_width(df))
    ranged = df.withColumn("_range", range_number(df, order_cols, points))
    counted = ranged.select("_range")
    if distinct:
        counted = ranged.select("_range", *order_cols, F.xxhash64(*df.columns).alias("_row")).distinct()
    counts = counted.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    dealt = ranged.repartitionById(len(points) + 1, F.col("_range"))
    if distinct:
        dealt = dealt.distinct()
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    return (dealt.withColumn("_inside", inside).join(F.broadcast(starts), "_range", "left")
            .withColumn(name, (F.col("_start") + F.col("_inside")).cast("bigint"))
            .select(*df.columns, name))


def transactions_by_time(txns: DataFrame) -> DataFrame:
    """Every transaction once, in time order (ties by id), with its position."""
    t = txns.select("transaction_id", "card_no", "transaction_time", "comment", money("value").alias("value"))
    return stored_position(t, ["transaction_time", "transaction_id"], distinct=True)
