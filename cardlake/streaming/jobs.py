"""Streaming jobs over the transaction log and incoming card batches.

The log arrives in commit order; micro-batches may have any size and a
query may be stopped and restarted from its checkpoint at any point. Every
job's final result is independent of batch sizes and restarts:

* stateless routing (lake export, late rows, postable rows, orphan
  quarantine) is per row, written through exactly-once sinks;
* deduplication drops a copy however late it arrives: the export asks the
  lake about rows that its state no longer remembers, and running totals keep
  every seen ``transaction_id`` in theirs;
* running totals (per day, per card, global marks) are update-mode
  aggregates whose state lives in the checkpoint; each micro-batch's updates
  are written to their own batch partition and the current value of a key
  is its latest update.

Static inputs (card numbers, opening balances) are written once per run to
the run folder and joined from there, so a micro-batch scans a prepared
table instead of recomputing it from the card store. Where acceptance is
decided per card number, the stream aggregates first and joins only the
numbers a micro-batch changed (``fixed_time_balances_stream``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import day_string, ts_literal
from cardlake.operators.ledger import money, unique_cards
from cardlake.operators.transforms import with_card_defaults, with_card_day, with_transaction_day
from cardlake.sources.tables import conform_transactions
from cardlake.streaming.sinks import BATCH_COL, read_batches, run_to_end, start_file_sink, write_batch


def export_stream(txns: DataFrame, lake_path: str, checkpoint: str):
    """Stream the log into the day-partitioned lake, re-sent copies included."""
    out = conform_transactions(txns).withColumn(S.TXN_DAY, day_string(F.col("transaction_time")))
    return run_to_end(start_file_sink(out, lake_path, checkpoint, S.TXN_DAY))


def export_once_stream(txns: DataFrame, lake_path: str, checkpoint: str, remember: str = "2 days"):
    """Stream the log into the day-partitioned lake, each transaction once, at
    its first arrival, however late a copy comes.

    The state remembers the ids that arrived within the last ``remember`` (an
    interval), so it grows with the traffic and not with the log. A row that
    was committed longer ago may have come before that; the lake is asked for
    these rows, and only in the days that they are in, since copies are alike
    in all columns. Other rows can't have arrived before they were committed.

    Nothing has arrived before the first micro-batch, which may bring the whole
    log so far, so its rows go straight to the lake.
    """
    spark = txns.sparkSession
    recent = (txns.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)
              .dropDuplicatesWithinWatermark(["transaction_id"]))
    remembered_from = (F.col("_arrived") - F.expr(f"INTERVAL {remember}")).cast("timestamp_ntz")

    def enter(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            write_batch(with_transaction_day(conform_transactions(batch)), lake_path, batch_id, S.TXN_DAY)
            return
        batch = batch.persist()  # read twice below, but the state changes once
        rows = with_transaction_day(conform_transactions(batch))
        old = batch.where(F.col("loaded_at") <= remembered_from).select(
            "transaction_id", day_string(F.col("transaction_time")).alias(S.TXN_DAY))
        days = [r[0] for r in old.select(S.TXN_DAY).distinct().collect()]
        if days:
            held = read_batches(spark, lake_path, S.TRANSACTIONS_LAKE).where(
                F.col(S.TXN_DAY).isin(days) & (F.col(BATCH_COL) < batch_id))
            copies = held.select("transaction_id").join(old.select("transaction_id"), "transaction_id").distinct()
            rows = rows.join(copies, "transaction_id", "left_anti").select(*rows.columns)
        write_batch(rows, lake_path, batch_id, S.TXN_DAY)
        batch.unpersist()

    return run_to_end(recent.writeStream.foreachBatch(enter).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())


def export_new_cards_stream(cards: DataFrame, lake_path: str, checkpoint: str):
    """Stream incoming cards, with column defaults, into the card lake."""
    out = with_card_day(with_card_defaults(cards))
    return run_to_end(start_file_sink(out, lake_path, checkpoint, S.CARD_DAY))


def late_rows_stream(txns: DataFrame, sink_path: str, checkpoint: str,
                     lookback: dt.timedelta = dt.timedelta(days=1)):
    """Side output of rows committed more than ``lookback`` after they
    happened, partitioned by their day for a later backfill."""
    lb = int(lookback.total_seconds() * 1_000_000)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("transaction_time"), F.col("loaded_at"))
    late = (txns.where(delay_us > F.lit(lb))
            .select("transaction_id", "card_no", "transaction_time", "loaded_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
                    day_string(F.col("transaction_time")).alias(S.TXN_DAY)))
    return run_to_end(start_file_sink(late, sink_path, checkpoint, S.TXN_DAY))


def matched_numbers(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The distinct card numbers of a micro-batch that occur in ``table``.
    Adaptive execution broadcasts whichever side it measures as small."""
    numbers = rows.select("card_no").where(F.col("card_no").isNotNull()).distinct()
    return table.select("card_no").join(numbers, "card_no").distinct()


def postable_stream(txns: DataFrame, card_numbers_path: str, sink_path: str, checkpoint: str):
    """Rows that may be posted (copies kept): each micro-batch keeps the
    rows with a value whose number is among the prepared postable numbers.
    Written per batch id, so a replayed batch is rewritten, not repeated."""
    spark = txns.sparkSession
    ok = spark.read.parquet(card_numbers_path).select("card_no")

    def route(batch: DataFrame, batch_id: int) -> None:
        rows = conform_transactions(batch.where(F.col("value").isNotNull()))
        write_batch(rows.join(matched_numbers(rows, ok), "card_no", "left_semi")
                    .select(*S.TXN_COLUMNS), sink_path, batch_id)

    q = (txns.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return run_to_end(q)


def quarantine_orphans_stream(txns: DataFrame, card_numbers_path: str, lake_path: str,
                              quarantine_path: str, checkpoint: str):
    """Route each micro-batch: rows whose card number matches no stored card
    to the quarantine, all others to the lake. Both writes are keyed by the
    batch id so a replayed batch is rewritten, not duplicated."""
    spark = txns.sparkSession
    known = spark.read.parquet(card_numbers_path).select("card_no")

    def route(batch: DataFrame, batch_id: int) -> None:
        rows = conform_transactions(batch)
        matched = matched_numbers(rows, known)
        orphans = (rows.join(matched, "card_no", "left_anti")
                   .withColumn("rule", F.lit("unknown_card")))
        others = (rows.join(matched, "card_no", "left_semi")
                  .withColumn(S.TXN_DAY, day_string(F.col("transaction_time"))))
        write_batch(orphans.select("transaction_id", "card_no", "transaction_time", "comment",
                                   "value", "rule"), quarantine_path, batch_id)
        write_batch(others, lake_path, batch_id, S.TXN_DAY)

    q = (txns.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return run_to_end(q)


def _updates_sink(agg: DataFrame, path: str, checkpoint: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        write_batch(out, path, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_to_end(q)


def daily_totals_stream(txns: DataFrame, updates_path: str, checkpoint: str):
    """Running count, net value and null-value count per day, once per
    transaction; late rows update their own day."""
    t = txns.dropDuplicates(["transaction_id"])
    agg = (t.groupBy(day_string(F.col("transaction_time")).alias(S.TXN_DAY))
           .agg(F.count(F.lit(1)).alias("n_transactions"),
                F.coalesce(F.sum(money("value")), F.lit(0)).cast(S.MONEY_SUM).alias("net_value"),
                F.count_if(F.col("value").isNull()).alias("n_null_value")))
    return _updates_sink(agg, updates_path, checkpoint)


def high_water_mark_stream(txns: DataFrame, updates_path: str, checkpoint: str):
    """Latest event and commit times seen and rows read, kept in the
    checkpoint so a restart never lowers a mark or counts a row twice."""
    agg = txns.agg(F.max("transaction_time").alias("max_transaction_time"),
                   F.max("loaded_at").alias("max_loaded_at"),
                   F.count(F.lit(1)).alias("rows_read"))
    return _updates_sink(agg, updates_path, checkpoint)


def prepare_card_tables(cards: DataFrame, run_path: str, as_of: dt.datetime | None = None,
                        which: tuple[str, ...] = ("unique", "opening")) -> dict:
    """Write the static card tables a stream joins against, once per run:
    ``unique`` (numbers held by exactly one card, with card id and expiry),
    ``opening`` (opening balances), ``known`` (every stored number) and
    ``postable`` (numbers that can receive a posting at ``as_of``)."""
    builders = {
        "unique": lambda: unique_cards(cards).select("card_no", "card_id", "valid_until"),
        "opening": lambda: cards.select("card_id", money("amount").alias("opening")),
        "known": lambda: cards.select("card_no").where(F.col("card_no").isNotNull()).distinct(),
        "postable": lambda: unique_cards(cards).where(
            F.col("valid_until") > ts_literal(as_of)).select("card_no", "card_id"),
    }
    paths = {}
    for name in which:
        paths[name] = f"{run_path}/{name}_cards"
        builders[name]().write.parquet(paths[name])
    return paths


def balances_stream(txns: DataFrame, unique_cards_path: str, postings_path: str, checkpoint: str):
    """Replay the committed batches, each transaction judged at its own
    batch's commit time and posted once (state-store deduplication on its id).

    A micro-batch is summed per card number and commit time before it meets
    the card table, so a hot card is a few rows by then. What it posts goes to
    its own batch partition; :func:`posted_balances` adds these up."""
    idx = txns.sparkSession.read.parquet(unique_cards_path).select("card_no", "card_id", "valid_until")

    def post(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.where(F.col("value").isNotNull()).groupBy("card_no", "loaded_at")
                .agg(F.sum(money("value")).alias("posted"), F.count(F.lit(1)).alias("n_posted")))
        accepted = idx.join(sums, "card_no").where(F.col("valid_until") > F.col("loaded_at"))
        write_batch(accepted.groupBy("card_id").agg(
            F.sum("posted").cast(S.MONEY_SUM).alias("posted"), F.sum("n_posted").alias("n_posted"),
            F.max("loaded_at").alias("last_used_on")), postings_path, batch_id)

    q = (txns.dropDuplicates(["transaction_id"]).writeStream.foreachBatch(post)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_to_end(q)


def posted_balances(postings: DataFrame, opening: DataFrame) -> DataFrame:
    """The opening balance plus everything posted, for cards that received any."""
    total = postings.groupBy("card_id").agg(
        F.sum("posted").alias("posted"), F.sum("n_posted").alias("n_posted"),
        F.max("last_used_on").alias("last_used_on"))
    return total.join(opening, "card_id").select(
        "card_id", (F.col("opening") + F.col("posted")).cast(S.MONEY_SUM).alias("amount"),
        "n_posted", "last_used_on")


def fixed_time_balances_stream(txns: DataFrame, postable_path: str, opening_path: str,
                               updates_path: str, checkpoint: str, as_of: dt.datetime):
    """Card balances at a fixed run time, carried across micro-batches.

    Acceptance at a fixed ``as_of`` depends only on the card number, so the
    stream keeps one state row per card number (sum and count of its
    deduplicated, non-null values; a hot card is pre-aggregated in every
    task before the state shuffle). Each micro-batch then joins only the
    numbers it changed with the prepared postable cards and opening
    balances.
    """
    spark = txns.sparkSession
    agg = (txns.dropDuplicates(["transaction_id"]).where(F.col("value").isNotNull())
           .groupBy("card_no")
           .agg(F.sum(money("value")).alias("posted"), F.count(F.lit(1)).alias("n_posted")))

    def finish(batch: DataFrame) -> DataFrame:
        ok = spark.read.parquet(postable_path)
        opening = spark.read.parquet(opening_path)
        return (opening.join(ok.join(batch, "card_no"), "card_id")
                .select("card_id",
                        (F.col("opening") + F.col("posted")).cast(S.MONEY_SUM).alias("amount"),
                        "n_posted", ts_literal(as_of).alias("last_used_on")))

    return _updates_sink(agg, updates_path, checkpoint, finish)
