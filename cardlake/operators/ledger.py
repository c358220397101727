"""Posting transactions to card balances, and the card/transaction relations.

Acceptance rule used by every posting path: a transaction is posted when its
value is non-null, its ``card_no`` equals exactly one stored ``card_no``
(exact text, spaces included) and that card's ``valid_until`` is strictly
after the run time. Re-sent copies (rows sharing a ``transaction_id``, which
are identical) count once.

Plan shape. Whatever can be decided per card number is decided on data
aggregated per card number, never per transaction: the transaction side is
deduplicated on ``transaction_id`` (a uniform key) and pre-aggregated on
``card_no`` with a map-side partial aggregate, so a hot card that carries a
large share of all rows collapses to one partial row per task before any
shuffle on the card key. Joins are then card-level on both sides. Where a
row-level result is required (postable or rejected rows), the transaction
side is the streamed, left side of an inner or left join, which adaptive
execution can split when one card key is skewed, and which it turns into a
broadcast join only when the measured card side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.numbers import to_money
from cardlake.functions.time import as_datetime, ts_literal


def distinct_transactions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction, keeping ``columns``.

    Rows sharing a ``transaction_id`` are identical copies, so removing
    repeated projected rows is the same as keeping one row per id; done as a
    ``distinct`` it stays a hash aggregate with map-side partial
    deduplication, where keeping one row per id by ``dropDuplicates`` would
    sort the whole log.
    """
    cols = columns or txns.columns
    if "transaction_id" not in cols:
        cols = ["transaction_id", *cols]
    return txns.select(*cols).distinct()


def dedup_with_copies(txns: DataFrame) -> DataFrame:
    """Collapse re-sent copies: one row per transaction with ``n_copies``."""
    return txns.groupBy(*txns.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def money(c: str | Column) -> Column:
    """An amount as exact ``decimal(28,2)``."""
    return to_money(c)


def card_index(cards: DataFrame) -> DataFrame:
    """One row per stored ``card_no``: how many cards hold it and the latest
    expiry among them (the expiry of the card when it is one)."""
    return (cards.where(F.col("card_no").isNotNull())
            .groupBy("card_no")
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.max("valid_until").alias("valid_until")))


def unique_numbers(cards: DataFrame) -> DataFrame:
    """Card numbers held by exactly one stored card, with its expiry."""
    return card_index(cards).where(F.col("n_cards") == 1).drop("n_cards")


def unique_cards(cards: DataFrame) -> DataFrame:
    """The stored cards whose number no other card shares."""
    return cards.join(unique_numbers(cards).select("card_no"), "card_no", "left_semi")


def postable_cards(cards: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Card numbers that can receive a posting at ``as_of``."""
    return unique_numbers(cards).where(F.col("valid_until") > ts_literal(as_datetime(as_of)))


def postable(txns: DataFrame, cards: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Accepted transactions, one row each, in the export schema."""
    t = distinct_transactions(txns, S.TXN_COLUMNS).where(F.col("value").isNotNull())
    ok = postable_cards(cards, as_of).select("card_no")
    return (t.join(ok, "card_no", "left_semi")
            .select("transaction_id", "card_no", "transaction_time", "comment",
                    money("value").alias("value")))


UNKNOWN_CARD = "unknown_card"
AMBIGUOUS_CARD = "ambiguous_card"
EXPIRED_CARD = "expired_card"
NULL_VALUE = "null_value"


def rejected(txns: DataFrame, cards: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Refused transactions with the first reason that applies:
    unknown card, ambiguous card, expired card, null value."""
    t = distinct_transactions(txns, ["transaction_id", "card_no", "value"])
    idx = card_index(cards).select("card_no", "n_cards", "valid_until")
    reason = (F.when(F.col("n_cards").isNull(), F.lit(UNKNOWN_CARD))
              .when(F.col("n_cards") > 1, F.lit(AMBIGUOUS_CARD))
              .when(F.col("valid_until") <= ts_literal(as_datetime(as_of)), F.lit(EXPIRED_CARD))
              .when(F.col("value").isNull(), F.lit(NULL_VALUE)))
    return (t.join(idx, "card_no", "left")
            .select("transaction_id", "card_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def net_by_card(txns: DataFrame) -> DataFrame:
    """Net movement per card number in the log, unknown numbers included."""
    t = distinct_transactions(txns, ["transaction_id", "card_no", "value"])
    return (t.groupBy("card_no")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.count("value").alias("n_with_value"),
                 F.sum(money("value")).cast(S.MONEY_SUM).alias("net_value")))


def accepted_by_card(txns: DataFrame, cards: DataFrame, as_of: dt.datetime | str, once: bool = False) -> DataFrame:
    """Per postable card number: the posted sum and count.

    Aggregates per card number before the join, so the join is card-level.
    Rows known to hold each transaction ``once`` are not searched for copies.
    """
    t = txns if once else distinct_transactions(txns, ["transaction_id", "card_no", "value"])
    per_no = (t.where(F.col("value").isNotNull())
              .groupBy("card_no")
              .agg(F.sum(money("value")).alias("posted"), F.count(F.lit(1)).alias("n_posted")))
    return per_no.join(postable_cards(cards, as_of).select("card_no"), "card_no", "left_semi")


def post(cards: DataFrame, txns: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The next card snapshot after posting every accepted transaction at
    ``as_of``: balances grow by the accepted values, ``last_used_on`` becomes
    ``as_of`` for cards that received any. No overdraft check. Accepted
    numbers are held by exactly one card, so the join on the number touches
    one card each."""
    acc = accepted_by_card(txns, cards, as_of)
    when_used = F.col("n_posted").isNotNull()
    return (cards.join(acc, "card_no", "left")
            .select("card_id", "card_no",
                    (money("amount") + F.coalesce(F.col("posted"), F.lit(0).cast(S.MONEY)))
                    .cast(S.MONEY_SUM).alias("amount"),
                    F.when(when_used, ts_literal(as_datetime(as_of)))
                    .otherwise(F.col("last_used_on")).alias("last_used_on")))


def balance_updates(cards: DataFrame, txns: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Only the card rows a posting at ``as_of`` changes: the values an
    update by ``card_id`` writes. Computed from the opening snapshot, so
    applying it again from that snapshot changes nothing further."""
    acc = accepted_by_card(txns, cards, as_of)
    opening = cards.select("card_id", "card_no", money("amount").alias("opening"))
    return (acc.join(opening, "card_no")
            .select("card_id", "card_no",
                    (F.col("opening") + F.col("posted")).cast(S.MONEY_SUM).alias("amount"),
                    F.col("n_posted"),
                    ts_literal(as_datetime(as_of)).alias("last_used_on")))


def balance_changes(cards: DataFrame, txns: DataFrame, as_of: dt.datetime | str, once: bool = False) -> DataFrame:
    """What a posting at ``as_of`` adds to each card it touches."""
    return (accepted_by_card(txns, cards, as_of, once).join(cards.select("card_id", "card_no"), "card_no")
            .select("card_id", "card_no", F.col("posted").cast(S.MONEY_SUM).alias("posted"), "n_posted",
                    ts_literal(as_datetime(as_of)).alias("last_used_on")))


def batch_changes(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """The same for many committed batches at once, each judged at its own
    commit time. The rows hold each transaction once."""
    return _accepted_once(cards, txns).groupBy("card_id", "card_no").agg(
        F.sum("posted").cast(S.MONEY_SUM).alias("posted"), F.sum("n").alias("n_posted"),
        F.max("loaded_at").alias("last_used_on"))


def accepted_by_batch(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions accepted from each batch, the cards they were posted to
    and the sum of their values."""
    return accepted_per_batch(cards, txns).groupBy("loaded_at").agg(
        F.sum("n").alias("n_posted"), F.count(F.lit(1)).alias("n_cards"),
        F.sum("posted").cast(S.MONEY_SUM).alias("posted_value"))


def apply_balance_updates(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Set-based merge of balance updates into a card snapshot by ``card_id``;
    cards without an update are unchanged."""
    u = updates.select("card_id", F.col("amount").alias("new_amount"),
                       F.col("last_used_on").alias("new_last_used_on"),
                       F.lit(True).alias("updated"))
    merged = cards.join(u, "card_id", "left")
    return merged.select(
        "card_id", "holder_id", "card_no", "currency",
        F.when(F.col("updated"), F.col("new_amount")).otherwise(money("amount").cast(S.MONEY_SUM))
        .cast(S.MONEY_SUM).alias("amount"),
        "valid_until", "created_on",
        F.when(F.col("updated"), F.col("new_last_used_on")).otherwise(F.col("last_used_on"))
        .alias("last_used_on"))


def balance_drift(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Cards (with a card number held by exactly one card) whose stored
    amount differs from the sum of their logged values; cards start at 0."""
    t = distinct_transactions(txns, ["transaction_id", "card_no", "value"])
    logged = (t.groupBy("card_no")
              .agg(F.sum(money("value")).alias("logged_sum")))
    checked = unique_cards(cards).select(
        "card_id", "card_no", money("amount").cast(S.MONEY_SUM).alias("amount"))
    joined = (checked.join(logged, "card_no", "left")
              .withColumn("logged", F.coalesce(F.col("logged_sum"), F.lit(0))
                          .cast(S.MONEY_SUM)))
    return (joined.where(F.col("amount") != F.col("logged"))
            .select("card_id", "card_no", "amount", "logged",
                    (F.col("amount") - F.col("logged")).cast(S.MONEY_SUM).alias("drift")))


def card_transactions(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Each card with its transactions, flat: one row per matching pair, or
    one row with null transaction columns for a card without any.

    Written as an inner join plus the cards without a match (an anti join
    against the distinct card numbers of the log) rather than a left outer
    join from cards: in an inner join the transaction side, where one card
    number can be very hot, can be split by adaptive skew handling; in a
    left outer join from cards it could not.
    """
    t = distinct_transactions(txns, ["transaction_id", "card_no", "transaction_time", "value"])
    c = cards.select("card_id", "card_no")
    matched = (t.join(c, "card_no")
               .select("card_id", "card_no", "transaction_id", "transaction_time",
                       money("value").alias("value")))
    used = txns.select("card_no").where(F.col("card_no").isNotNull()).distinct()
    unmatched = (c.join(used, "card_no", "left_anti")
                 .select("card_id", "card_no",
                         F.lit(None).cast("string").alias("transaction_id"),
                         F.lit(None).cast("timestamp_ntz").alias("transaction_time"),
                         F.lit(None).cast(S.MONEY).alias("value")))
    return matched.unionByName(unmatched)


def person_cards(people: DataFrame, cards: DataFrame) -> DataFrame:
    """Each stored person with the sorted list of their card ids (empty,
    never null, when they hold none). Cards are aggregated per holder before
    the join; cards of unknown holders appear nowhere."""
    held = (cards.where(F.col("card_id").isNotNull())
            .groupBy("holder_id")
            .agg(F.array_sort(F.collect_list("card_id")).alias("held")))
    empty = F.array().cast("array<string>")
    return (people.select("customer_id")
            .join(held, people["customer_id"] == held["holder_id"], "left")
            .select("customer_id",
                    F.coalesce(F.col("held"), empty).alias("card_ids"))
            .withColumn("n_cards", F.size("card_ids").cast("bigint")))


def accepted_per_batch(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Accepted values summed per (card, committed batch), each batch judged
    at its own commit time; the sum is a partial aggregate per (number,
    batch) before the card-level join."""
    return _accepted_once(cards, distinct_transactions(txns, ["transaction_id", "card_no", "value", "loaded_at"]))


def _accepted_once(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """The same for rows that hold each transaction once."""
    per_batch = (txns.where(F.col("value").isNotNull())
                 .groupBy("card_no", "loaded_at")
                 .agg(F.sum(money("value")).alias("posted"), F.count(F.lit(1)).alias("n")))
    cards_ = unique_cards(cards).select("card_no", "card_id", "valid_until",
                                        money("amount").alias("opening"))
    return (per_batch.join(cards_, "card_no")
            .where(F.col("valid_until") > F.col("loaded_at")))


def balance_history(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Each card's balance after every committed batch that posted to it,
    replaying the batches in commit order with each transaction judged at
    its own batch's commit time (as of that ``loaded_at``).

    The running sum per card walks one row per batch that touched the card:
    its window holds at most as many rows as there are committed batches,
    however hot the card is.
    """
    so_far = (Window.partitionBy("card_id").orderBy("loaded_at")
              .rowsBetween(Window.unboundedPreceding, 0))
    return accepted_per_batch(cards, txns).select(
        "card_id", F.col("loaded_at").alias("as_of"),
        (F.col("opening") + F.sum("posted").over(so_far)).cast(S.MONEY_SUM).alias("amount"),
        F.sum("n").over(so_far).cast("bigint").alias("n_posted"))


def overdraft_periods(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """When each card was overdrawn and how deeply, judged after every batch.

    A period is a run of balances below zero; it is numbered by the balances
    from zero up that came before it, and ends at the next of these. The
    windows hold at most one row per committed batch and card.
    """
    opening = cards.select("card_id", F.lit(None).cast("timestamp_ntz").alias("at"),
                           money("amount").cast(S.MONEY_SUM).alias("balance"))
    after = balance_history(cards, txns).select("card_id", F.col("as_of").alias("at"), F.col("amount").alias("balance"))
    in_order = Window.partitionBy("card_id").orderBy(F.asc_nulls_first("at"))
    runs = opening.union(after).withColumns({
        "above": F.count_if(F.col("balance") >= 0).over(in_order), "next_at": F.lead("at").over(in_order),
        "next_balance": F.lead("balance").over(in_order)}).where("balance < 0")
    periods = runs.groupBy("card_id", "above").agg(
        F.min_by("at", F.coalesce("at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("started_at"),
        F.max(F.when(F.col("next_balance") >= 0, F.col("next_at"))).alias("ended_at"), F.min("balance").alias("lowest"))
    return periods.select("card_id", F.row_number().over(Window.partitionBy("card_id").orderBy("above")).alias("period"),
                          "started_at", "ended_at", "lowest")


def balance_as_of(cards: DataFrame, txns: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Every card's balance at time ``at``: the opening balance plus all
    transactions accepted in batches committed at or before ``at``, each
    judged at its own batch's commit time. Cards without such a posting
    keep their opening balance and last use."""
    at_lit = ts_literal(as_datetime(at))
    totals = (accepted_per_batch(cards, txns.where(F.col("loaded_at") <= at_lit))
              .groupBy("card_id")
              .agg(F.sum("posted").alias("posted"), F.sum("n").alias("n"),
                   F.max("loaded_at").alias("last_batch")))
    return (cards.select("card_id", "card_no", money("amount").alias("opening"), "last_used_on")
            .join(totals, "card_id", "left")
            .select("card_id", "card_no",
                    (F.col("opening") + F.coalesce(F.col("posted"), F.lit(0)))
                    .cast(S.MONEY_SUM).alias("amount"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_posted"),
                    F.coalesce(F.col("last_batch"), F.col("last_used_on"))
                    .alias("last_used_on")))
