"""Taking back faulty batches, and a store rebuilt from the lakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.operators.ledger import batch_changes, unique_cards
from cardlake.operators.transforms import between_days, with_transaction_day
from cardlake.plans.jobs import COMMITTED, RUN_COL, SEVERAL, Store
from cardlake.sources.current import WRITE_COL
from cardlake.sources.lake import read_lake, replace_held_days

RESTORED = "0"  # label of the restoring run, before those of all others
LATEST = "9"    # a label after those of all runs


def _holding_runs(spark: SparkSession, store: Store, ids: DataFrame, suspect: Column) -> list:
    """The runs of the store that entered any of these transactions."""
    runs = store.runs(spark)
    if not runs:
        return []
    rows = (spark.read.schema(f"transaction_id string, loaded_at timestamp_ntz, {RUN_COL} string, {WRITE_COL} string")
            .option("basePath", store.transactions).parquet(*[f.path(store.transactions, RUN_COL) for f in runs]))
    found = {r[0] for r in rows.where(suspect).join(ids, "transaction_id", "left_semi").select(WRITE_COL).distinct().collect()}
    return sorted((f for f in runs if f.write in found), key=lambda f: f.part)


def _with_commit_times(rows: DataFrame, txns: DataFrame) -> DataFrame:
    """Stored transactions, with commit times from the log where they have none."""
    timeless = rows.where(F.col("loaded_at").isNull())
    if timeless.isEmpty():
        return rows
    times = txns.select("transaction_id", "loaded_at").distinct()
    return rows.where(F.col("loaded_at").isNotNull()).unionByName(timeless.drop("loaded_at").join(times, "transaction_id"))


def _remove_from_lake(lake_path: str, faulty: DataFrame) -> None:
    """Rewrite the days that hold any of these transactions, given by id and
    day, without them. Only days on which one of them happened are read."""
    spark, day = faulty.sparkSession, F.col(S.TXN_DAY)

    def on(days: set[str | None]) -> Column:
        return F.when(day.isNull(), F.lit(None in days)).otherwise(day.isin([d for d in days if d is not None]))

    def found(rows: DataFrame) -> set[str | None]:
        return {r[0] for r in rows.select(day).distinct().collect()}

    ids = faulty.select("transaction_id").distinct()
    rows = read_lake(spark, lake_path, S.TRANSACTIONS_LAKE, S.TXN_DAY)
    days = found(rows.where(on(found(faulty))).join(ids, "transaction_id", "left_semi"))
    if days:
        replace_held_days(rows.where(on(days)).join(ids, "transaction_id", "left_anti"), lake_path, S.TXN_DAY, days,
                          sort_cols=["transaction_time"])


def undo_batches(cards: DataFrame, txns: DataFrame, store: Store, lake_path: str,
                 first_day: str, last_day: str) -> DataFrame:
    """Take back the batches committed on these days, as if they had never
    been: from the balances, the store's transactions and the lake.

    Runs that entered such batches are replaced by what else they entered, so
    balances stay sums over runs; other runs and other days of the lake are not
    touched. What was already taken back is not found again, so a stopped undo
    is completed by the next one. Returns the cards that lost postings, with
    what they lost and their balance now.
    """
    spark = txns.sparkSession
    # Store and lake are compared with these several times, so the log is searched for them once.
    faulty = with_transaction_day(between_days(txns, "loaded_at", first_day, last_day)).select(
        "transaction_id", S.TXN_DAY).persist()
    # Stored rows with another commit time stay, so their ids need no comparing.
    suspect = F.col("loaded_at").isNull() | F.to_date("loaded_at").between(first_day, last_day)
    before = store.changes_before(spark)
    try:
        ids = faulty.select("transaction_id").distinct()
        for run in _holding_runs(spark, store, ids, suspect):
            known, rows = store.known_cards(cards, run.part), store.entered(spark, {run}, COMMITTED)
            rest = rows.where(~suspect).unionByName(rows.where(suspect).join(ids, "transaction_id", "left_anti"))
            store.enter(rest, lambda kept, known=known: batch_changes(known, _with_commit_times(kept, txns)),
                        run.part, run.kind)
        _remove_from_lake(lake_path, faulty)
    finally:
        faulty.unpersist()
    now = store.changes_before(spark).select("card_id", "card_no", F.col("posted").alias("_posted"),
                                             F.col("n_posted").alias("_n"), F.col("last_used_on").alias("_used"))
    none = F.lit(0).cast(S.MONEY_SUM)
    lost = (before.drop("last_used_on").join(now, ["card_id", "card_no"], "left")
            .withColumn("n_undone", F.col("n_posted") - F.coalesce("_n", F.lit(0))).where(F.col("n_undone") > 0))
    return (store.known_cards(cards, LATEST).join(lost, ["card_id", "card_no"])
            .select("card_id", "n_undone", (F.col("posted") - F.coalesce("_posted", none)).cast(S.MONEY_SUM).alias("undone_value"),
                    (F.col("amount") + F.coalesce("_posted", none)).cast(S.MONEY_SUM).alias("amount"),
                    F.coalesce("_used", "last_used_on").alias("last_used_on")))


def _changes_by_event_time(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """What each card's transactions add up to. The lake knows no commit times,
    so a card was last used when its latest transaction happened."""
    per_number = (transactions.where(F.col("value").isNotNull()).groupBy("card_no")
                  .agg(F.sum("value").cast(S.MONEY_SUM).alias("posted"), F.count(F.lit(1)).alias("n_posted"),
                       F.max("transaction_time").alias("last_used_on")))
    return (unique_cards(cards).select("card_id", "card_no").join(per_number, "card_no")
            .select("card_id", "card_no", "posted", "n_posted", "last_used_on"))


def restore_store(spark: SparkSession, cards_lake: str, transactions_lake: str, store: Store) -> DataFrame:
    """Rebuild a lost store from the lakes alone and return its cards.

    Cards start at zero, since the lake's balances are as old as their export,
    and get what their transactions add up to. Rows that were exported twice
    count once. Restoring again replaces the first attempt, and later runs go on
    from the restored store.
    """
    stale = {"amount": F.lit(0).cast(S.MONEY), "last_used_on": F.lit(None).cast("timestamp_ntz")}
    cards = read_lake(spark, cards_lake, S.CARDS_LAKE, S.CARD_DAY).select(
        *[stale.get(c, F.col(c)).alias(c) for c in S.CARD_COLUMNS]).distinct()
    store.insert(cards, store.cards, RESTORED)
    restored = store.read(spark, store.cards, S.CARDS, label=RESTORED)
    rows = read_lake(spark, transactions_lake, S.TRANSACTIONS_LAKE, S.TXN_DAY).select(*S.TXN_COLUMNS).distinct()
    store.enter(rows, lambda entered: _changes_by_event_time(restored, entered), RESTORED, SEVERAL)
    return store.all_cards(spark.createDataFrame([], S.CARDS_SOURCE), LATEST).withColumn(
        "amount", F.col("amount").cast(S.MONEY_SUM))
