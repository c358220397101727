"""Series of scheduled runs on one store, each continuing from what the runs
before it left there: people, cards, balances, transactions and markers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.operators.markers import current_entries
from cardlake.plans.export import export_run
from cardlake.plans.jobs import (Store, onboard_batch, people_run, post_transaction_batch, run_label, session_start,
                                 transact_batch)
from cardlake.session import all_cores
from cardlake.sources.tables import conform_transactions

TICK = dt.timedelta(microseconds=1)


def balance_total(cards: DataFrame, store: Store, as_of: dt.datetime):
    """The sum of all stored balances just after a run: the opening ones and
    all that was posted, so no card has to be matched with its postings."""
    label = run_label(as_of + TICK)
    opening = store.known_cards(cards, label).agg(F.sum("amount").alias("opening"))
    total = F.col("opening") + F.coalesce("posted", F.lit(0))
    return opening.join(store.posted_sum(cards.sparkSession, label)).select(total.cast(S.MONEY_SUM)).first()[0]


def export_store(cards: DataFrame, txns: DataFrame, markers: DataFrame, store: Store, as_of: dt.datetime) -> int:
    """Append what is new since the stored markers to the store's lakes;
    returns the number of rows written."""
    with all_cores(cards.sparkSession):
        done = export_run(store.all_cards(cards, run_label(as_of)), txns, store.all_markers(markers, as_of),
                          f"{store.root}/lakes/cards", f"{store.root}/lakes/transactions", run_at=as_of)
    return done.agg(F.sum("rows_selected")).first()[0]


def scheduled_runs(people: DataFrame, cards: DataFrame, txns: DataFrame, markers: DataFrame, store: Store,
                   first: dt.datetime, hours: int, new_people: int, seed: int) -> DataFrame:
    """Every hour: transactions, then new people and cards, at minute 0, the
    export at minute 20 and transactions again at minute 30. Returns one row
    per run with the session it continued and the store's totals after it."""
    spark = people.sparkSession
    n_people, n_cards, n_txns = people.count(), cards.count(), txns.count()
    plan = [(first + dt.timedelta(hours=h, minutes=m), job) for h in range(hours)
            for m, job in ((0, "transactions"), (0, "people"), (20, "export"), (30, "transactions"))]
    out = []
    for i, (at, job) in enumerate(plan, 1):
        # The people run starts after the transactions of the same minute.
        session = session_start(store.all_markers(markers, at + TICK if job == "people" else at), at)
        if job == "transactions":
            written = transact_batch(cards, markers, store, seed, session, at).count()
            n_txns += written
        elif job == "people":
            added, issued = people_run(people, cards, markers, store, new_people, seed, at)
            written, n_people, n_cards = added + issued, n_people + added, n_cards + issued
        else:
            log = conform_transactions(txns).unionByName(
                store.entered(spark, store.runs(spark, run_label(at))))
            written = export_store(cards, log, markers, store, at)
        out.append((i, at, job, session, n_people, n_cards, n_txns, balance_total(cards, store, at), written))
    return spark.createDataFrame(out, "run int, run_at timestamp_ntz, job string, session_start timestamp_ntz, "
                                      "people_total bigint, cards_total bigint, transactions_total bigint, "
                                      "balance_total decimal(38,2), rows_written bigint")


def incoming_hour(people: DataFrame, cards: DataFrame, txns: DataFrame, new_people: DataFrame, new_cards: DataFrame,
                  markers: DataFrame, store: Store, first: dt.datetime, passes: int = 2) -> DataFrame:
    """Onboard the incoming people and cards, post the latest committed
    transactions, and export from the markers these runs left. Every pass
    after the first receives the same batches again and enters nothing."""
    spark = people.sparkSession
    out = []
    for p in range(1, passes + 1):
        onboard_at, post_at, export_at = [first + dt.timedelta(hours=p - 1, minutes=m) for m in range(3)]

        def report(run: str, at: dt.datetime, n_rows: int) -> None:
            now = {r["name"]: r["marker"] for r in current_entries(store.all_markers(markers)).collect()}
            out.append((p, run, n_rows, now.get(S.MAX_CREATED_ON), now.get(S.MAX_TRANSACTION_TIME),
                        balance_total(cards, store, at)))

        inserted = onboard_batch(people, cards, new_people, new_cards, markers, store, onboard_at).count()
        joined = store.read(spark, store.people, S.PEOPLE, run_label(onboard_at)).count()
        report("onboard", onboard_at, inserted + joined)
        posted = post_transaction_batch(cards, txns, markers, store, run_at=post_at)
        report("post", post_at, posted.agg(F.coalesce(F.sum("n_posted"), F.lit(0))).first()[0])
        report("export", export_at, export_store(cards, txns, markers, store, export_at))
    return spark.createDataFrame(out, "pass int, run string, n_rows bigint, max_created_on timestamp_ntz, "
                                      "max_transaction_time timestamp_ntz, balance_total decimal(38,2)")
