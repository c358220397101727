"""Streams equal their batch forms whatever the micro-batch sizes, and a
stopped query restarted from its checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import time
from decimal import Decimal

from cardlake import schemas as S
from cardlake.operators import ledger
from cardlake.sources import lake, tables
from cardlake.streaming import jobs, sinks
from cardlake.streaming import sources as stream_sources
from tests import cases
from tests.cases import T


def _land(spark, folder, batches):
    """Write each batch of rows as its own file in a landing folder."""
    for rows in batches:
        spark.createDataFrame(rows, S.TXNS_SOURCE).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "txns.parquet"))


def _batches():
    b1 = [cases.txn("t1", "A", T(2024, 1, 31, 23, 29, 59), 10.0, T(2024, 1, 31, 23, 30)),
          cases.txn("t2", "A", T(2024, 1, 31, 23, 30), -150.0, T(2024, 1, 31, 23, 30))]
    b2 = [cases.txn("t2", "A", T(2024, 1, 31, 23, 30), -150.0, T(2024, 1, 31, 23, 30)),
          cases.txn("t3", "B", T(2024, 1, 31, 23, 59, 59), 7.0, T(2024, 2, 1)),
          cases.txn("t5", "C", T(2024, 1, 28), 3.0, T(2024, 2, 1))]
    b3 = [cases.txn("t6", "Z", T(2024, 1, 31, 12), 1.0, T(2024, 2, 1, 0, 30)),
          cases.txn("t7", "C", T(2024, 1, 31, 12), None, T(2024, 2, 1, 0, 30))]
    return [b1, b2, b3]


def _stream(spark, root):
    return stream_sources.txns_stream(spark, root, max_files_per_trigger=1)


def test_export_with_restart_equals_batch(spark, scratch):
    root = scratch + "/in"
    b = _batches()
    _land(spark, root, b[:2])
    out, ck = scratch + "/lake", scratch + "/ck"
    jobs.export_once_stream(_stream(spark, root), out, ck)
    _land(spark, root, b[2:])
    jobs.export_once_stream(_stream(spark, root), out, ck)
    got = sorted(r.transaction_id for r in
                 lake.read_lake(spark, out, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect())
    assert got == ["t1", "t2", "t3", "t5", "t6", "t7"]
    plain_out, plain_ck = scratch + "/lake2", scratch + "/ck2"
    jobs.export_stream(_stream(spark, root), plain_out, plain_ck)
    assert lake.read_lake(spark, plain_out, S.TRANSACTIONS_LAKE, S.TXN_DAY).count() == 7


def test_balances_and_totals_with_restart(spark, scratch):
    store = cases.write_store(spark, scratch + "/store")
    cards = tables.read_cards_source(spark, store)
    root = scratch + "/in"
    b = _batches()
    paths = jobs.prepare_card_tables(cards, scratch + "/run", cases.AS_OF, ("postable", "opening"))
    ck, upd = scratch + "/ck", scratch + "/updates"
    _land(spark, root, b[:1])
    jobs.fixed_time_balances_stream(_stream(spark, root), paths["postable"], paths["opening"], upd, ck,
                                    cases.AS_OF)
    _land(spark, root, b[1:])
    jobs.fixed_time_balances_stream(_stream(spark, root), paths["postable"], paths["opening"], upd, ck,
                                    cases.AS_OF)
    got = sinks.latest_per_key(sinks.read_batches(spark, upd, S.BALANCES), ["card_id"])
    rows = {r.card_id: (r.amount, r.n_posted) for r in got.collect()}
    assert rows == {"cA": (Decimal("-40.00"), 2), "cC": (Decimal("8.00"), 1)}
    all_rows = spark.read.parquet(os.path.join(root, "txns.parquet"))
    batch = {r.card_id: r.amount for r in ledger.balance_updates(cards, all_rows, cases.AS_OF)
             .collect()}
    assert batch == {k: v[0] for k, v in rows.items()}


def test_daily_totals_update_earlier_days(spark, scratch):
    root = scratch + "/in"
    b = _batches()
    ck, upd = scratch + "/ck", scratch + "/updates"
    for part in (b[:2], b[2:]):
        _land(spark, root, part)
        jobs.daily_totals_stream(_stream(spark, root), upd, ck)
    latest = sinks.latest_per_key(sinks.read_batches(spark, upd, S.DAILY_TOTALS), [S.TXN_DAY])
    got = {r.partition_date: (r.n_transactions, r.net_value, r.n_null_value)
           for r in latest.collect()}
    assert got == {"2024-01-31": (5, Decimal("-132.00"), 1), "2024-01-28": (1, Decimal("3.00"), 0)}


def test_copies_are_dropped_after_the_state_forgot_them(spark, scratch):
    root, out, ck = scratch + "/in", scratch + "/lake", scratch + "/ck"
    first = [cases.txn(f"t{k}", "A", T(2024, 1, 1 + k % 3), 1.0, T(2024, 1, 4)) for k in range(50)]
    for k, part in enumerate((first, [cases.txn("x", "A", T(2024, 1, 1), 1.0, T(2024, 1, 5))], first + first[:5],
                              [cases.txn("late", "A", T(2024, 1, 1), 1.0, T(2024, 1, 4)), first[0]])):
        _land(spark, root, [part])
        jobs.export_once_stream(_stream(spark, root), out, ck, remember="1 second")
        time.sleep(2)
    got = sorted(r.transaction_id for r in lake.read_lake(spark, out, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect())
    assert got == sorted([r[0] for r in first] + ["x", "late"])
    assert spark.read.format("statestore").load(ck).count() <= 2


def test_first_micro_batch_is_written_in_one_pass(spark, scratch, monkeypatch):
    """It is neither kept for a second pass nor joined; odd rows stay and copies go."""
    root, out, ck, plans = scratch + "/in", scratch + "/lake", scratch + "/ck", {}
    write = jobs.write_batch

    def watched(rows, path, batch_id, *args):
        plans.setdefault(batch_id, rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, path, batch_id, *args)

    monkeypatch.setattr(jobs, "write_batch", watched)
    first = [cases.txn("a", None, T(2024, 1, 1), None), cases.txn("b", "", T(2024, 1, 2), 1.0),
             cases.txn(None, "A", T(2024, 1, 2), 2.0), ("c", "A", None, None, 3.0, None)]
    _land(spark, root, [first * 2])
    jobs.export_once_stream(_stream(spark, root), out, ck)
    _land(spark, root, [[first[1], cases.txn("d", "A", T(2024, 1, 1), 4.0)]])
    jobs.export_once_stream(_stream(spark, root), out, ck)
    assert "InMemoryRelation" not in plans[0] and "Join" not in plans[0]
    got = lake.read_lake(spark, out, S.TRANSACTIONS_LAKE, S.TXN_DAY).select("transaction_id", "value", S.TXN_DAY).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", None, "2024-01-01"), ("b", 1, "2024-01-02"), (None, 2, "2024-01-02"), ("c", 3, None),
        ("d", 4, "2024-01-01")], key=str)


def test_micro_batches_are_bounded_by_bytes(spark, scratch):
    """A log of several files larger than the bound takes several micro-batches."""
    root = scratch + "/in"
    for part in _batches():
        _land(spark, root, [part])
    stream = stream_sources.txns_stream(spark, root, max_bytes_per_trigger=1)
    query = jobs.high_water_mark_stream(stream, scratch + "/updates", scratch + "/ck")
    assert len({r.batch_id for r in sinks.read_batches(spark, scratch + "/updates", S.STREAM_MARKS).collect()}) > 1
    assert not query.isActive
