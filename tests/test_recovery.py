"""Laws of undone batches, restored stores and the screening for unusual
amounts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardlake import schemas as S
from cardlake.operators.screening import unusual_transactions
from cardlake.operators.transforms import with_card_day
from cardlake.plans import catch_up, jobs, recovery
from cardlake.sources import current, tables
from cardlake.sources.lake import read_lake, write_lake
from tests import cases
from tests.cases import T
from tests.compare import normalize


def test_undone_batches_leave_no_trace_until_entered_again(spark, scratch, monkeypatch):
    """One run entered all batches; the middle one is taken back, with a stop in between."""
    times = [T(2024, 1, d, 12) for d in (19, 20, 21)]
    rows = [cases.txn(f"t{k}{no}", no, T(2024, 1, 18 if no == "C" else 19 + k), 10.0 ** k, at)
            for k, at in enumerate(times) for no in "ACZ"]
    root = cases.write_store(spark, scratch + "/in", txns=rows + rows[:4])
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)
    store, lake = jobs.Store(scratch + "/store"), scratch + "/lake"

    def state(store, lake):
        return (normalize(store.all_cards(cards, "9").collect()),
                normalize(store.entered(spark, store.runs(spark)).collect()),
                normalize(read_lake(spark, lake, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect()))

    def undo():
        return {tuple(r)[:3] for r in recovery.undo_batches(cards, txns, store, lake, "2024-01-20", "2024-01-20").collect()}

    catch_up.enter_batches(cards, txns, store, T(2024, 2, 1))
    catch_up.export_batches(txns, lake)
    whole, folders = state(store, lake), current.folders(spark, lake)
    other, without = jobs.Store(scratch + "/other"), txns.where(f"loaded_at <> '{times[1]}'")
    catch_up.enter_batches(cards, without, other, T(2024, 2, 1))
    catch_up.export_batches(without, scratch + "/other_lake")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(recovery, "replace_held_days", stop)
        with pytest.raises(RuntimeError):
            undo()
    undo()
    assert state(store, lake) == state(other, scratch + "/other_lake")
    kept = {f for f in folders if f.part in ("2024-01-19", "2024-01-21")}
    assert len(kept) == 2 and kept <= current.folders(spark, lake)
    assert undo() == set()
    catch_up.catch_up(cards, txns, store, lake, scratch + "/report")
    assert state(store, lake) == whole
    assert undo() == {("cA", 1, 10), ("cC", 1, 10)}


def test_balances_are_added_up_from_stored_transactions(spark, scratch, monkeypatch):
    """The log need not be deduplicated or joined a second time for them."""
    rows = [cases.txn(f"t{d}", "A", T(2024, 1, d), 1.0, T(2024, 1, d, 12)) for d in (19, 20)]
    root = cases.write_store(spark, scratch + "/in", txns=rows)
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)
    store, read = jobs.Store(scratch + "/store"), []
    for plan in (catch_up, recovery):
        monkeypatch.setattr(plan, "batch_changes", lambda known, rows, make=plan.batch_changes: (
            read.extend(rows.inputFiles()), make(known, rows))[1])
    catch_up.enter_batches(cards, txns, store, T(2024, 2, 1))
    catch_up.export_batches(txns, scratch + "/lake")
    recovery.undo_batches(cards, txns, store, scratch + "/lake", "2024-01-20", "2024-01-20")
    assert len(read) > 1 and all(store.transactions in f for f in read)


def test_undo_searches_the_log_once(spark, scratch, monkeypatch):
    """What it compares with store and lake is kept meanwhile. Copies, rows without
    a time and rows without an id are there, and the last ones can't be taken back."""
    day, other = T(2024, 1, 20, 12), T(2024, 1, 21, 12)
    rows = [cases.txn("a", "A", T(2024, 1, 18), 1.0, day), cases.txn("b", "A", None, 2.0, day), cases.txn("c", None, day, 3.0, day),
            cases.txn(None, "A", day, 4.0, day), cases.txn("e", "A", None, 5.0, other), ("f", "A", day, None, 6.0, None)]
    root = cases.write_store(spark, scratch + "/in", txns=rows * 2)
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)
    store, lake, read = jobs.Store(scratch + "/store"), scratch + "/lake", []
    catch_up.enter_batches(cards, txns, store, T(2024, 2, 1))
    catch_up.export_batches(txns, lake)
    enter, replace = jobs.Store.enter, recovery.replace_held_days
    monkeypatch.setattr(jobs.Store, "enter", lambda self, rows, *args: (read.extend(rows.inputFiles()), enter(self, rows, *args))[1])
    monkeypatch.setattr(recovery, "replace_held_days", lambda rows, *args, **named: (
        read.extend(rows.inputFiles()), replace(rows, *args, **named))[1])
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    undone = recovery.undo_batches(cards, txns, store, lake, "2024-01-20", "2024-01-20")
    assert [tuple(r)[:3] for r in undone.collect()] == [("cA", 2, 3)]
    for rows in (store.entered(spark, store.runs(spark)), read_lake(spark, lake, S.TRANSACTIONS_LAKE, S.TXN_DAY)):
        assert {r["transaction_id"] for r in rows.collect()} == {None, "e", "f"}
    assert read and not [f for f in read if "txns.parquet" in f]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held


def test_restored_store_is_the_same_again_and_goes_on(spark, scratch):
    root = cases.write_store(spark, scratch + "/in")
    cards, txns = tables.read_cards(spark, root), tables.read_txns_source(spark, root)
    for _ in range(2):  # exported twice, so the lakes hold every row twice
        write_lake(with_card_day(cards), scratch + "/cards", S.CARD_DAY)
        catch_up.export_batches(txns, scratch + "/transactions")
    store = jobs.Store(scratch + "/store")
    first, again = ({r["card_id"]: (r["amount"], r["last_used_on"]) for r in recovery.restore_store(
        spark, scratch + "/cards", scratch + "/transactions", store).collect()} for _ in range(2))
    assert first == again == {"cA": (-140, T(2024, 1, 31, 23, 30)), "cB": (7, T(2024, 1, 31, 23, 59, 59)), "cC": (0, None)}
    assert store.entered(spark, store.runs(spark)).count() == 4
    none = spark.createDataFrame([], S.CARDS_SOURCE)
    later = spark.createDataFrame([cases.txn("new", "C", T(2024, 2, 1), 5.0, T(2024, 2, 1, 1))], S.TXNS_SOURCE)
    catch_up.enter_batches(none, later, store, T(2024, 2, 2))
    assert {r["card_id"]: r["amount"] for r in store.all_cards(none, "9").collect()} == {"cA": -140, "cB": 7, "cC": 5}


@pytest.mark.parametrize("width", [1, 12])
def test_unusual_amounts_equal_a_search_by_hand(spark, width):
    """One card has most rows, amounts grow over time, and moments and amounts repeat."""
    rng = random.Random(width)
    rows = []
    for i in range(3_000):
        no = "hot" if i % 5 else f"card {rng.randrange(40)}"
        size = float(int(rng.choice([1, 1, 1, 50]) * 1.003 ** i * rng.randrange(1, 9)))
        rows.append(cases.txn(f"t{i}", no, T(2024, 1, 1) + dt.timedelta(minutes=i // 3), rng.choice([-size, size])))
    rows += rows[:50] + [cases.txn("none", "hot", T(2024, 1, 2), None), cases.txn("lost", None, T(2024, 1, 2), 9e15)]
    expected = {}
    for tid, no, time, _, value, _ in rows[:3_000]:
        past = sorted(abs(r[4]) for r in rows[:3_000] if r[1] == no and r[2] < time)
        if len(past) >= 4 and abs(value) > 20 * past[(len(past) - 1) // 2]:
            expected[tid] = (len(past), past[(len(past) - 1) // 2])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", width)
    try:
        df = spark.createDataFrame(rows, S.TXNS_SOURCE)
        got = {r["transaction_id"]: (r["n_earlier"], float(r["typical"])) for r in unusual_transactions(df, 4, 20).collect()}
        assert len(expected) > 100 and got == expected
        assert unusual_transactions(df.where("card_no = 'nobody'")).collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
