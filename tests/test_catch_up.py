"""Batches entered late leave store and lake as if nothing had been missed."""

from __future__ import annotations

import pytest

from cardlake import schemas as S
from cardlake.plans import catch_up
from cardlake.plans.jobs import Store
from cardlake.sources import tables
from cardlake.sources.lake import read_lake
from tests import cases
from tests.cases import T
from tests.compare import normalize


def test_missed_batches_are_entered_once(spark, scratch, monkeypatch):
    times = [T(2024, 1, 31, h) for h in (20, 21, 22)]
    rows = [cases.txn(f"t{k}{no}", no, T(2024, 1, 30 + k % 2), 10.0 ** k, at) for k, at in enumerate(times) for no in "ABCZ"]
    root = cases.write_store(spark, scratch + "/in", txns=rows + rows[:3])
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)

    def state(store, lake):
        return (normalize(store.all_cards(cards, "9").collect()),
                normalize(read_lake(spark, lake, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect()))

    whole, store = Store(scratch + "/whole"), Store(scratch + "/store")
    catch_up.enter_batches(cards, txns, whole, T(2024, 2, 1))
    catch_up.export_batches(txns, scratch + "/whole_lake")
    newest = txns.where(f"loaded_at = '{times[2]}'")
    catch_up.enter_batches(cards, newest, store, T(2024, 2, 1))
    catch_up.export_batches(newest, scratch + "/lake")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(catch_up, "export_batches", stop)
        with pytest.raises(RuntimeError):
            catch_up.catch_up(cards, txns, store, scratch + "/lake", scratch + "/r0")
    late = catch_up.catch_up(cards, txns, store, scratch + "/lake", scratch + "/r1").collect()
    assert {r.loaded_at: tuple(r)[1:] for r in late} == {times[0]: (4, 3, 3, 3), times[1]: (4, 3, 3, 30)}
    assert state(store, scratch + "/lake") == state(whole, scratch + "/whole_lake")
    assert catch_up.catch_up(cards, txns, store, scratch + "/lake", scratch + "/r2").count() == 0


def test_missing_ids_are_looked_up_once(spark, scratch, monkeypatch):
    """What is entered late is found by the missing ids, not by all that store and lake hold."""
    rows = [cases.txn(f"t{d}", "A", T(2024, 1, d), 1.0, T(2024, 1, d, 12)) for d in (19, 20)]
    root = cases.write_store(spark, scratch + "/in", txns=rows)
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)
    store, lake, read = Store(scratch + "/store"), scratch + "/lake", []
    catch_up.enter_batches(cards, txns.limit(1), store, T(2024, 2, 1))
    catch_up.export_batches(txns.limit(1), lake)
    monkeypatch.setattr(catch_up, "enter_batches", lambda cards, txns, *_: read.extend(txns.inputFiles()))
    monkeypatch.setattr(catch_up, "export_batches", lambda txns, _: read.extend(txns.inputFiles()))
    catch_up.catch_up(cards, txns, store, lake, scratch + "/report")
    assert read and not [f for f in read if store.root in f or lake in f]
