"""Producer runs leave the store as the job describes: data first, marker
last, snapshots computed from the opening state."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from cardlake import schemas as S
from cardlake.operators import ledger
from cardlake.operators.generate import issue_cards
from cardlake.plans import jobs
from cardlake.sources import tables
from tests import cases
from tests.cases import T


def test_post_batch_writes_transactions_changes_and_marker(spark, scratch):
    rows = [cases.txn("a", "A", T(2024, 1, 31, 22), 5.0, T(2024, 1, 31, 22, 30)),
            cases.txn("b", "A", T(2024, 1, 31, 23, 10), 10.0, T(2024, 2, 1)),
            cases.txn("c", "C", T(2024, 1, 31, 23, 5), -2.0, T(2024, 2, 1)),
            cases.txn("c", "C", T(2024, 1, 31, 23, 5), -2.0, T(2024, 2, 1))]
    marks = [(7, S.MAX_TRANSACTION_TIME, "2024-01-31 22:00:00", 3, T(2024, 1, 31, 22, 30))]
    root = cases.write_store(spark, scratch + "/in", txns=rows, markers=marks)
    store = jobs.Store(scratch + "/store")
    updates = jobs.post_transaction_batch(tables.read_cards_source(spark, root),
                                          tables.read_txns_source(spark, root),
                                          tables.read_markers_source(spark, root), store)
    got = {r.card_id: (r.amount, r.n_posted, r.last_used_on) for r in updates.collect()}
    assert got == {"cA": (Decimal("110.00"), 1, T(2024, 2, 1)),
                   "cC": (Decimal("3.00"), 1, T(2024, 2, 1))}
    inserted = sorted(r.transaction_id for r in spark.read.parquet(store.transactions).collect())
    assert inserted == ["b", "c"]
    marker = spark.read.parquet(store.markers).collect()
    assert [(m.name, m.value, m.run_id, m.entry_id) for m in marker] == [
        (S.MAX_TRANSACTION_TIME, "2024-01-31 23:05:00.000000", 4, 8)]
    amounts = {r.card_id: r.amount for r in store.all_cards(tables.read_cards_source(spark, root), "9").collect()}
    assert amounts == {"cA": Decimal("110.00"), "cB": Decimal("0.00"), "cC": Decimal("3.00")}


def test_merge_from_opening_snapshot_is_idempotent(spark, scratch):
    root = cases.write_store(spark, scratch)
    cards = tables.read_cards_source(spark, root)
    txns = tables.read_txns_source(spark, root)
    updates = ledger.balance_updates(cards, txns, cases.AS_OF)
    once = ledger.apply_balance_updates(cards, updates)
    again = ledger.apply_balance_updates(cards, ledger.balance_updates(cards, txns, cases.AS_OF))
    assert sorted(once.collect()) == sorted(again.collect())
    assert {r.card_id: r.amount for r in once.collect()}["cA"] == Decimal("-40.00")


def test_onboard_writes_people_before_cards_and_marker_last(spark, scratch):
    new_people = [cases.person("n1", 20000001)]
    new_cards = [cases.card("k1", "n1", "K1", None, T(2026, 1, 1), T(2024, 2, 1, 0, 5)),
                 cases.card("k2", "p1", "K2", 3.0, T(2026, 1, 1), T(2024, 2, 1, 0, 2))]
    root = cases.write_store(spark, scratch + "/in", new_people=new_people, new_cards=new_cards)
    store = jobs.Store(scratch + "/store")
    jobs.onboard_batch(tables.read_people(spark, root), tables.read_cards_source(spark, root),
                       tables.read_people(spark, root, "new_people"),
                       tables.read_cards_source(spark, root, "new_cards"),
                       tables.read_markers_source(spark, root), store, T(2024, 2, 1, 1))
    assert [r.customer_id for r in spark.read.parquet(store.people).collect()] == ["n1"]
    cards = {r.card_id: r.amount for r in spark.read.parquet(store.cards).collect()}
    assert cards == {"k1": Decimal("0.00"), "k2": Decimal("3.00")}
    m = spark.read.parquet(store.markers).collect()
    assert [(r.name, r.value) for r in m] == [(S.MAX_CREATED_ON, "2024-02-01 00:02:00.000000")]


def test_empty_batch_leaves_marker_alone(spark, scratch):
    root = cases.write_store(spark, scratch + "/in", txns=[])
    store = jobs.Store(scratch + "/store")
    out = jobs.post_transaction_batch(tables.read_cards_source(spark, root),
                                      tables.read_txns_source(spark, root),
                                      tables.read_markers_source(spark, root), store)
    assert out.count() == 0
    assert not os.path.exists(store.markers)


def test_repeated_runs_into_one_store_return_their_own_rows(spark, scratch):
    root = cases.write_store(spark, scratch + "/in")
    store = jobs.Store(scratch + "/store")
    cards = tables.read_cards_source(spark, root)
    markers = tables.read_markers_source(spark, root)
    first = jobs.transact_batch(cards, markers, store, 1, T(2024, 1, 31, 23, 30), cases.AS_OF)
    second = jobs.transact_batch(cards, markers, store, 1, T(2024, 2, 1),
                                 T(2024, 2, 1, 0, 30))
    ids1 = {r.transaction_id for r in first.collect()}
    ids2 = {r.transaction_id for r in second.collect()}
    assert ids1.isdisjoint(ids2)
    all_rows = store.entered(spark, store.runs(spark)).collect()
    assert {r.transaction_id for r in all_rows} == ids1 | ids2
    again = jobs.transact_batch(cards, markers, store, 1, T(2024, 2, 1), T(2024, 2, 1, 0, 30))
    assert {r.transaction_id for r in again.collect()} == ids2
    assert store.entered(spark, store.runs(spark)).count() == len(ids1 | ids2)
    written = spark.read.parquet(store.markers).collect()
    assert len({r.entry_id for r in written}) == len(written) == 6
    assert sorted({r.run_id for r in written}) == [1, 2, 3]


def test_session_start_from_last_session(spark, scratch):
    marks = [(1, S.LAST_SESSION, "", 1, T(2024, 1, 31, 23)),
             (2, S.LAST_SESSION, "2024-01-31 23:30:00.250000", 2, T(2024, 1, 31, 23, 30))]
    root = cases.write_store(spark, scratch + "/a", markers=marks)
    m = tables.read_markers_source(spark, root)
    assert jobs.session_start(m, cases.AS_OF) == T(2024, 1, 31, 23, 30, 0, 250000)
    blank = cases.write_store(spark, scratch + "/b", markers=marks[:1])
    assert jobs.session_start(tables.read_markers_source(spark, blank), cases.AS_OF) == \
        cases.AS_OF


def test_runs_continue_from_the_store(spark, scratch):
    """Two transaction runs add up, each starting where the last one ended."""
    root = cases.write_store(spark, scratch + "/in")
    store = jobs.Store(scratch + "/store")
    cards, markers = tables.read_cards_source(spark, root), tables.read_markers_source(spark, root)
    values = {"A": Decimal("100.00"), "C": Decimal("5.00")}
    start = T(2024, 1, 31, 12)
    for hour in range(1, 7):
        as_of = T(2024, 1, 31, 12 + hour)
        since = jobs.session_start(store.all_markers(markers, as_of), start)
        assert since == T(2024, 1, 31, 11 + hour)
        for r in jobs.transact_batch(cards, markers, store, hour, since, as_of).collect():
            values[r.card_no] = values.get(r.card_no, Decimal(0)) + r.value
    now = {r.card_no: r.amount for r in store.all_cards(cards, "9").collect()}
    assert {k: now[k] for k in values} == values


def test_repeated_onboarding_is_rejected(spark, scratch):
    root = cases.write_store(spark, scratch + "/in", new_people=[cases.person("n1", 20000001)],
                             new_cards=[cases.card("k1", "n1", "K1", None, T(2026, 1, 1), T(2024, 2, 1))])
    store = jobs.Store(scratch + "/store")
    read = [tables.read_people(spark, root), tables.read_cards_source(spark, root),
            tables.read_people(spark, root, "new_people"), tables.read_cards_source(spark, root, "new_cards"),
            tables.read_markers_source(spark, root)]
    counts = [jobs.onboard_batch(*read, store, T(2024, 2, 1, hour)).count() for hour in (1, 2)]
    assert counts == [1, 0]
    assert [r.rule for r in spark.read.parquet(store.quarantine("people")).collect()] == ["stored_key"]


def test_card_numbers_differ_between_runs(spark, scratch):
    root = cases.write_store(spark, scratch + "/in", people=[cases.person(f"p{k}", k) for k in range(40)])
    people = tables.read_people(spark, root)
    first = issue_cards(people, 1, T(2024, 2, 1))
    others = [issue_cards(people, 2, T(2024, 2, 1), cards=first), issue_cards(people, 1, T(2024, 2, 1, 0, 0, 30))]
    numbers = [r.card_no for df in (first, *others) for r in df.select("card_no").collect()]
    assert len(set(numbers)) == len(numbers) > 30


def balances(spark, store, cards):
    return {r.card_id: (r.amount, r.last_used_on) for r in store.all_cards(cards, "9").collect()}


def test_batches_post_in_any_order(spark, scratch):
    """An older batch that is posted after newer runs still counts, once."""
    hours = [T(2024, 1, 31, h) for h in (20, 21, 22)]
    rows = [cases.txn(f"t{k}{no}", no, at, 10.0 ** k, at) for k, at in enumerate(hours) for no in "AC"][:5]
    root = cases.write_store(spark, scratch + "/in", txns=rows)
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)
    markers = tables.read_markers_source(spark, root)
    found = []
    for order in ((0, 1, 2), (2, 0, 1, 0, 2), (1, 2, 0)):
        store = jobs.Store(f"{scratch}/{'-'.join(map(str, order))}")
        for k in order:
            posted = jobs.post_transaction_batch(cards, txns, markers, store, hours[k]).collect()
            assert {r.card_id for r in posted} == ({"cA"} if k == 2 else {"cA", "cC"})
        again = jobs.post_transaction_batch(cards, txns, markers, store, hours[0], run_at=T(2024, 2, 1))
        assert again.count() == 0
        found.append(balances(spark, store, cards))
    assert found[0] == found[1] == found[2]
    assert found[0]["cA"] == (Decimal("211.00"), hours[2]) and found[0]["cC"] == (Decimal("16.00"), hours[1])


def test_stopped_posting_counts_not_at_all(spark, scratch, monkeypatch):
    root = cases.write_store(spark, scratch + "/in")
    cards, txns = tables.read_cards_source(spark, root), tables.read_txns_source(spark, root)
    markers, store = tables.read_markers_source(spark, root), jobs.Store(scratch + "/store")
    opening = balances(spark, store, cards)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(jobs.current, "take_effect", stop)
        with pytest.raises(RuntimeError):
            jobs.post_transaction_batch(cards, txns, markers, store)
    assert balances(spark, store, cards) == opening
    # Another run than the stopped one enters the batch.
    jobs.post_transaction_batch(cards, txns, markers, store, run_at=T(2024, 2, 1, 5))
    assert balances(spark, store, cards)["cA"][0] == Decimal("-40.00")


def test_merged_changes_follow_retried_runs(spark, scratch):
    root = cases.write_store(spark, scratch + "/in")
    cards, store = tables.read_cards_source(spark, root), jobs.Store(scratch + "/store")
    markers = tables.read_markers_source(spark, root)

    def run(hour, seed):
        jobs.transact_batch(cards, markers, store, seed, T(2024, 1, 31), T(2024, 1, 31, hour))

    for hour in (1, 2, 3):
        run(hour, hour)
    one_by_one = balances(spark, store, cards)
    store.merge_changes(spark, every=3)
    assert len(os.listdir(store.card_totals)) == 2 and balances(spark, store, cards) == one_by_one
    run(4, 4)
    run(2, 9)  # a run in the snapshot is replaced by one that makes other transactions
    made: dict = {}
    for r in store.entered(spark, store.runs(spark)).collect():
        made[r.card_no] = made.get(r.card_no, 0) + r.value
    now = balances(spark, store, cards)
    assert (now["cA"][0], now["cC"][0]) == (100 + made.get("A", 0), 5 + made.get("C", 0))
