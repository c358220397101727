"""Posting, selection and relation cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardlake import queries
from cardlake.operators import batches, ledger, transforms
from cardlake.sources import tables
from tests import cases
from tests.cases import T


def _store(spark, scratch, **kw):
    return cases.write_store(spark, scratch, **kw)


def test_marker_bound_is_floored_and_inclusive(spark, scratch):
    root = _store(spark, scratch)
    t = tables.read_txns_source(spark, root)

    def ids(df):
        return sorted(r[0] for r in df.select("transaction_id").collect())

    assert ids(transforms.since_marker(t, "transaction_time", "2024-01-31 23:30:00.750000")) == [
        "t2", "t3", "t4"]
    assert ids(transforms.since_marker(t, "transaction_time", "2024-01-31 23:30:00")) == [
        "t2", "t3", "t4"]
    assert ids(transforms.since_marker(t, "transaction_time", "2024-01-31T23:30:00")) == [
        "t2", "t3", "t4"]
    assert ids(transforms.since_marker(t, "transaction_time", "  ")) == ["t1", "t2", "t3", "t4"]
    assert ids(transforms.since_marker(t, "transaction_time", None)) == ["t1", "t2", "t3", "t4"]


def test_validity_excludes_expiry_at_run_time(spark, scratch):
    root = _store(spark, scratch)
    c = tables.read_cards_source(spark, root)
    got = sorted(r.card_no for r in transforms.valid_cards(c, cases.AS_OF).collect())
    assert got == ["A", "C"]


def test_posting(spark, scratch):
    root = _store(spark, scratch)
    snap = {r.card_no: r for r in queries.post_transactions(spark, root).collect()}
    assert snap["A"].amount == Decimal("-40.00")
    assert snap["A"].last_used_on == cases.AS_OF
    assert snap["B"].amount == Decimal("0.00") and snap["B"].last_used_on is None
    assert snap["C"].amount == Decimal("5.00")
    assert snap["C"].last_used_on == dt.datetime(2024, 1, 31, 11)
    rejected = {r.transaction_id: r.reason for r in queries.rejected_transactions(spark, root)
                .collect()}
    assert rejected == {"t3": "expired_card", "t4": "null_value"}
    ups = queries.card_balance_upsert(spark, root).collect()
    assert [(r.card_id, r.amount) for r in ups] == [("cA", Decimal("-40.00"))]


def test_posting_total_rises_by_accepted_values(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cards = tables.read_cards_source(spark, root)
    txns = tables.read_txns_source(spark, root)
    before = cards.agg({"amount": "sum"}).first()[0]
    after = ledger.post(cards, txns, cases.AS_OF).agg({"amount": "sum"}).first()[0]
    accepted = ledger.postable(txns, cards, cases.AS_OF).agg({"value": "sum"}).first()[0]
    assert Decimal(str(before)).quantize(Decimal("0.01")) + accepted == after


def test_sum_does_not_overflow(spark, scratch):
    big = float(2 ** 62)
    root = _store(spark, scratch, txns=[cases.txn("x1", "A", T(2024, 1, 5), big),
                                        cases.txn("x2", "A", T(2024, 1, 6), big)])
    r = queries.net_value_per_card(spark, root).collect()[0]
    assert r.net_value == Decimal(2 ** 63)
    assert r.n_transactions == 2


def test_person_cards(spark, scratch):
    root = _store(spark, scratch)
    got = {r.customer_id: (r.card_ids, r.n_cards) for r in queries.person_cards(spark, root)
           .collect()}
    assert got == {"p1": (["cA", "cB"], 2), "p2": (["cC"], 1), "p3": ([], 0)}


def test_batch_markers(spark, scratch):
    root = _store(spark, scratch, new_cards=cases.CARDS)
    cm = queries.card_batch_marker(spark, root).collect()[0]
    assert cm.batch_start == dt.datetime(2024, 1, 30, 23, 59, 59) and cm.batch_rows == 3
    tm = queries.transaction_batch_marker(spark, root).collect()[0]
    assert tm.transaction_id == "t1" and tm.batch_transactions == 4


def test_copies_count_once(spark, scratch):
    rows = cases.TXNS + [cases.TXNS[1]]
    root = _store(spark, scratch, txns=rows)
    d = {r.transaction_id: r.n_copies for r in queries.dedup_transactions(spark, root).collect()}
    assert d["t2"] == 2 and len(d) == 4
    snap = {r.card_no: r.amount for r in queries.post_transactions(spark, root).collect()}
    assert snap["A"] == Decimal("-40.00")


def test_positions_are_global_and_ordered(spark, scratch):
    rows = [cases.txn(f"id{i:03d}", "A", T(2024, 1, 1 + i % 5, i % 24), float(i))
            for i in range(200)]
    root = _store(spark, scratch, txns=rows + rows[:7])
    df = queries.transactions_by_time(spark, root)
    got = [(r.transaction_time, r.transaction_id, r.position) for r in df.collect()]
    expected = sorted((r[2], r[0]) for r in rows)
    assert [(g[0], g[1]) for g in got] == expected
    assert [g[2] for g in got] == list(range(1, 201))


def test_latest_batch(spark, scratch):
    rows = [cases.txn("a", "A", T(2024, 1, 1), 1.0, T(2024, 1, 1, 0, 30)),
            cases.txn("b", "A", T(2024, 1, 1, 0, 40), 2.0, T(2024, 1, 1, 1)),
            cases.txn("c", "C", T(2024, 1, 1, 0, 50), 3.0, T(2024, 1, 1, 1))]
    root = _store(spark, scratch, txns=rows)
    t = tables.read_txns_source(spark, root)
    assert batches.latest_batch_time(t) == T(2024, 1, 1, 1)
    sizes = {r.loaded_at: (r.n_rows, r.n_transactions) for r in
             queries.run_batch_sizes(spark, root).collect()}
    assert sizes == {T(2024, 1, 1, 0, 30): (1, 1), T(2024, 1, 1, 1): (2, 2)}


@pytest.mark.parametrize("position", [batches.with_position, batches.stored_position])
def test_positions_with_a_hot_time_over_many_partitions(spark, position):
    hot = T(2024, 1, 15, 12)
    rows = [(f"id{i:05d}", hot if i % 5 < 2 else T(2024, 1, 1) + dt.timedelta(minutes=i))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "transaction_id string, transaction_time timestamp_ntz") \
        .repartition(16)
    got = [(r.transaction_time, r.transaction_id, r.position)
           for r in position(df, ["transaction_time", "transaction_id"]).collect()]
    expected = sorted((t, i) for i, t in rows)
    assert [(g[0], g[1]) for g in got] == expected
    assert [g[2] for g in got] == list(range(1, 5001))
