"""Queries without reference SQL, checked against brute-force Python over
the same rows: approximate activity, heaviest cards, lake reconciliation."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cardlake import queries
from cardlake.functions.time import floor_second_value, parse_marker_text


def _txns(folder):
    return pq.read_table(os.path.join(folder, "txns.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_cards_within_five_percent(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = defaultdict(set)
    for r in _txns(root):
        exact[r["transaction_time"].strftime("%Y-%m-%d")].add(r["card_no"])
    got = {r.partition_date: r.active_cards for r in
           queries.approx_active_cards_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, cards in exact.items():
        assert got[day] >= 1
        assert abs(got[day] - len(cards)) <= 0.05 * len(cards)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_cards_match_exact_counts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    seen = {}
    for r in _txns(root):
        seen[r["transaction_id"]] = r["card_no"]
    true = Counter(seen.values())
    n = len(seen)
    got = queries.approx_top_cards(spark, root).collect()
    assert len(got) == min(20, len(true))
    for r in got:
        assert abs(r.est_count - true[r.card_no]) <= 0.001 * n
    twentieth = sorted(true.values(), reverse=True)[len(got) - 1]
    listed = {r.card_no for r in got}
    for card, c in true.items():
        if c > twentieth + 0.002 * n:
            assert card in listed


def test_reconcile_counts_missing_and_repeated(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = _txns(root)
    markers = pq.read_table(os.path.join(root, "markers.parquet")).to_pylist()
    cur = max((m for m in markers if m["name"] == "max_transaction_time"),
              key=lambda m: (m["run_id"], m["entry_id"]))
    bound = floor_second_value(parse_marker_text(cur["value"]))
    exported = Counter(r["transaction_id"] for r in rows
                       if bound is None or r["transaction_time"] >= bound)
    days = {}
    for r in rows:
        days[r["transaction_id"]] = r["transaction_time"].strftime("%Y-%m-%d")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for tid, day in days.items():
        copies = 2 * exported.get(tid, 0)
        w = want[day]
        w[0] += 1
        w[1] += copies
        w[2] += copies == 0
        w[3] += copies > 1
    got = {r.partition_date: [r.source_transactions, r.lake_rows, r.missing, r.repeated]
           for r in queries.lake_source_reconcile(spark, root).collect()}
    assert got == dict(want)
