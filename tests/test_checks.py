"""Each injected defect is reported once, by the right rule."""

from __future__ import annotations

from cardlake import queries
from tests import cases
from tests.cases import T


def test_not_null_and_width(spark, scratch):
    people = [cases.person("p1", 1, city=None), cases.person("p2", 2, surname="x" * 30),
              cases.person("p3", 3, surname="y" * 31)]
    root = cases.write_store(spark, scratch, people=people)
    nn = [(r.dataset, r.row_key, r.column_name) for r in queries.check_not_null(spark, root)
          .collect()]
    assert nn == [("people", "p1", "city")]
    ml = [(r.row_key, r.column_name, r.length) for r in queries.check_max_length(spark, root)
          .collect()]
    assert ml == [("p3", "surname", 31)]


def test_foreign_keys(spark, scratch):
    txns = cases.TXNS + [cases.txn("tz", "Z", T(2024, 1, 2), 1.0)] * 2
    cards = cases.CARDS + [cases.card("cX", "nobody", "X", 0.0, T(2025, 1, 1), T(2024, 1, 1))]
    root = cases.write_store(spark, scratch, cards=cards, txns=txns)
    fk = sorted((r.dataset, r.row_key) for r in queries.check_foreign_keys(spark, root).collect())
    assert fk == [("cards", "cX"), ("transactions", "tz")]


def test_conflicts_and_repeats(spark, scratch):
    incoming = [cases.CARDS[0], cases.card("cD", "p3", "D", 0.0, T(2025, 1, 1), T(2024, 2, 1)),
                cases.card("cD", "p3", "D", 0.0, T(2025, 1, 1), T(2024, 2, 1))]
    root = cases.write_store(spark, scratch, cards=cases.CARDS + incoming[1:],
                             new_cards=incoming)
    conflicts = sorted((r.column_name, r.value, r.n_rows) for r in
                       queries.check_key_conflicts(spark, root).collect())
    assert conflicts == [("card_id", "cA", 1), ("card_id", "cD", 1), ("card_no", "A", 1),
                         ("card_no", "D", 1)]
    repeats = sorted((r.dataset, r.column_name, r.value, r.n_rows) for r in
                     queries.check_unique(spark, root).collect())
    assert repeats == [("cards", "card_id", "cD", 2), ("cards", "card_no", "D", 2)]


def test_quarantine_precedence(spark, scratch):
    cards = cases.CARDS + [cases.card("cA2", "p2", "A", 0.0, T(2025, 1, 1), T(2024, 1, 1))]
    txns = [cases.txn("q1", "A", T(2024, 1, 2), 1.0),
            cases.txn("q2", "Q", T(2024, 1, 2), 1.0),
            cases.txn("q3", "C" * 31, T(2024, 1, 2), 1.0),
            cases.txn("q4", "C", T(2024, 1, 2), 1.0, comment="c" * 257),
            cases.txn("q5", "C", T(2024, 1, 2), 1.0)]
    root = cases.write_store(spark, scratch, cards=cards, txns=txns)
    got = {r.transaction_id: r.rule for r in queries.quarantine_transactions(spark, root)
           .collect()}
    assert got == {"q1": "ambiguous_card", "q2": "unknown_card", "q3": "max_length",
                   "q4": "max_length"}


def test_onboard_batch_rules(spark, scratch):
    new_people = [cases.person("n1", 20000001), cases.person("n1", 20000001),
                  cases.person("n2", 10000001), cases.person("n3", 20000003, surname="z" * 31)]
    new_cards = [cases.card("k1", "n1", "K1", None, T(2026, 1, 1), T(2024, 2, 1, 0, 5)),
                 cases.card("k2", "n2", "K2", 0.0, T(2026, 1, 1), T(2024, 2, 1, 0, 1)),
                 cases.card("k3", "p1", "A", 0.0, T(2026, 1, 1), T(2024, 2, 1, 0, 2)),
                 cases.card("k4", "p3", "K4", 0.0, T(2026, 1, 1), T(2024, 2, 1, 0, 3))]
    root = cases.write_store(spark, scratch, new_people=new_people, new_cards=new_cards)
    got = sorted((r.card_id, str(r.amount)) for r in queries.onboard_batch(spark, root).collect())
    assert got == [("k1", "0.00"), ("k4", "0.00")]
