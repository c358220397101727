"""Small hand-built stores for edge cases (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from cardlake import schemas as S

T = dt.datetime


def person(cid, code, city="Town", surname="Smith", name="Ann"):
    return (cid, code, name, None, surname, "English", city, "555-0100", T(1990, 1, 1))


def card(card_id, holder, no, amount, valid_until, created_on, last_used_on=None,
         currency="USD"):
    return (card_id, holder, no, currency, amount, valid_until, created_on, last_used_on)


def txn(tid, no, time, value, loaded_at=None, comment="who: Ann"):
    return (tid, no, time, comment, value, loaded_at or T(2024, 2, 1))


# The posting fixture: three people, three cards, four transactions.
PEOPLE = [person("p1", 10000001), person("p2", 10000002), person("p3", 10000003)]
CARDS = [
    card("cA", "p1", "A", 100.0, T(2024, 3, 1), T(2024, 1, 30, 23, 59, 59)),
    card("cB", "p1", "B", 0.0, T(2024, 2, 1), T(2024, 1, 31)),
    card("cC", "p2", "C", 5.0, T(2025, 1, 1), T(2024, 1, 31, 10), T(2024, 1, 31, 11)),
]
TXNS = [
    txn("t1", "A", T(2024, 1, 31, 23, 29, 59), 10.0),
    txn("t2", "A", T(2024, 1, 31, 23, 30, 0), -150.0),
    txn("t3", "B", T(2024, 1, 31, 23, 59, 59), 7.0),
    txn("t4", "A", T(2024, 2, 1), None),
]
AS_OF = T(2024, 2, 1)


def write_store(spark, folder, people=PEOPLE, cards=CARDS, txns=TXNS, markers=(),
                new_people=(), new_cards=()):
    """Write the given rows as a folder of stored tables."""
    frames = {
        "people": (people, S.PEOPLE), "cards": (cards, S.CARDS_SOURCE),
        "txns": (txns, S.TXNS_SOURCE), "markers": (list(markers), S.MARKERS_SOURCE),
        "new_people": (list(new_people), S.PEOPLE), "new_cards": (list(new_cards), S.CARDS_SOURCE),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
