"""Laws of the seeded generators and the producer runs built on them."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cardlake import queries
from cardlake.operators import generate, ledger
from cardlake.sources import tables

AS_OF = dt.datetime(2024, 2, 1)


def _root(name="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _within(n, total, p=0.5):
    return abs(n - p * total) <= 5 * math.sqrt(total * p * (1 - p))


def test_issue_cards_laws_and_layout_independence(spark):
    people = tables.read_people(spark, _root())
    cards = tables.read_cards_source(spark, _root())
    a = generate.issue_cards(people, 7, AS_OF)
    b = generate.issue_cards(people.repartition(7), 7, AS_OF)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    n_people = people.count()
    assert _within(len(rows), n_people)
    assert len({r.holder_id for r in rows}) == len(rows)
    assert len({r.card_id for r in rows}) == len(rows)
    assert len({r.card_no for r in rows}) == len(rows)
    stored_ids = {r.card_id for r in cards.select("card_id").collect()}
    stored_nos = {r.card_no for r in cards.select("card_no").collect()}
    holders = {r.customer_id for r in people.select("customer_id").collect()}
    for r in rows:
        assert r.holder_id in holders
        assert r.card_id not in stored_ids and r.card_no not in stored_nos
        assert len(r.card_no) <= 30 and len(r.card_id) == 36
        assert len(r.currency) == 3 and r.currency.isupper()
        assert str(r.amount) == "0.00" and r.last_used_on is None and r.created_on == AS_OF
        assert (r.valid_until.day, r.valid_until.hour, r.valid_until.minute) == (1, 0, 0)
    other = generate.issue_cards(people, 7, AS_OF + dt.timedelta(hours=1)).collect()
    assert {r.card_no for r in other}.isdisjoint({r.card_no for r in rows})


def test_generated_people_are_new_and_complete(spark):
    people = tables.read_people(spark, _root())
    new = generate.generate_people(people, 25, 3, AS_OF).collect()
    assert len(new) == 25
    codes = {r.id_code for r in people.select("id_code").collect()}
    ids = {r.customer_id for r in people.select("customer_id").collect()}
    assert len({r.id_code for r in new}) == 25 and len({r.customer_id for r in new}) == 25
    for r in new:
        assert r.id_code not in codes and r.customer_id not in ids
        assert 10_000_000 <= r.id_code <= 99_999_999
        assert all(v is not None for v in r) and len(r.surname) <= 30
        assert 1960 <= r.birth_date.year <= AS_OF.year


def test_free_codes_among_nearly_all_taken(spark, monkeypatch):
    monkeypatch.setattr(generate, "CODE_LOW", 70_000)
    monkeypatch.setattr(generate, "CODE_HIGH", 170_000)
    free = {70_000, 98_304, 98_305, 131_072, 169_999, 170_000}
    people = spark.range(60_000, 180_000).where(~F.col("id").isin(free)).select(F.col("id").cast("int").alias("id_code"))
    people = people.union(people.limit(50)).union(spark.sql("SELECT CAST(NULL AS INT)"))
    for seed in range(3):
        got = generate.free_codes(people, 6, seed, AS_OF).collect()
        assert {r.id_code for r in got} == free and sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5, 6]
        assert {r.id_code for r in generate.free_codes(people, 2, seed, AS_OF).collect()} < free
    with pytest.raises(ValueError, match="only 6 free"):
        generate.free_codes(people, 7, 0, AS_OF)


def test_transact_batch_laws(spark):
    root = _root()
    rows = queries.transact_batch(spark, root).collect()
    cards = tables.read_cards_source(spark, root)
    eligible = {r.card_no for r in ledger.postable_cards(cards, AS_OF).collect()}
    assert _within(len(rows), len(eligible))
    assert len({r.transaction_id for r in rows}) == len(rows)
    assert len({r.card_no for r in rows}) == len(rows)
    since = queries.TRANSACT_SINCE
    for r in rows:
        assert r.card_no in eligible
        assert since <= r.transaction_time <= AS_OF and r.transaction_time.microsecond == 0
        assert abs(r.value) <= queries.MAX_VALUE and r.value == r.value.to_integral_value()
        assert r.comment.startswith("who: ") and len(r.comment) > 5
    again = generate.generate_transactions(cards.repartition(5), queries.SEED, since, AS_OF,
                                           queries.MAX_VALUE)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_onboarding_rounds(spark):
    root = _root()
    initial = tables.read_people(spark, root).count()
    out = queries.onboarding_rounds(spark, root).orderBy("round").collect()
    assert [r.round for r in out] == [1, 2, 3, 4, 5]
    for r in out:
        assert r.people_total == initial + r.round * 10
        assert r.violations == 0
        assert _within(r.cards_issued, initial + (r.round - 1) * 10)


def test_hashes_do_not_depend_on_layout(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("k"))
    from cardlake.functions.ids import keyed_hash, uuid_text
    a = df.select("k", keyed_hash(1, "x", F.col("k")).alias("h"), uuid_text(1, "x", F.col("k"))
                  .alias("u"))
    b = df.repartition(9).select("k", keyed_hash(1, "x", F.col("k")).alias("h"),
                                 uuid_text(1, "x", F.col("k")).alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where("h < 0").count() == 0
