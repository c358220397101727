"""Laws of the lake upkeep, the shared copies, the lake of several writers and
the scheduled series. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.operators.transforms import with_transaction_day
from cardlake.plans import maintenance, mixed_lake, schedule, sharing
from cardlake.plans.jobs import Store, transact_batch
from cardlake.sources import current, tables
from cardlake.sources.lake import read_lake, replace_days, write_lake
from cardlake.sources.tables import conform_transactions
from cardlake.streaming import live
from cardlake.streaming.sources import txns_stream
from tests.cases import CARDS, T, TXNS, card, person, txn, write_store
from tests.compare import normalize

DAY = dt.timedelta(days=1)


def files(spark, path, day_col=S.TXN_DAY):
    return {r["day"]: r["files"] for r in maintenance.day_files(spark, path, day_col).collect()}


def names(spark, path):
    return {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path").collect()}


@pytest.fixture
def small_files(spark, scratch):
    """A lake of three appends, each into the same two days."""
    path = scratch + "/lake"
    rows = spark.createDataFrame([txn("a", "A", T(2024, 1, 1), 1.0), txn("b", "B", T(2024, 1, 2), None)],
                                 S.TXNS_SOURCE)
    for _ in range(3):
        write_lake(with_transaction_day(conform_transactions(rows)), path, S.TXN_DAY)
    return path


def compact(spark, path, file_bytes=maintenance.FILE_BYTES):
    maintenance.compact_lake(spark, path, S.TXN_DAY, S.TRANSACTIONS_LAKE, "transaction_time", file_bytes)


def rows_of(spark, path):
    return normalize(read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect())


def append(spark, path, *rows):
    made = spark.createDataFrame(list(rows), S.TXNS_SOURCE)
    write_lake(with_transaction_day(conform_transactions(made)), path, S.TXN_DAY)


def test_compaction_keeps_rows_and_settles(spark, small_files):
    before = rows_of(spark, small_files)
    compact(spark, small_files)
    assert rows_of(spark, small_files) == before
    assert files(spark, small_files) == {"2024-01-01": 1, "2024-01-02": 1}
    kept = names(spark, small_files)
    compact(spark, small_files)
    assert names(spark, small_files) == kept


@pytest.mark.parametrize("write", [
    lambda spark, path: compact(spark, path),
    lambda spark, path: replace_days(read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY), path, S.TXN_DAY)])
def test_rows_appended_to_a_stopped_write_stay(spark, small_files, monkeypatch, write):
    """Neither a stop nor an append just before the end loses or repeats a row."""
    before = rows_of(spark, small_files)
    end = current.take_effect

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(current, "take_effect", stop)
        with pytest.raises(RuntimeError):
            write(spark, small_files)
    assert rows_of(spark, small_files) == before
    append(spark, small_files, txn("between", "A", T(2024, 1, 1), 5.0))

    def late(*args):
        monkeypatch.setattr(current, "take_effect", end)
        append(spark, small_files, txn("during", "A", T(2024, 1, 2), 5.0))
        end(*args)

    monkeypatch.setattr(current, "take_effect", late)
    write(spark, small_files)
    ids = sorted(r["transaction_id"] for r in read_lake(spark, small_files, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect())
    assert ids == ["a"] * 3 + ["b"] * 3 + ["between", "during"]


def test_large_days_are_cut_and_sorted_by_time(spark, scratch):
    path, day = scratch + "/lake", T(2024, 1, 1)
    rows = [txn(f"{i:05}", "A", day + dt.timedelta(seconds=i * 17 % 80_000), 1.0) for i in range(4_000)]
    for k in range(4):
        append(spark, path, *rows[k::4])
    append(spark, path, txn("x", "A", T(2024, 1, 2), 1.0))
    size = maintenance.day_files(spark, path, S.TXN_DAY).where("files > 1").first()["bytes"]
    compact(spark, path, size // 3 + 1)
    assert files(spark, path) == {"2024-01-01": 3, "2024-01-02": 1}
    ranges = []
    for folder in current.folders(spark, path):
        for file in glob.glob(f"{folder.path(path, S.TXN_DAY)}/*.parquet"):
            times = pq.read_table(file)["transaction_time"].to_pylist()
            assert times == sorted(times)
            ranges.append((times[0], times[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    kept = names(spark, path)
    compact(spark, path, size // 3 + 1)
    assert names(spark, path) == kept


def test_lookups_and_time_ranges_skip_most_of_a_curved_day(spark, scratch):
    """Half of the rows belong to one card."""
    path, day = scratch + "/lake", T(2024, 1, 1)
    rows = [txn(f"{i:05}", "card 50" if i % 2 else f"card {i * 31 % 97:02}", day + dt.timedelta(seconds=i * 7919 % 80_000),
                1.0) for i in range(8_000)]
    rows += [txn(f"x{k}", None, day + dt.timedelta(seconds=k), 1.0) for k in range(16)]
    made = spark.createDataFrame(rows, S.TXNS_SOURCE).repartition(64)
    write_lake(with_transaction_day(conform_transactions(made)), path, S.TXN_DAY, rebalance=False)
    before = rows_of(spark, path)
    size = maintenance.day_files(spark, path, S.TXN_DAY).first()["bytes"]

    def curve():
        maintenance.compact_lake(spark, path, S.TXN_DAY, S.TRANSACTIONS_LAKE, "transaction_time", size // 64 + 1, "card_no")

    curve()
    assert rows_of(spark, path) == before
    found = [pq.read_table(file, columns=["card_no", "transaction_time"]).to_pandas()
             for folder in current.folders(spark, path) for file in glob.glob(f"{folder.path(path, S.TXN_DAY)}/*.parquet")]
    assert len(found) == 64
    for no in ("card 03", "card 48", "card 90"):
        assert sum(f["card_no"].dropna().min() <= no <= f["card_no"].dropna().max() for f in found) < 32
    for second in (5_000, 41_000, 77_000):
        at = day + dt.timedelta(seconds=second)
        assert sum(f["transaction_time"].min() <= at <= f["transaction_time"].max() for f in found) < 32
    kept = names(spark, path)
    curve()
    assert names(spark, path) == kept


def test_card_refresh_writes_only_changed_days(spark, scratch):
    path = scratch + "/cards"
    cards = spark.createDataFrame(CARDS, S.CARDS_SOURCE)
    first = maintenance.refresh_card_lake(cards, path, scratch + "/r1")
    assert {r["change"] for r in first.collect()} == {"inserted"}
    kept = names(spark, path)
    changed = cards.withColumn("amount", F.when(F.col("card_id") == "cA", 7.0).otherwise(F.col("amount")))
    second = maintenance.refresh_card_lake(changed, path, scratch + "/r2")
    assert {r["card_id"]: r["change"] for r in second.collect()} == {
        "cA": "updated", "cB": "unchanged", "cC": "unchanged"}
    assert len(names(spark, path) - kept) == 1
    kept = names(spark, path)
    third = maintenance.refresh_card_lake(changed, path, scratch + "/r3")
    assert {r["change"] for r in third.collect()} == {"unchanged"} and names(spark, path) == kept
    lake = read_lake(spark, path, S.CARDS_LAKE, S.CARD_DAY)
    assert {r["card_id"]: r["amount"] for r in lake.collect()} == {"cA": 7, "cB": 0, "cC": 5}


def share(spark, base, secret):
    cards = spark.createDataFrame([card("c1", "p1", "4 1", 1.0, T(2025, 1, 1), T(2024, 1, 1)),
                                   card("c2", "p1", "41", 1.0, T(2025, 1, 1), T(2024, 1, 1)),
                                   card("c3", "p2", "41", 1.0, T(2025, 1, 1), T(2024, 1, 1))], S.CARDS_SOURCE)
    txns = spark.createDataFrame([txn("a", "4 1", T(2024, 1, 1), 1.0), txn("b", "41", T(2024, 1, 1), None),
                                  txn("b", "41", T(2024, 1, 1), None), txn("c", "9", T(2024, 1, 2), 2.0)],
                                 S.TXNS_SOURCE)
    sharing.share_lakes(cards, txns, secret, base + "/cards", base + "/txns")
    return {r["transaction_id"]: r for r in
            sharing.shared_transactions(spark, base + "/cards", base + "/txns").collect()}


def test_shared_lakes_join_without_numbers(spark, scratch):
    secret = "made up for this test"
    a, again, other = (share(spark, f"{scratch}/{i}", s) for i, s in enumerate((secret, secret, secret + "!")))
    assert {k: (r["n_cards"], r["currency"]) for k, r in a.items()} == {
        "a": (1, "USD"), "b": (2, None), "c": (0, None)}
    assert len({r["card_token"] for r in a.values()}) == 3
    assert all(r["card_token"].isalpha() for r in a.values())
    assert a == again
    assert not {r["card_token"] for r in a.values()} & {r["card_token"] for r in other.values()}


def test_token_is_the_standard_digest_and_hides_its_key(spark):
    import hashlib
    import hmac
    secret = "made up for this test"
    df = spark.createDataFrame([("41",)], "no string").select(sharing.Tokens(spark, secret).of("card", "no"))
    want = hmac.new(secret.encode(), b"card:41", hashlib.sha256).hexdigest()
    assert df.first()[0] == want.translate(str.maketrans("0123456789", "ghijklmnop"))
    plan = df._jdf.queryExecution().toString().lower()
    assert bytes(b ^ 0x36 for b in secret.encode()).hex() not in plan.replace(" ", "")


def test_late_row_shows_on_a_rebuilt_day(spark, scratch):
    """A late row that the stream adds after the rebuild is seen, once."""
    root, lake, check = scratch + "/in", scratch + "/lake", scratch + "/check"
    switch = T(2024, 1, 2)
    write_store(spark, root, txns=[txn("old", "A", T(2024, 1, 1), 1.0, T(2024, 1, 1, 12)),
                                   txn("new", "A", T(2024, 1, 2), 1.0, T(2024, 1, 2, 12))])
    mixed_lake.export_before(tables.read_txns_source(spark, root), lake, switch)
    mixed_lake.stream_after(txns_stream(spark, root), lake, check, switch)
    for _ in range(2):
        mixed_lake.rebuild_days(tables.read_txns_source(spark, root), lake, "2024-01-01", "2024-01-01")
    late = spark.createDataFrame([txn("late", "A", T(2024, 1, 1), 1.0, T(2024, 1, 3))], S.TXNS_SOURCE)
    late.coalesce(1).write.mode("append").parquet(root + "/txns.parquet")
    mixed_lake.stream_after(txns_stream(spark, root), lake, check, switch)
    got = sorted((r["transaction_id"], r["writer"]) for r in mixed_lake.read_mixed_lake(spark, lake).collect())
    assert got == [("late", "stream"), ("new", "stream"), ("old", "backfill")]


def test_live_postings_are_written_where_they_are_judged(spark, scratch, monkeypatch):
    root = write_store(spark, scratch + "/in")
    live.prepare_cards(tables.read_cards_source(spark, root), scratch + "/cards")
    plans, write = {}, live.write_batch

    def note(df, path, *args):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *args)

    monkeypatch.setattr(live, "write_batch", note)
    live.live_ledger(txns_stream(spark, root), scratch + "/cards", scratch, scratch + "/check")
    assert "Join" in plans["posted"] and "Aggregate" not in plans["posted"]


def test_live_job_stopped_between_writes(spark, scratch, monkeypatch):
    root = write_store(spark, scratch + "/in", txns=[*TXNS, TXNS[0], txn("t5", "Z", T(2024, 1, 30), 1.0)])
    live.prepare_cards(tables.read_cards_source(spark, root), scratch + "/cards")

    def run():
        live.live_ledger(txns_stream(spark, root), scratch + "/cards", scratch, scratch + "/check")

    write = live.write_batch

    def stop(df, path, *args):
        if path.endswith("refused"):
            raise RuntimeError("stopped")
        write(df, path, *args)

    with monkeypatch.context() as m:
        m.setattr(live, "write_batch", stop)
        with pytest.raises(Exception):
            run()
    run()
    got = {r[0]: tuple(r)[1:] for r in live.ledger_days(spark, scratch).collect()}
    # Card B expires just when its transaction is committed, t4 has no value, and nobody has card Z.
    assert got == {"2024-01-30": (1, 0, 1, 0), "2024-01-31": (3, 2, 1, -140), "2024-02-01": (1, 0, 1, 0)}
    opening = {r["card_id"]: r["amount"] for r in tables.read_cards_source(spark, root).collect()}
    balances = live.card_balances(spark, scratch).collect()
    assert sum(r["n_posted"] for r in balances) == 2
    assert sum(float(r["amount"]) - float(opening[r["card_id"]]) for r in balances) == -140


def test_scheduled_runs_continue_from_each_other(spark, scratch):
    people = [person(f"p{i}", 10000001 + i) for i in range(20)]
    cards = [card(f"c{i}", f"p{i}", f"N{i}", 10.0, T(2025, 1, 1), T(2024, 1, 1)) for i in range(20)]
    root = write_store(spark, scratch + "/in", people=people, cards=cards)
    first = T(2024, 2, 1, 1)
    got = schedule.scheduled_runs(
        tables.read_people(spark, root), tables.read_cards_source(spark, root), tables.read_txns_source(spark, root),
        tables.read_markers_source(spark, root), Store(scratch + "/store"), first, 1, 3, 5).orderBy("run").collect()
    assert [r["job"] for r in got] == ["transactions", "people", "export", "transactions"]
    assert [r["session_start"] for r in got] == [first] * 4
    t1, p, e, t2 = got
    assert t1["transactions_total"] == 4 + t1["rows_written"] and p["people_total"] == 23
    assert p["cards_total"] == 20 + p["rows_written"] - 3 and p["balance_total"] == t1["balance_total"]
    assert e["rows_written"] >= t1["rows_written"] + p["rows_written"] - 3
    assert t2["transactions_total"] == t1["transactions_total"] + t2["rows_written"]
    store = Store(scratch + "/store")
    made = store.entered(spark, store.runs(spark)).agg(F.sum("value")).first()[0]
    assert t2["balance_total"] == 200 + made


def test_generated_transactions_are_spread_over_tasks(spark, scratch):
    cards = [card(f"c{i}", "p1", f"N{i}", 10.0, T(2025, 1, 1), T(2024, 1, 1)) for i in range(400)]
    root = write_store(spark, scratch + "/in", cards=cards)
    store, at, least = Store(scratch + "/store"), T(2024, 2, 1, 1), "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    stored, first = tables.read_cards_source(spark, root), spark.conf.get("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    spark.conf.set(least, "1b")
    try:
        made = transact_batch(stored, tables.read_markers_source(spark, root), store, 5, at, at)
    finally:
        spark.conf.unset(least)
    assert len(made.inputFiles()) > 1
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.parallelismFirst") == first
    assert schedule.balance_total(stored, store, at) == 4000 + made.agg(F.sum("value")).first()[0]


def test_incoming_hour_enters_nothing_twice(spark, scratch):
    root = write_store(spark, scratch + "/in", new_people=[person("p9", 10000009)],
                       new_cards=[card("cN", "p9", "N", None, T(2025, 1, 1), T(2024, 1, 31, 12))],
                       txns=[*TXNS, txn("t9", "N", T(2024, 1, 31, 20), 3.0)])
    got = schedule.incoming_hour(
        tables.read_people(spark, root), tables.read_cards_source(spark, root), tables.read_txns_source(spark, root),
        tables.read_people(spark, root, "new_people"), tables.read_cards_source(spark, root, "new_cards"),
        tables.read_markers_source(spark, root), Store(scratch + "/store"), T(2024, 2, 1, 1)).collect()
    rows = {(r["pass"], r["run"]): r for r in got}
    # Posted: t1, t2 and t9; exported: cN, and all five transactions from t9's batch marker on.
    assert [rows[1, j]["n_rows"] for j in ("onboard", "post")] == [2, 3]
    assert [rows[2, j]["n_rows"] for j in ("onboard", "post")] == [0, 0]
    assert rows[1, "export"]["n_rows"] == rows[2, "export"]["n_rows"] == 6
    assert rows[1, "onboard"]["balance_total"] == 105 and rows[1, "post"]["balance_total"] == 105 - 140 + 3
    assert all(tuple(rows[2, j])[3:] == tuple(rows[1, "export"])[3:] for j in ("onboard", "post", "export"))
