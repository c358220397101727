"""Lake writes: append keeps copies, replace rewrites only present days,
incremental exports converge under reruns and crashes, backfills recover
late rows, and day ranges read only their folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlake import queries
from cardlake import schemas as S
from cardlake.functions.time import parse_marker_text
from cardlake.plans import export, incremental
from cardlake.sources import current, lake, tables
from cardlake.streaming import jobs as stream_jobs
from cardlake.streaming import sources as stream_sources
from tests import cases
from tests.cases import T


def _lake_rows(spark, path):
    return sorted((r.transaction_id, r.partition_date) for r in
                  lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY).collect())


def _marker(value, run_id=1, entry_id=1, name=S.MAX_TRANSACTION_TIME):
    return (entry_id, name, value, run_id, T(2024, 2, 1))


def test_append_export_twice_repeats_rows(spark, scratch):
    root = cases.write_store(spark, scratch + "/store",
                             markers=[_marker("2024-01-31 23:30:00.750000")])
    t = tables.read_txns_source(spark, root)
    m = tables.read_markers_source(spark, root)
    path = scratch + "/lake"
    a1 = export.export_transactions(t, m, path)
    export.export_transactions(t, m, path)
    assert (a1.rows_loaded, a1.rows_selected, a1.partitions) == (4, 3, 2)
    assert _lake_rows(spark, path) == sorted([("t2", "2024-01-31"), ("t3", "2024-01-31"),
                                              ("t4", "2024-02-01")] * 2)


def test_incremental_rerun_and_crash_converge(spark, scratch):
    root = cases.write_store(spark, scratch + "/store", txns=cases.TXNS + [cases.TXNS[0]])
    t = tables.read_txns_source(spark, root)
    once, twice = scratch + "/once", scratch + "/twice"
    incremental.incremental_export_transactions(t, once + "/lake", once + "/state")
    for _ in range(2):
        incremental.incremental_export_transactions(t, twice + "/lake", twice + "/state")
    expected = [("t1", "2024-01-31"), ("t2", "2024-01-31"), ("t3", "2024-01-31"),
                ("t4", "2024-02-01")]
    assert _lake_rows(spark, once + "/lake") == expected
    assert _lake_rows(spark, twice + "/lake") == expected
    # A crash after the data write and before the mark: the retry sees no
    # mark, rewrites everything and converges to the same lake.
    crash = scratch + "/crash"
    incremental.backfill_transactions(t, crash + "/lake", "2024-01-31", "2024-02-01")
    incremental.incremental_export_transactions(t, crash + "/lake", crash + "/state")
    assert _lake_rows(spark, crash + "/lake") == expected


def test_incremental_keeps_older_days_and_takes_new_rows(spark, scratch):
    first = [cases.txn("old", "A", T(2024, 1, 10), 1.0), cases.txn("d1", "A", T(2024, 1, 20), 1.0)]
    root1 = cases.write_store(spark, scratch + "/s1", txns=first)
    later = first + [cases.txn("late", "A", T(2024, 1, 19, 23), 1.0),
                     cases.txn("new", "A", T(2024, 1, 21), 1.0)]
    root2 = cases.write_store(spark, scratch + "/s2", txns=later[1:])
    base = scratch + "/inc"
    incremental.incremental_export_transactions(tables.read_txns_source(spark, root1),
                                                base + "/lake", base + "/state")
    incremental.incremental_export_transactions(tables.read_txns_source(spark, root2),
                                                base + "/lake", base + "/state")
    got = [r[0] for r in _lake_rows(spark, base + "/lake")]
    assert sorted(got) == ["d1", "late", "new", "old"]


def test_unchanged_days_are_passed_over(spark, scratch):
    """Only days whose source rows changed, or that something else wrote to, get a new folder."""
    lake, state, rows = scratch + "/lake", scratch + "/state", [
        cases.txn("a", "A", T(2024, 1, 20), 1.0), cases.txn("b", "A", T(2024, 1, 21), None),
        cases.txn("c", "A", T(2024, 1, 22), 1.0), cases.txn("n", "A", None, 1.0)]

    def export(*source):
        df = spark.createDataFrame(list(source), S.TXNS_SOURCE)
        mark = incremental.incremental_export_transactions(df, lake, state, lookback=dt.timedelta(days=9))
        return mark, {f.part: f.write for f in current.folders(spark, lake)}

    mark, first = export(*rows)
    assert mark == T(2024, 1, 22) and set(first) == {"2024-01-20", "2024-01-21", "2024-01-22", None}
    assert export(*reversed(rows)) == (mark, first)
    changed = export(rows[0], cases.txn("b", "A", T(2024, 1, 21), 5.0), rows[2])[1]
    assert {d for d in first if changed[d] != first[d]} == {"2024-01-21"}
    incremental.backfill_transactions(spark.createDataFrame([rows[0]], S.TXNS_SOURCE), lake, "2024-01-22", "2024-01-22")
    mended = export(rows[0], rows[2])[1]
    assert mended["2024-01-20"] == first["2024-01-20"] and set(mended) == {"2024-01-20", "2024-01-22", None}
    assert _lake_rows(spark, lake) == [("a", "2024-01-20"), ("c", "2024-01-22"), ("n", None)]


def test_replace_rewrites_only_present_days(spark, scratch):
    root = cases.write_store(spark, scratch + "/store")
    out = sorted(r.transaction_id for r in queries.replace_lake_partitions(spark, root).collect())
    assert out == ["t1", "t2", "t3", "t4"]
    path = scratch + "/lake"
    rows = queries.transforms.with_transaction_day(
        tables.read_transactions(spark, root))
    lake.write_lake(rows, path, S.TXN_DAY)
    lake.write_lake(rows.where("transaction_time >= '2024-01-31 23:30:00'"), path, S.TXN_DAY,
                    lake.REPLACE)
    assert [r[0] for r in _lake_rows(spark, path)] == ["t2", "t3", "t4"]


def test_day_range_read_prunes_partitions(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = queries.read_lake_days(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-24" in plan
    assert {r.partition_date for r in df.collect()} <= {
        f"2024-01-{d}" for d in range(24, 32)}


def test_marker_filter_reaches_the_scan(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = queries.transactions_since(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(transaction_time" in plan


def test_no_python_or_pairing_in_plans(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ["post_transactions", "rejected_transactions", "postable_transactions",
                 "net_value_per_card", "export_coverage_audit", "card_transactions",
                 "person_cards", "balance_drift", "check_foreign_keys", "check_unique",
                 "check_key_conflicts", "run_batch_sizes", "approx_top_cards",
                 "approx_active_cards_per_day", "marker_resume", "dedup_transactions"]:
        plan = getattr(queries, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        for node in ("PythonUDF", "BatchEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)


def test_backfill_recovers_late_rows(spark, scratch):
    rows = [cases.txn("a", "A", T(2024, 1, 20, 10), 1.0, T(2024, 1, 20, 10, 30)),
            cases.txn("late", "A", T(2024, 1, 19, 9), 1.0, T(2024, 1, 21)),
            cases.txn("b", "A", T(2024, 1, 21, 10), 1.0, T(2024, 1, 21))]
    root = cases.write_store(spark, scratch + "/store", txns=rows,
                             markers=[_marker("2024-01-20 00:00:00")])
    t = tables.read_txns_source(spark, root)
    path = scratch + "/lake"
    export.export_transactions(t, tables.read_markers_source(spark, root), path)
    assert "late" not in [r[0] for r in _lake_rows(spark, path)]
    incremental.backfill_transactions(t, path, "2024-01-19", "2024-01-19")
    assert sorted(r[0] for r in _lake_rows(spark, path)) == ["a", "b", "late"]


def test_scans_read_only_needed_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = queries.net_value_per_card(spark, root)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "ReadSchema: struct<transaction_id:string,card_no:string,value:double>" in plan
    plan = queries.valid_cards(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "amount" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(valid_until), GreaterThan(valid_until" in plan


def test_incremental_start_widens_to_midnight(spark, scratch):
    root = cases.write_store(spark, scratch + "/store")
    t = tables.read_txns_source(spark, root)
    start = parse_marker_text("2024-01-31 23:30:00.750000")
    for _ in range(2):
        incremental.incremental_export_transactions(t, scratch + "/lake", scratch + "/state",
                                                    start=start)
    assert [r[0] for r in _lake_rows(spark, scratch + "/lake")] == ["t1", "t2", "t3", "t4"]


def test_card_export_from_a_marker(spark, scratch):
    marks = [_marker("2024-01-31 00:00:00.000001", name=S.MAX_CREATED_ON)]
    root = cases.write_store(spark, scratch + "/store", markers=marks)
    path = scratch + "/cards"
    audit = export.export_cards(tables.read_cards_source(spark, root),
                                tables.read_markers_source(spark, root), path)
    got = sorted((r.card_no, r.created_date) for r in
                 lake.read_lake(spark, path, S.CARDS_LAKE, S.CARD_DAY).collect())
    assert got == [("B", "2024-01-31"), ("C", "2024-01-31")]
    assert (audit.rows_loaded, audit.rows_selected, audit.partitions) == (3, 2, 1)


def test_time_range_read_prunes_days_and_pushes_the_bound(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = scratch + "/lake"
    t = tables.read_txns_source(spark, root)
    incremental.incremental_export_transactions(t, path, scratch + "/state")
    bound = T(2024, 1, 24, 12)
    df = lake.read_lake_since(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY, "transaction_time",
                              bound)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(transaction_time" in plan
    got = df.count()
    want = (t.select("transaction_id", "transaction_time").distinct()
            .where(f"transaction_time >= '{bound}'").count())
    assert got == want


def test_export_without_new_rows(spark, scratch):
    """An hour without new cards still exports the transactions."""
    marks = [_marker("2025-01-01 00:00:00", name=S.MAX_CREATED_ON), _marker("2024-01-31 23:30:00")]
    root = cases.write_store(spark, scratch + "/store", markers=marks)
    rows = export.export_run(tables.read_cards_source(spark, root), tables.read_txns_source(spark, root),
                             tables.read_markers_source(spark, root), scratch + "/cards", scratch + "/lake").collect()
    assert [tuple(r) for r in rows] == [("cards", 3, 0, 0), ("transactions", 4, 3, 2)]


def test_failed_card_export_skips_transactions(spark, scratch):
    root = cases.write_store(spark, scratch + "/store")
    cards = tables.read_cards_source(spark, root).withColumn("card_id", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        export.export_run(cards, tables.read_txns_source(spark, root), tables.read_markers_source(spark, root),
                          scratch + "/cards", scratch + "/lake")
    assert not os.path.exists(scratch + "/lake")


def test_emptied_days_read_back_empty(spark, scratch):
    root = cases.write_store(spark, scratch + "/all")
    fewer = cases.write_store(spark, scratch + "/fewer", txns=cases.TXNS[3:])
    path = scratch + "/lake"
    incremental.backfill_transactions(tables.read_txns_source(spark, root), path, "2024-01-01", "2024-02-01")
    incremental.backfill_transactions(tables.read_txns_source(spark, fewer), path, "2024-01-31", "2024-01-31")
    assert _lake_rows(spark, path) == [("t4", "2024-02-01")]
    state = scratch + "/state"
    incremental.incremental_export_transactions(tables.read_txns_source(spark, root), path, state)
    incremental.incremental_export_transactions(tables.read_txns_source(spark, fewer), path, state)
    assert _lake_rows(spark, path) == [("t4", "2024-02-01")]


def test_batches_and_streams_keep_apart(spark, scratch):
    root = cases.write_store(spark, scratch + "/store")
    txns = tables.read_txns_source(spark, root)
    batch, streamed = scratch + "/batch", scratch + "/streamed"
    incremental.backfill_transactions(txns, batch, "2024-01-01", "2024-02-01")
    with pytest.raises(ValueError, match="written by batches"):
        stream_jobs.export_stream(stream_sources.txns_stream(spark, root), batch, scratch + "/ck1")
    stream_jobs.export_stream(stream_sources.txns_stream(spark, root), streamed, scratch + "/ck2")
    with pytest.raises(ValueError, match="written by a stream"):
        incremental.backfill_transactions(txns, streamed, "2024-01-31", "2024-01-31")
    copied = scratch + "/copied"
    lake.copy_lake(spark, streamed, copied, S.TRANSACTIONS_LAKE, S.TXN_DAY)
    incremental.backfill_transactions(txns, copied, "2024-01-31", "2024-01-31")
    assert len(_lake_rows(spark, copied)) == len(_lake_rows(spark, batch)) == 4
