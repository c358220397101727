"""Streams over a log that arrives as several files, consumed one file per
micro-batch and restarted half way, give exactly the one-batch answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake import sql
from cardlake.queries import AS_OF
from cardlake.sources import lake, tables
from cardlake.streaming import jobs, sinks, state
from cardlake.streaming import sources as stream_sources
from tests.compare import assert_same

SOURCE = "sf0.001"
PARTS = 4


def _parts(spark):
    """The log split into quarters of its commit-time range, in commit order."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], SOURCE)
    txns = tables.read_txns_source(spark, root)
    lo, hi = txns.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    step = (hi - lo) / PARTS
    parts = []
    for i in range(PARTS):
        cond = F.col("loaded_at") >= F.lit(lo + i * step)
        if i < PARTS - 1:
            cond = cond & (F.col("loaded_at") < F.lit(lo + (i + 1) * step))
        parts.append(txns.where(cond))
    return root, parts


def _land(folder, part):
    part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "txns.parquet"))


def _run_twice(spark, scratch, parts, run):
    """Land the first half of the files and run the stream one file per
    micro-batch; stop; land the rest and restart from the checkpoint."""
    folder = os.path.join(scratch, "landing")
    for part in parts[:PARTS // 2]:
        _land(folder, part)
    run(stream_sources.txns_stream(spark, folder, max_files_per_trigger=1))
    for part in parts[PARTS // 2:]:
        _land(folder, part)
    run(stream_sources.txns_stream(spark, folder, max_files_per_trigger=1))


def test_daily_totals_and_marks(spark, scratch):
    root, parts = _parts(spark)
    upd, ck = scratch + "/daily/updates", scratch + "/daily/ck"
    _run_twice(spark, scratch + "/daily", parts, lambda s: jobs.daily_totals_stream(s, upd, ck))
    got = sinks.latest_per_key(sinks.read_batches(spark, upd, S.DAILY_TOTALS), [S.TXN_DAY])
    assert_same(got, root, sql.load("stream_daily_totals"))
    assert_same(state.current_daily_totals(spark, ck), root, sql.load("stream_daily_totals"))
    upd, ck = scratch + "/marks/updates", scratch + "/marks/ck"
    _run_twice(spark, scratch + "/marks", parts,
               lambda s: jobs.high_water_mark_stream(s, upd, ck))
    got = sinks.latest_row(sinks.read_batches(spark, upd, S.STREAM_MARKS))
    assert_same(got, root, sql.load("stream_high_water_mark"))
    assert_same(state.current_marks(spark, ck), root, sql.load("stream_high_water_mark"))


def test_state_of_a_stream_without_rows(spark, scratch):
    assert state.current_daily_totals(spark, scratch + "/none").count() == 0
    assert state.current_marks(spark, scratch + "/none").count() == 0
