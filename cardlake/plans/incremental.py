"""Rerunnable exports that neither lose nor repeat rows, and backfills.

The incremental export keeps its own high-water mark (the greatest event
time it has exported) in an append-only marker table beside the lake. Each
run replaces every day from ``mark - lookback`` floored to midnight onwards whose
source rows changed, whole, and empties days from there on that the source no
longer has; older days are untouched.
Because whole days are replaced from the source, a rerun, a skipped run or a
crash between the data write and the mark write all converge to the same
lake. The mark is written only after the data. The transaction log is
deduplicated on ``transaction_id`` so the lake holds each transaction once.

A first pass adds up a digest of each day and finds the new mark. The second
one reads and writes only the days that changed, which spares most of a
lookback's rewriting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import floor_day_value, utc_now
from cardlake.operators.ledger import distinct_transactions
from cardlake.operators.markers import (append_markers, marker_rows, marker_state,
                                        read_markers)
from cardlake.operators.transforms import between_days, since, with_card_day, with_transaction_day
from cardlake.sources.lake import held_folders, path_exists, replace_days
from cardlake.sources.tables import conform_cards, conform_transactions

HIGH_WATER_MARK = "high_water_mark"
DIGESTS = "_digests"  # in the lake's folder; readers pass over it
DAY_DIGESTS = "day string, write string, digest string"


def _bound(mark: dt.datetime | None, lookback: dt.timedelta) -> dt.datetime | None:
    return None if mark is None else floor_day_value(mark - lookback)


def _digests(rows: DataFrame, day_col: str, time_col: str) -> dict[str | None, tuple[str, dt.datetime | None]]:
    """For each day, a digest of its rows in any order and its latest time."""
    def total(salt: int):
        return F.sum(F.xxhash64(F.lit(salt), *rows.columns).cast("decimal(20,0)"))

    digest = F.concat_ws(":", F.count(F.lit(1)), total(1), total(2))
    found = rows.groupBy(day_col).agg(digest.alias("digest"), F.max(time_col).alias("latest"))
    return {r[day_col]: (r["digest"], r["latest"]) for r in found.collect()}


def _writes(spark: SparkSession, lake_path: str) -> dict[str | None, set[str]]:
    """The writes that each day of the lake consists of."""
    writes: dict[str | None, set[str]] = {}
    for f in held_folders(spark, lake_path):
        writes.setdefault(f.part, set()).add(f.write)
    return writes


def incremental_export(selected_since, time_col: str, day_col: str, spark, lake_path: str,
                       state_path: str, lookback: dt.timedelta = dt.timedelta(days=1),
                       written_at: dt.datetime | None = None,
                       start: dt.datetime | None = None, once: bool = False) -> dt.datetime | None:
    """Shared body of the incremental exports.

    ``selected_since(bound)`` returns the rows to write for a bound (None: all),
    with ``day_col`` added; with ``once``, repeated rows are written once.
    Without a stored mark the first run starts at ``start`` floored to midnight
    (for example a producer marker), or loads everything. Returns the mark after
    the run.

    A day is passed over if its source rows have the digest they had when it was
    last written here, and nothing else has written to it since.
    """
    marks = read_markers(spark, state_path)
    mark, run_id, entry_id = marker_state(marks, HIGH_WATER_MARK)
    bound = _bound(mark, lookback) if mark is not None else floor_day_value(start)
    first_day = None if bound is None else bound.strftime("%Y-%m-%d")
    rows = selected_since(bound)
    days, writes, digests = _digests(rows, day_col, time_col), _writes(spark, lake_path), f"{lake_path}/{DIGESTS}"
    known = spark.read.schema(DAY_DIGESTS).parquet(digests).collect() if path_exists(spark, digests) else []
    same = {r["day"] for r in known if r["day"] in days and writes.get(r["day"]) == {r["write"]}
            and r["digest"] == days[r["day"]][0]}
    dated = sorted(d for d in same if d is not None)
    gone = {f.part for f in held_folders(spark, lake_path, first_day)} - set(days)
    if gone or set(days) > same:
        changed = rows.where(~F.when(F.col(day_col).isNull(), F.lit(None in same)).otherwise(F.col(day_col).isin(dated)))
        replace_days(changed.distinct() if once else changed, lake_path, day_col, first_day, sort_cols=[time_col],
                     kept=same)
    now = _writes(spark, lake_path)
    written = [(d, *now[d], digest) for d, (digest, _) in days.items() if d not in same and len(now.get(d, ())) == 1]
    if written:
        spark.createDataFrame(written, DAY_DIGESTS).coalesce(1).write.mode("append").parquet(digests)
    latest = [t for _, t in days.values() if t is not None]
    if not latest:
        return mark
    new_mark = max(latest if mark is None else [mark, *latest])
    append_markers(marker_rows(spark, [(HIGH_WATER_MARK, new_mark)], run_id, entry_id,
                               written_at or utc_now()),
                   state_path)
    return new_mark


def incremental_export_transactions(txns: DataFrame, lake_path: str, state_path: str,
                                    lookback: dt.timedelta = dt.timedelta(days=1),
                                    written_at: dt.datetime | None = None,
                                    start: dt.datetime | None = None) -> dt.datetime | None:
    """One run of the rerunnable transaction export; returns the new mark."""
    def rows(bound):
        return with_transaction_day(conform_transactions(since(txns, "transaction_time", bound)))
    return incremental_export(rows, "transaction_time", S.TXN_DAY, txns.sparkSession,
                              lake_path, state_path, lookback, written_at, start, once=True)


def incremental_export_cards(cards: DataFrame, lake_path: str, state_path: str,
                             lookback: dt.timedelta = dt.timedelta(days=1),
                             written_at: dt.datetime | None = None) -> dt.datetime | None:
    """One run of the rerunnable card export by creation day."""
    def rows(bound):
        return with_card_day(conform_cards(since(cards, "created_on", bound)))
    return incremental_export(rows, "created_on", S.CARD_DAY, cards.sparkSession,
                              lake_path, state_path, lookback, written_at)


def backfill_transactions(txns: DataFrame, lake_path: str, first_day: str, last_day: str) -> None:
    """Rewrite the lake's day partitions in ``[first_day, last_day]`` from the
    source, once per transaction, recovering late rows a marker export
    skipped. Days of the range that the source no longer has become empty;
    partitions outside the range are left exactly as they were."""
    t = between_days(txns, "transaction_time", first_day, last_day)
    rows = with_transaction_day(conform_transactions(distinct_transactions(t, S.TXN_COLUMNS)))
    replace_days(rows, lake_path, S.TXN_DAY, first_day, last_day,
                 sort_cols=["transaction_time"])
