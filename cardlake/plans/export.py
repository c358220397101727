"""The hourly marker-driven export of cards and transactions to the lake.

Each dataset is exported from its own stored marker: rows at or after the
marker floored to the second (inclusive, the column itself not floored) are
written to a Parquet lake partitioned by their day string, in append mode,
so a rerun with an unchanged marker appends the same rows again. Late rows
older than the marker are never exported; see ``incremental`` for the
rerunnable form and ``backfill`` for recovery.

Counts: ``rows_loaded`` is a count of the whole source; ``rows_selected`` and
the number of day partitions are observed on the rows as they are written,
so the selection is read once and the bound still reaches the scan as a
pushed filter. The observed day set is bounded by the number of calendar
days in the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import utc_now
from cardlake.operators.markers import current_bound
from cardlake.operators.transforms import since, with_card_day, with_transaction_day
from cardlake.sources.lake import APPEND, days_written, write_lake
from cardlake.sources.tables import conform_cards, conform_transactions


@dataclass
class ExportAudit:
    dataset: str
    rows_loaded: int
    rows_selected: int
    partitions: int
    bound: dt.datetime | None


AUDIT_SCHEMA = "dataset string, rows_loaded bigint, rows_selected bigint, partitions bigint"


def _export(dataset: str, source: DataFrame, conform, add_day, time_col: str, day_col: str,
            bound: dt.datetime | None, lake_path: str, mode: str) -> ExportAudit:
    loaded = source.count()
    selected = add_day(conform(since(source, time_col, bound)))
    got = write_lake(selected, lake_path, day_col, mode, sort_cols=[time_col],
                     measures={"rows": F.count(F.lit(1)), "days": F.size(days_written(day_col))})
    return ExportAudit(dataset, loaded, int(got["rows"] or 0), int(got["days"] or 0), bound)


def export_transactions(txns: DataFrame, markers: DataFrame, lake_path: str,
                        mode: str = APPEND) -> ExportAudit:
    """Copy transactions at or after the stored ``max_transaction_time``."""
    bound = current_bound(markers, S.MAX_TRANSACTION_TIME)
    return _export("transactions", txns, conform_transactions, with_transaction_day,
                   "transaction_time", S.TXN_DAY, bound, lake_path, mode)


def export_cards(cards: DataFrame, markers: DataFrame, lake_path: str,
                 mode: str = APPEND) -> ExportAudit:
    """Copy cards created at or after the stored ``max_created_on``."""
    bound = current_bound(markers, S.MAX_CREATED_ON)
    return _export("cards", cards, conform_cards, with_card_day,
                   "created_on", S.CARD_DAY, bound, lake_path, mode)


def export_run(cards: DataFrame, txns: DataFrame, markers: DataFrame,
               cards_lake: str, transactions_lake: str,
               audit_path: str | None = None, run_at: dt.datetime | None = None) -> DataFrame:
    """The scheduled export: cards first, then transactions. A failure on
    cards raises before transactions are touched. Returns one audit row per
    dataset; when ``audit_path`` is given the rows are also appended there
    with the run time and the bound each export used."""
    audits = [export_cards(cards, markers, cards_lake)]
    audits.append(export_transactions(txns, markers, transactions_lake))
    spark = cards.sparkSession
    df = spark.createDataFrame(
        [(a.dataset, a.rows_loaded, a.rows_selected, a.partitions) for a in audits], AUDIT_SCHEMA)
    if audit_path is not None:
        history = spark.createDataFrame(
            [(a.dataset, a.rows_loaded, a.rows_selected, a.partitions, a.bound,
              run_at or utc_now()) for a in audits],
            AUDIT_SCHEMA + ", bound timestamp_ntz, run_at timestamp_ntz")
        history.coalesce(1).write.mode("append").parquet(audit_path)
    return df
