"""Run markers: the append-only history of export bounds and session times.

A marker table holds ``entry_id, name, value, run_id, written_at``; the
current entry of a name is the one with the highest ``run_id``, ties broken
by the highest ``entry_id``. Values are text as the producer stores them
(``yyyy-MM-dd HH:mm:ss[.ffffff]``, sometimes with a 'T' or surrounding
spaces, sometimes blank); a blank or unreadable value reads as NULL.

Jobs read a marker once, as a scalar, and pass it into their plan as a
literal, so it folds into the scan's pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import (floor_second, floor_second_value, marker_text,
                                     parse_marker, parse_marker_text)
from cardlake.sources.lake import path_exists


def current_entries(markers: DataFrame) -> DataFrame:
    """The current entry of every marker name, parsed and floored."""
    latest = (markers.groupBy("name")
              .agg(F.max(F.struct("run_id", "entry_id", "value")).alias("cur")))
    return (latest.select("name", F.col("cur.entry_id").alias("entry_id"),
                          F.col("cur.run_id").alias("run_id"), F.col("cur.value").alias("value"))
            .withColumn("marker", parse_marker(F.col("value")))
            .withColumn("bound", floor_second(F.col("marker"))))


def current_value(markers: DataFrame, name: str) -> str | None:
    """Text of the current entry of ``name`` (None when there is none)."""
    row = (markers.where(F.col("name") == name)
           .agg(F.max(F.struct("run_id", "entry_id", "value")).alias("cur"))
           .first())
    cur = row["cur"] if row else None
    return None if cur is None else cur["value"]


def current_marker(markers: DataFrame, name: str) -> dt.datetime | None:
    """Parsed current value of ``name``; None when missing, blank or unreadable."""
    return parse_marker_text(current_value(markers, name))


def current_bound(markers: DataFrame, name: str) -> dt.datetime | None:
    """Current value of ``name`` floored to the second: an export's lower bound."""
    return floor_second_value(current_marker(markers, name))


def marker_state(markers: DataFrame, name: str) -> tuple[dt.datetime | None, int, int]:
    """In one pass: the parsed current value of ``name`` and the next
    ``(run_id, entry_id)`` to write."""
    cur = F.max(F.when(F.col("name") == name, F.struct("run_id", "entry_id", "value")))
    row = markers.agg(cur.alias("cur"), F.max("run_id").alias("r"),
                      F.max("entry_id").alias("e")).first()
    value = None if row["cur"] is None else row["cur"]["value"]
    return parse_marker_text(value), (row["r"] or 0) + 1, (row["e"] or 0) + 1


def next_ids(markers: DataFrame) -> tuple[int, int]:
    """``(run_id, entry_id)`` for the next write: one past the greatest stored."""
    row = markers.agg(F.max("run_id").alias("r"), F.max("entry_id").alias("e")).first()
    return (row["r"] or 0) + 1, (row["e"] or 0) + 1


def marker_rows(spark: SparkSession, entries: list[tuple[str, dt.datetime]], run_id: int,
                first_entry_id: int, written_at: dt.datetime) -> DataFrame:
    """Marker table rows for ``entries`` (name, time), rendered as text with
    six fraction digits, with consecutive entry ids."""
    rows = [(first_entry_id + i, name, value, run_id, written_at)
            for i, (name, value) in enumerate(entries)]
    df = spark.createDataFrame(rows, "entry_id bigint, name string, marker timestamp_ntz, "
                                     "run_id bigint, written_at timestamp_ntz")
    return df.select("entry_id", "name", marker_text(F.col("marker")).alias("value"),
                     "run_id", "written_at")


def append_markers(rows: DataFrame, path: str) -> None:
    """Append marker rows to an append-only marker table folder."""
    rows.select(*S.MARKERS_SOURCE.fieldNames()).coalesce(1).write.mode("append").parquet(path)


def read_markers(spark: SparkSession, path: str) -> DataFrame:
    """A marker table folder; empty (with its schema) when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], S.MARKERS_SOURCE)
    return spark.read.schema(S.MARKERS_SOURCE).parquet(path)


def advance_marker(markers: DataFrame, name: str, marker: dt.datetime | None,
                   written_at: dt.datetime, path: str | None = None) -> DataFrame:
    """The row recording ``name = marker``, appended to ``path`` when given
    and numbered after every entry in ``markers`` and already at ``path``;
    an empty batch (``marker`` None) records nothing and leaves the stored
    marker alone. Returns the appended rows with the parsed marker."""
    spark = markers.sparkSession
    if marker is None:
        rows = spark.createDataFrame([], S.MARKERS_SOURCE)
    else:
        known = markers if path is None else markers.unionByName(read_markers(spark, path))
        run_id, entry_id = next_ids(known)
        rows = marker_rows(spark, [(name, marker)], run_id, entry_id, written_at)
    if path is not None and marker is not None:
        append_markers(rows, path)
    return rows.select("name", parse_marker(F.col("value")).alias("marker"), "value",
                       "run_id", "entry_id")
