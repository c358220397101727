"""The day-partitioned Parquet lake.

Two write modes:

* ``append`` adds rows; writing the same rows twice keeps both copies.
* ``replace`` puts the new rows in the place of the days they are in; every
  other day stays as it was.

Either takes effect as a whole when it is done (see ``current``), and neither
touches what another write appends meanwhile.

Before writing, rows are rebalanced on the day column so each day is written
by a few tasks and adaptive execution can split a very large day into
several files, instead of every task writing a small file into every day.
Rows are sorted by the given columns within each day so Parquet row-group
statistics stay tight for later time-range reads.

Reads always use an explicit schema, with the day column as text, so an
empty lake still has a schema and days read back as the same strings. Only the
folders of the days that are asked for are listed.

A folder belongs to batches or to a stream, never to both: once a stream has
written to a folder, Spark reads only the files in the stream's own list.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.sources import current

APPEND = "append"
REPLACE = "replace"
# Where Spark's streaming file sink keeps the list of its files.
STREAM_LOG = "_spark_metadata"


def write_lake(df: DataFrame, path: str, day_col: str, mode: str = APPEND,
               sort_cols: list[str] | None = None, rebalance: bool = True,
               measures: dict[str, Column] | None = None) -> dict:
    """Write rows into the lake, one folder per day. ``rebalance=False``
    skips the shuffle on the day column (each task then writes a file into
    every day it holds), for inputs already laid out by day.

    ``measures`` are aggregates over the written rows; their values are
    returned by name, also when there are no rows."""
    if mode not in (APPEND, REPLACE):
        raise ValueError(f"unknown lake write mode {mode!r}")
    spark = df.sparkSession
    replaced = held_folders(spark, path) if mode == REPLACE else set()
    return write_folders(df, path, day_col, mode, lambda days: {f for f in replaced if f.part in days}, sort_cols,
                         rebalance, measures)


def write_folders(df: DataFrame, path: str, day_col: str, kind: str, replaced, sort_cols: list[str] | None = None,
                  rebalance: bool = True, measures: dict[str, Column] | None = None,
                  unwritten: list[str] | None = None) -> dict:
    """Write rows and make them count in place of ``replaced(days written)``.
    Columns that are ``unwritten`` serve only to sort by."""
    spark = df.sparkSession
    prepare(spark, path)
    write = current.new_write()
    out = (df.hint("rebalance", day_col) if rebalance else df).withColumn(current.WRITE_COL, F.lit(write))
    out = out.sortWithinPartitions(day_col, current.WRITE_COL, *(sort_cols or [])).drop(*(unwritten or []))
    seen = Observation(f"lake_{uuid.uuid4().hex}")
    out = out.observe(seen, days_written(day_col).alias("_days"), F.count_if(F.col(day_col).isNull()).alias("_undated"),
                      *[c.alias(name) for name, c in (measures or {}).items()])
    out.write.partitionBy(day_col, current.WRITE_COL).mode("append").parquet(path)
    got = seen.get
    days = [*(got["_days"] or []), *([None] if got["_undated"] else [])]
    current.take_effect(spark, path, write, kind, days, replaced(set(days)))
    return got


def days_written(day_col: str) -> Column:
    """A measure for :func:`write_lake`: the set of days that received rows."""
    return F.collect_set(day_col)


def prepare(spark: SparkSession, path: str) -> None:
    """Begin the lake's list of folders, before anything else is written."""
    refuse_streamed(spark, path)
    if not path_exists(spark, f"{path}/{current.LIST}"):
        if path_exists(spark, path):
            raise ValueError(f"{path} holds files that no list names; copy them to a new lake with copy_lake")
        spark.createDataFrame([], current.SCHEMA).write.parquet(f"{path}/{current.LIST}")


def held_folders(spark: SparkSession, path: str, first_day: str | None = None,
                 last_day: str | None = None) -> set[current.Folder]:
    """The folders that count, of a range of days or of all."""
    if not path_exists(spark, f"{path}/{current.LIST}"):
        return set()
    ranged = first_day is not None or last_day is not None
    return {f for f in current.folders(spark, path)
            if (not ranged if f.part is None else (first_day or "") <= f.part <= (last_day or f.part))}


def replace_days(df: DataFrame, path: str, day_col: str, first_day: str | None = None, last_day: str | None = None,
                 sort_cols: list[str] | None = None, measures: dict[str, Column] | None = None,
                 kept: set[str | None] = frozenset()) -> dict:
    """Make the lake's days in a range hold exactly these rows: days with rows
    are replaced, and days that the rows lack become empty. Days outside the
    range and those ``kept`` stay as they were."""
    held = held_folders(df.sparkSession, path)
    ranged = {f for f in held_folders(df.sparkSession, path, first_day, last_day) if f.part not in kept}
    return write_folders(df, path, day_col, REPLACE, lambda days: ranged | {f for f in held if f.part in days}, sort_cols,
                         measures=measures)


def replace_held_days(df: DataFrame, path: str, day_col: str, held: set[str],
                      sort_cols: list[str] | None = None) -> None:
    """Replace the days that these rows have, and empty those of the ``held``
    days that they lack."""
    folders = held_folders(df.sparkSession, path)
    write_folders(df, path, day_col, REPLACE, lambda days: {f for f in folders if f.part in held | days}, sort_cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def refuse_streamed(spark: SparkSession, path: str) -> None:
    """Raise if a stream writes to this folder."""
    if path_exists(spark, f"{path}/{STREAM_LOG}"):
        raise ValueError(f"{path} is written by a stream; batches need a folder of their own")


def refuse_batched(spark: SparkSession, path: str) -> None:
    """Raise if this folder holds files that no stream has written."""
    if path_exists(spark, path) and not path_exists(spark, f"{path}/{STREAM_LOG}"):
        raise ValueError(f"{path} is written by batches; a stream needs a folder of its own")


def copy_lake(spark: SparkSession, source: str, target: str, schema: T.StructType, day_col: str,
              sort_cols: list[str] | None = None) -> None:
    """Append a lake's rows to a batch lake, for example a streamed one's
    before days of it are backfilled."""
    write_lake(read_lake(spark, source, schema, day_col), target, day_col, APPEND, sort_cols)


def read_lake(spark: SparkSession, path: str, schema: T.StructType, day_col: str,
              first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Read the lake back with its declared schema, optionally a day range."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    paths = [path]
    if path_exists(spark, f"{path}/{current.LIST}"):
        paths = sorted(f.path(path, day_col) for f in held_folders(spark, path, first_day, last_day))
        if not paths:
            return spark.createDataFrame([], schema)
        schema = T.StructType([*schema, T.StructField(current.WRITE_COL, T.StringType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    if first_day is not None:
        df = df.where(F.col(day_col) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(day_col) <= F.lit(last_day))
    return df.select(*[c for c in schema.fieldNames() if c != current.WRITE_COL])


def read_lake_since(spark: SparkSession, path: str, schema: T.StructType, day_col: str,
                    time_col: str, bound) -> DataFrame:
    """Lake rows with ``time_col >= bound``. The bound is stated twice: on
    the day column, so only day folders from the bound's day on are listed,
    and on the timestamp itself, which reaches the Parquet reader for
    row-group skipping and keeps the answer exact inside the first day."""
    df = read_lake(spark, path, schema, day_col, first_day=bound.strftime("%Y-%m-%d"))
    return df.where(F.col(time_col) >= F.lit(bound).cast("timestamp_ntz"))
