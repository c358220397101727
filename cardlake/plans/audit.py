"""Audits of the lake against the source log.

* ``daily_net_value``: rows and net value per day as they landed in the lake.
* ``export_coverage``: how many hourly marker-driven exports included each
  transaction, exposing rows never exported and rows exported repeatedly.
* ``reconcile``: per day, transactions missing from a lake and transactions
  it holds more than once.
"""

from __future__ import annotations

import bisect
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import day_string, floor_second, parse_marker
from cardlake.operators.ledger import distinct_transactions


def daily_net_value(lake: DataFrame) -> DataFrame:
    """Rows per lake day and the exact sum of their non-null values (0.00
    when none); a checksum, since currencies are mixed."""
    return (lake.groupBy(S.TXN_DAY)
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast(S.MONEY_SUM).alias("net_value")))


def reconcile(lake: DataFrame, txns: DataFrame) -> DataFrame:
    """Per day of the source log: distinct transactions, how many of them the
    lake lacks, how many it holds more than once and its surplus rows; lake
    rows whose id the source lacks are counted under their own day.

    Both sides are reduced to one row per transaction id before the full
    outer join, so the join is one-to-one on a uniformly spread key.
    """
    src = (distinct_transactions(txns, ["transaction_id", "transaction_time"])
           .select("transaction_id", day_string(F.col("transaction_time")).alias("src_day")))
    held = (lake.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(S.TXN_DAY).alias("lake_day")))
    j = src.join(held, "transaction_id", "full")
    day = F.coalesce(F.col("src_day"), F.col("lake_day")).alias(S.TXN_DAY)
    return (j.groupBy(day)
            .agg(F.count("src_day").alias("source_transactions"),
                 F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("lake_rows"),
                 F.count_if(F.col("src_day").isNotNull() & F.col("copies").isNull())
                 .alias("missing"),
                 F.count_if(F.col("copies") > 1).alias("repeated"),
                 F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies") - 1)), F.lit(0))
                 .cast("bigint").alias("surplus_rows"),
                 F.count_if(F.col("src_day").isNull()).alias("unknown_in_lake")))


def hourly_schedule(spark: SparkSession, first: dt.datetime, last: dt.datetime,
                    step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Export times ``first, first + step, ..., last`` with their index."""
    n = int((last - first) / step)
    step_s = int(step.total_seconds())
    first_lit = F.lit(first).cast("timestamp_ntz")
    return (spark.range(0, n + 1).withColumnRenamed("id", "k")
            .withColumn("export_time",
                        F.timestamp_add("SECOND", (F.col("k") * step_s).cast("int"), first_lit)))


def export_bounds(schedule: DataFrame, markers: DataFrame, name: str) -> DataFrame:
    """For each scheduled export, the bound it used: the ``name`` entry with
    the greatest ``written_at`` at or before the export, parsed and floored
    (NULL: no bound). An as-of lookup done by sorting exports and marker
    writes together on time; both tables are small and fixed by the
    schedule and the marker history, not by the log."""
    m = (markers.where(F.col("name") == name)
         .select(F.col("written_at").alias("t"), F.lit(None).cast("bigint").alias("k"),
                 F.col("entry_id"), floor_second(parse_marker(F.col("value"))).alias("b"),
                 F.lit(0).alias("ord")))
    e = schedule.select(F.col("export_time").alias("t"), "k",
                        F.lit(None).cast("bigint").alias("entry_id"),
                        F.lit(None).cast("timestamp_ntz").alias("b"), F.lit(1).alias("ord"))
    w = Window.orderBy("t", "ord", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    both = m.unionByName(e).withColumn("seen", F.max(F.when(F.col("ord") == 0, F.struct(
        "t", "entry_id", "b"))).over(w))
    return (both.where(F.col("ord") == 1)
            .select("k", F.col("t").alias("export_time"), F.col("seen.b").alias("bound"),
                    F.col("seen").isNotNull().alias("has_marker")))


DAY = dt.timedelta(days=1)


def rank_table(spark: SparkSession, values: list[dt.datetime]) -> DataFrame:
    """The days from the first to the last of the sorted values: for each,
    how many values precede it and the values inside it."""
    first = values[0]
    rows, lo = [], 0
    for b in range(int((values[-1] - first) / DAY) + 1):
        hi = bisect.bisect_left(values, first + (b + 1) * DAY, lo)
        rows.append((b, lo, values[lo:hi]))
        lo = hi
    return spark.createDataFrame(rows, "bucket long, base long, inside array<timestamp_ntz>")


def with_rank(df: DataFrame, col: str, values: list[dt.datetime], name: str) -> DataFrame:
    """Add ``name`` = number of ``values`` at or below ``col``.

    Values outside the range of ``values`` are decided by two comparisons;
    the rest look up their day in a table sized by the span of ``values`` and
    count the few values inside that day.
    """
    m = len(values)
    if m == 0:
        return df.withColumn(name, F.lit(0).cast("long"))
    table = rank_table(df.sparkSession, values)
    lo, hi = F.lit(values[0]).cast("timestamp_ntz"), F.lit(values[-1]).cast("timestamp_ntz")
    c = F.col(col)
    day_us = int(DAY.total_seconds() * 1_000_000)
    bucket = F.floor(F.timestamp_diff("MICROSECOND", lo, c) / F.lit(day_us)).cast("long")
    keyed = df.withColumn("_bucket", F.when((c >= lo) & (c < hi), bucket))
    joined = keyed.join(table, keyed["_bucket"] == table["bucket"], "left")
    counted = F.col("base") + F.size(F.filter("inside", lambda x: x <= c))
    rank = F.when(c < lo, F.lit(0)).when(c >= hi, F.lit(m)).otherwise(counted)
    return joined.withColumn(name, rank.cast("long")).drop("_bucket", "bucket", "base", "inside")


def export_runs(exports: DataFrame, ranks: int) -> DataFrame:
    """Per bound rank ``j``, the runs of consecutive exports whose own bound
    has that rank (``r``) or a lower one, in order, as (first, last) pairs.

    A run starts or ends only where the bound crosses the rank, so the table
    grows with the schedule and not with its square."""
    order = Window.orderBy("k")
    both = exports.withColumn("before", F.lag("r", 1, ranks + 1).over(order)).withColumn(
        "after", F.lead("r", 1, ranks + 1).over(order))

    def edges(beside: str, name: str) -> DataFrame:
        crossed = both.where(F.col("r") < F.col(beside))
        return (crossed.select("k", F.explode(F.sequence("r", F.col(beside) - 1)).alias("j"))
                .groupBy("j").agg(F.sort_array(F.collect_list("k")).alias(name)))

    return edges("before", "first").join(edges("after", "last"), "j").select(
        "j", F.arrays_zip("first", "last").alias("runs"))


def export_coverage(txns: DataFrame, markers: DataFrame, first: dt.datetime,
                    last: dt.datetime, step: dt.timedelta = dt.timedelta(hours=1),
                    name: str = S.MAX_TRANSACTION_TIME) -> DataFrame:
    """How often the hourly marker export included each transaction.

    An export at ``E`` sees rows committed at or before ``E`` and keeps those
    at or after its bound. For a transaction committed at ``L`` with time
    ``T``, the exports that include it are those from the first export at or
    after ``L`` (index ``k0``, plain arithmetic on ``L``) onwards whose bound
    is at most ``T``.

    The bounds of the scheduled exports are resolved first; there is one per
    export. ``T`` is reduced to its rank ``j`` among the distinct bounds, and
    for each rank there is a short list of runs of exports that include it
    (see :func:`export_runs`). A transaction counts the part of these runs
    from ``k0`` on: no pairs of transactions and exports are formed.
    """
    runs, _, keyed = _export_cells(txns, markers, first, last, step, name, True)
    k0 = F.col("k0")
    ahead = keyed.join(runs, "j", "left").withColumn("runs", F.filter("runs", lambda x: x["last"] >= k0))
    times = F.aggregate("runs", F.lit(0).cast("long"),
                        lambda n, x: n + x["last"] - F.greatest(x["first"], k0) + 1)
    step_us = int(step.total_seconds() * 1_000_000)
    first_k = F.greatest(F.get("runs", F.lit(0))["first"], k0)
    first_export = F.timestamp_add("MICROSECOND", first_k * F.lit(step_us), F.lit(first).cast("timestamp_ntz"))
    return ahead.select("transaction_id", "loaded_at", F.coalesce(times, F.lit(0)).alias("times_exported"),
                        F.when(F.size("runs") > 0, first_export).alias("first_export"))


def _export_cells(txns: DataFrame, markers: DataFrame, first: dt.datetime, last: dt.datetime,
                  step: dt.timedelta, name: str, dedup: bool):
    """Shared set-up of the export audits: the runs of exports per bound rank,
    the schedule with its bounds, and the log keyed by (first export index,
    bound rank)."""
    spark = txns.sparkSession
    sched = hourly_schedule(spark, first, last, step)
    resolved = export_bounds(sched, markers, name).orderBy("k").collect()
    values = sorted({r["bound"] for r in resolved if r["bound"] is not None})
    rank = {v: i + 1 for i, v in enumerate(values)}
    step_us = int(step.total_seconds() * 1_000_000)
    first_lit = F.lit(first).cast("timestamp_ntz")
    cols = ["transaction_id", "loaded_at", "transaction_time"]
    t = distinct_transactions(txns, cols) if dedup else txns.select(*cols)
    t = t.where(F.col("loaded_at") <= F.lit(last).cast("timestamp_ntz"))
    after = F.timestamp_diff("MICROSECOND", first_lit, F.col("loaded_at"))
    k0 = F.when(after <= 0, F.lit(0)).otherwise(F.ceil(after / F.lit(step_us))).cast("long")
    keyed = with_rank(t.withColumn("k0", k0), "transaction_time", values, "j")
    exports = spark.createDataFrame(
        [(r["k"], r["export_time"], r["bound"], rank.get(r["bound"], 0)) for r in resolved],
        "k long, export_time timestamp_ntz, bound timestamp_ntz, r long")
    return export_runs(exports.select("k", "r"), len(values)), exports, keyed


def export_history(txns: DataFrame, markers: DataFrame, first: dt.datetime, last: dt.datetime,
                   step: dt.timedelta = dt.timedelta(hours=1),
                   name: str = S.MAX_TRANSACTION_TIME) -> DataFrame:
    """Per scheduled marker export: the bound it used, the log rows committed
    by then and the rows it appended to the lake (re-sent copies count, as
    the append lake receives them).

    The log is counted per (first export index, bound rank). Each count is
    added where a run of exports that include it starts and taken off after
    the run's end; a running sum over the schedule gives every export's rows.
    """
    runs, exports, keyed = _export_cells(txns, markers, first, last, step, name, False)
    counts = keyed.groupBy("k0", "j").agg(F.count(F.lit(1)).alias("c"))
    none = F.lit(0).cast("long")
    held = counts.join(runs, "j").select("k0", "c", F.explode("runs").alias("run")).where(
        F.col("run.last") >= F.col("k0"))
    steps = [counts.select(F.col("k0").alias("k"), F.col("c").alias("seen"), none.alias("kept")),
             held.select(F.greatest("run.first", "k0").alias("k"), none.alias("seen"), F.col("c").alias("kept")),
             held.select((F.col("run.last") + 1).alias("k"), none.alias("seen"), (-F.col("c")).alias("kept"))]
    change = reduce(DataFrame.unionByName, steps).groupBy("k").agg(F.sum("seen").alias("seen"),
                                                                   F.sum("kept").alias("kept"))
    so_far = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (exports.join(change, "k", "left").fillna(0, ["seen", "kept"])
            .select("export_time", "bound", F.sum("seen").over(so_far).alias("rows_seen"),
                    F.sum("kept").over(so_far).alias("rows_appended")))
