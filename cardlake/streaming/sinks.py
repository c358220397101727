"""Sinks and read-back helpers for streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlake.sources.lake import path_exists, refuse_batched

BATCH_COL = "batch_id"
FILES = 8


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    return query


def start_file_sink(stream: DataFrame, path: str, checkpoint: str,
                    partition_col: str | None = None, available_now: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with the exactly-once file sink.

    Each micro-batch writes at most ``FILES`` files into a partition. The
    folder must be the stream's own."""
    refuse_batched(stream.sparkSession, path)
    if partition_col:
        stream = stream.repartition(F.col(partition_col), F.pmod(F.xxhash64(*stream.columns), F.lit(FILES)))
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_col:
        w = w.partitionBy(partition_col)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.outputMode("append").start(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write one micro-batch so that a replay of it replaces, not repeats:
    rows go into their ``batch_id`` partition, overwritten dynamically."""
    cols = [partition_col, BATCH_COL] if partition_col else [BATCH_COL]
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.partitionBy(*cols).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 partition_col: str | None = None) -> DataFrame:
    """Rows written by :func:`write_batch`, with their batch id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent update of every key (highest batch id): the current
    state of an update-mode aggregate."""
    others = [c for c in updates.columns if c not in keys and c != BATCH_COL]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in others])


def latest_row(updates: DataFrame) -> DataFrame:
    """The single row of the latest batch of a key-less aggregate."""
    return updates.orderBy(F.col(BATCH_COL).desc()).limit(1).drop(BATCH_COL)
