"""Streaming reads of stored tables.

A stored table is ``{root}/{name}.parquet``: either a folder that receives
one file per committed batch, or a single file. New files are picked up in
arrival (modification time) order. A micro-batch holds ``max_bytes_per_trigger``
of files at most, or ``max_files_per_trigger`` files where that is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake import schemas as S
from cardlake.sources.tables import table_path

MOST_BYTES = 16 * 2**30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, schema,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = MOST_BYTES) -> DataFrame:
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root.rstrip("/"))


def txns_stream(spark: SparkSession, root: str, name: str = "txns",
                max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = MOST_BYTES) -> DataFrame:
    """The transaction log as a stream, in commit order of its files."""
    return table_stream(spark, root, name, S.TXNS_SOURCE, max_files_per_trigger, max_bytes_per_trigger)


def cards_stream(spark: SparkSession, root: str, name: str = "new_cards",
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = MOST_BYTES) -> DataFrame:
    """An incoming card batch folder as a stream."""
    return table_stream(spark, root, name, S.CARDS_SOURCE, max_files_per_trigger, max_bytes_per_trigger)
