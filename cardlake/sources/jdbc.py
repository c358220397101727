"""Relational stores over JDBC: parallel reads, batched inserts and a
set-based balance update.

Reads are split across the cluster on a numeric or time column
(``partitionColumn`` with bounds read from the table; the bounds only set
the stride and never filter rows) or, where its values are skewed, by
conditions that each take an equal share of a sample. Rows are conformed to
the declared schema right after the scan and keep zone-less timestamps.
Filters written on the returned DataFrame still reach the database as a
``WHERE`` clause.

Inserts go through Spark's JDBC writer in batches, parents before children.
Updates cannot be expressed by that writer: the changed rows are written in
parallel to a staging table and applied with one joined ``UPDATE``, so only
the statement text passes through the Spark driver, never the rows.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types used when the writer creates a missing table.
CREATE_COLUMN_TYPES = {
    "people": ("customer_id VARCHAR(90), id_code INTEGER, name VARCHAR(90), "
               "second_name VARCHAR(90), surname VARCHAR(30), language VARCHAR(90), "
               "city VARCHAR(90), phone VARCHAR(90), birth_date TIMESTAMP"),
    "cards": ("card_id VARCHAR(90), holder_id VARCHAR(90), card_no VARCHAR(30), "
              "currency VARCHAR(30), amount DECIMAL(28,2), valid_until TIMESTAMP, "
              "created_on TIMESTAMP, last_used_on TIMESTAMP"),
    "transactions": ("transaction_id VARCHAR(90), card_no VARCHAR(30), "
                     "transaction_time TIMESTAMP, comment VARCHAR(256), value DECIMAL(28,2)"),
}


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    r = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple:
    """``(min, max)`` of a column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = _reader(spark, url, properties).option("dbtable", q).load().first()
    return row["lo"], row["hi"]


def sampled_column(spark: SparkSession, url: str, table: str, column: str, share: float,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """A random share of a column's values, drawn by the database."""
    q = f"(SELECT {column} FROM {table} WHERE RAND() < {share}) sampled"
    return _reader(spark, url, properties).option("dbtable", q).load()


def range_predicates(sample: DataFrame, column: str, ranges: int) -> list[str]:
    """Conditions for :func:`read_jdbc` that split a number or time column into
    at most this many ranges with equal shares of the ``sample``: one from
    :func:`sampled_column`, or the rows of an earlier export. Every row of the
    table meets exactly one of them; nulls are in the first range."""
    cuts = sample.agg(F.percentile_approx(column, [k / ranges for k in range(1, ranges)], 10_000)).first()[0] or []
    points = [f"'{c}'" if isinstance(c, dt.datetime) else str(c) for c in sorted(set(cuts))]
    if not points:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in itertools.pairwise(points)]
    return [f"{column} < {points[0]} OR {column} IS NULL", *between, f"{column} >= {points[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              properties: dict[str, str] | None = None, split_column: str | None = None,
              num_partitions: int = 1, bounds: tuple | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a table (or an aliased subquery) conformed to ``schema``.

    With ``split_column`` and ``num_partitions > 1`` the read is split into
    that many parallel range queries between the column's bounds; with
    ``predicates``, into one query for each of them.
    """
    r = _reader(spark, url, properties)
    if not predicates:
        r = r.option("dbtable", table)
    if not predicates and split_column and num_partitions > 1:
        lo, hi = bounds or column_bounds(spark, url, table, split_column, properties)
        if lo is not None and hi is not None:
            r = (r.option("partitionColumn", split_column).option("lowerBound", str(lo))
                 .option("upperBound", str(hi)).option("numPartitions", num_partitions))
    df = r.jdbc(url, table, predicates=predicates) if predicates else r.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               create_column_types: str | None = None, batch_size: int = 10_000,
               mode: str = "append") -> None:
    """Insert rows in batches; a missing table is created with the given types."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size)
    if create_column_types:
        w = w.option("createTableColumnTypes", create_column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def update_statement(table: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """An update from a staging table, in the syntax of MariaDB and MySQL."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"t.{c} = s.{c}" for c in columns)
    return f"UPDATE {table} t JOIN {staging} s ON {on} SET {sets}"


def update_jdbc(df: DataFrame, url: str, table: str, keys: list[str], columns: list[str],
                staging: str, properties: dict[str, str] | None = None) -> None:
    """Apply ``columns`` of ``df`` to the rows of ``table`` matching ``keys``:
    parallel write to ``staging``, then one joined ``UPDATE``."""
    write_jdbc(df.select(*keys, *columns), url, staging, properties, mode="overwrite")
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(update_statement(table, staging, keys, columns))
        stmt.close()
    finally:
        conn.close()
