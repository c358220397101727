"""Read the stored tables with their declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of files). The
schema is always given, never inferred, so an empty or partial export cannot
change column types, and columns are conformed to the declared export order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake import schemas as S
from cardlake.functions.numbers import to_money


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_people(spark: SparkSession, root: str, name: str = "people") -> DataFrame:
    return read_table(spark, root, name, S.PEOPLE).select(*S.PEOPLE_COLUMNS)


def read_cards_source(spark: SparkSession, root: str, name: str = "cards") -> DataFrame:
    return read_table(spark, root, name, S.CARDS_SOURCE)


def read_txns_source(spark: SparkSession, root: str, name: str = "txns") -> DataFrame:
    return read_table(spark, root, name, S.TXNS_SOURCE)


def read_markers_source(spark: SparkSession, root: str, name: str = "markers") -> DataFrame:
    return read_table(spark, root, name, S.MARKERS_SOURCE)


def conform_transactions(df: DataFrame) -> DataFrame:
    """The five export columns in declared order; value exactly as decimal(28,2)."""
    return df.select("transaction_id", "card_no", "transaction_time", "comment",
                     to_money("value").alias("value"))


def conform_cards(df: DataFrame) -> DataFrame:
    """The eight card columns in declared order; amount exactly as decimal(28,2)."""
    return df.select("card_id", "holder_id", "card_no", "currency",
                     to_money("amount").alias("amount"),
                     "valid_until", "created_on", "last_used_on")


def read_transactions(spark: SparkSession, root: str, name: str = "txns") -> DataFrame:
    """The transaction source conformed to the export schema (loaded_at dropped)."""
    return conform_transactions(read_txns_source(spark, root, name))


def read_cards(spark: SparkSession, root: str, name: str = "cards") -> DataFrame:
    """The card store conformed to the declared card schema."""
    return conform_cards(read_cards_source(spark, root, name))
