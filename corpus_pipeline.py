"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, root) that works on all documents
the one before it kept; its result is written as Parquet and read again, so a
lost executor or a failed run costs one stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe, decontaminate, language_id, pii, simhash
from cardlake.session import run_folder


KEY = "__row"


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own, also where an id is missing or
    stands for several texts. Ids come first in its order, missing ones last."""
    return docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                                         F.xxhash64("text").alias("text")))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language (no text, or not one letter) and
    name the language of those that came without a label."""
    return language_id.with_language(docs, language_id.learn(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id, and one of repeated rows."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows, id_col=KEY)
    kept = groups.where(F.col("component_id") == F.col(KEY)).select(KEY).distinct()
    return rows.dropDuplicates([KEY]).join(kept, KEY, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontaminate.without_leaks(keyed(docs), benchmark, id_col=KEY).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = pii.with_spans(docs, pii.train(docs.select("doc_id", "text")), name="__spans")
    text = pii.redacted(F.col("text"), F.col("__spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, packed as 32-bit integers, and the
    text decoded back from them."""
    return bpe.encode(docs, decoded=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
