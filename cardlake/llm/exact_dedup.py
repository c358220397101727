"""Groups of documents with the same text, found by progressive refinement.

Documents are grouped by length, then those that share a length by a hash of
their beginning, and only what still shares both is hashed in full. The first
two steps move counts, no texts. Which groups have more than one document is
passed on as a filter of fixed size, so the documents themselves stay where
they lie until they are known to be possible copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm import key_filter

BEGINNING = 256  # characters


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text: Column | str = "text") -> DataFrame:
    """Every document with the one of its group that stays.

    ``text`` is a column or an expression that makes texts comparable, such as
    ``F.lower("text")``. Returns the columns of ``docs`` with ``keep_id`` (the
    largest id among equal texts), ``group_size`` and ``kept``; columns that
    have these names already are replaced. A null text equals an empty one. A
    null id never stays if another one has the text; rows that are alike in id
    and text are all kept or all dropped.
    """
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    length = F.octet_length(content)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("keep_id", "group_size", "kept")]).alias("doc"),
        F.col(id_col).alias("id"), content.alias("content"), F.xxhash64(length).alias("by_length"),
        F.xxhash64(length, F.left(content, F.lit(BEGINNING))).alias("by_beginning"))

    rows = key_filter.mark(rows, F.col("by_length"), _shared(rows, "by_length"), "same_length")
    candidates = rows.where("same_length")
    rows = key_filter.mark(rows, F.col("by_beginning"), _shared(candidates, "by_beginning"), "same_beginning")
    possible = F.col("same_length") & F.col("same_beginning")

    copies = rows.where(possible).select("doc", "id", F.sha2("content", 256).alias("digest"))
    groups = copies.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = rows.where(~possible).select("doc", "id", F.col("id").alias("keep_id"),
                                         F.lit(1).cast("long").alias("group_size"))
    found = copies.join(groups, "digest").select("doc", "id", "keep_id", "group_size").union(alone)
    return found.select("doc.*", "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("id")).alias("kept"))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """A filter of the keys that more than one row has."""
    return key_filter.build(rows.groupBy(key).count().where("count > 1"), key)
