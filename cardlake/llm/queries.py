"""Named queries over a folder of corpus tables: ``(spark, root)`` to a
DataFrame with one row per judged document, page or conversation.

Texts, ids and spans are reported as digests, which stay small however long
the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (bpe, collocations, decontaminate, exact_dedup, language_id, pii, secrets, simhash,
                          token_counts, urls)
from cardlake.session import run_folder

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def span_list(spans: Column | str) -> Column:
    """``kind:start:stop`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge_urls(read(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return decontaminate.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    found = secrets.scan(read(spark, root, "documents"), run_folder(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[count_kind("spans", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded back."""
    coded = bpe.encode(read(spark, root, "documents"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document against a limit of 1024 tokens."""
    return token_counts.count_tokens(read(spark, root, "documents"), limit=1024)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = pii.with_spans(docs, pii.train(docs))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS))
    return found.select("doc_id", *[count_kind("spans", k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. A third of the ids is held out."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    net = language_id.learn(docs, ~held_out)
    return language_id.identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of equal text that stays."""
    docs = read(spark, root, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(read(spark, root, "documents"), least=100, most=2000)
