"""Copies of the lakes that can be given away.

Card numbers and holders are replaced by keyed tokens (HMAC-SHA256), so equal
numbers still join and nobody can try out numbers without the secret. The
digest is written in letters only: no token can contain a number. Comments
hold names and are left out, and so are card ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas as S
from cardlake.operators.ledger import distinct_transactions, money
from cardlake.operators.transforms import with_card_day, with_transaction_day
from cardlake.sources.lake import read_lake, write_lake

BLOCK = 64  # bytes of a SHA-256 block
LEAST_SECRET = 16  # bytes

SHARED_CARDS = T.StructType([
    T.StructField("card_token", T.StringType()), T.StructField("holder_token", T.StringType()),
    *[f for f in S.CARDS_LAKE.fields if f.name not in ("card_id", "holder_id", "card_no")]])
SHARED_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("card_token", T.StringType()),
    *[f for f in S.TRANSACTIONS_LAKE.fields if f.name in ("transaction_time", "value", S.TXN_DAY)]])


class Tokens:
    """Keyed tokens for one secret.

    The key reaches the executors as a one-row table and not as a literal, so
    that no plan description or event log shows it."""

    def __init__(self, spark: SparkSession, secret: str):
        key = secret.encode()
        if not LEAST_SECRET <= len(key) <= BLOCK:
            raise ValueError(f"the secret must have {LEAST_SECRET} to {BLOCK} bytes")
        key = key.ljust(BLOCK, b"\0")
        pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
        self.pads = spark.createDataFrame(pads, "inner binary, outer binary")

    def of(self, kind: str, c: str) -> Column:
        """The token of a text; texts of another ``kind`` never share it."""
        inner, outer = self.pads.select("inner").scalar(), self.pads.select("outer").scalar()
        text = F.concat(F.lit(f"{kind}:"), F.col(c)).cast("binary")
        digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
        return F.translate(digest, "0123456789", "ghijklmnop")


def share_lakes(cards: DataFrame, txns: DataFrame, secret: str, cards_path: str, transactions_path: str) -> None:
    """Write the card copy by creation day and the transaction copy, one row
    per transaction, by transaction day."""
    tokens = Tokens(cards.sparkSession, secret)
    shared = with_card_day(cards).select(
        tokens.of("card", "card_no").alias("card_token"), tokens.of("holder", "holder_id").alias("holder_token"),
        "currency", money("amount").alias("amount"), "valid_until", "created_on", "last_used_on", S.CARD_DAY)
    write_lake(shared, cards_path, S.CARD_DAY, sort_cols=["created_on"])
    t = distinct_transactions(txns, ["transaction_id", "card_no", "transaction_time", "value"])
    shared = with_transaction_day(t).select("transaction_id", tokens.of("card", "card_no").alias("card_token"),
                                            "transaction_time", money("value").alias("value"), S.TXN_DAY)
    write_lake(shared, transactions_path, S.TXN_DAY, sort_cols=["transaction_time"])


def shared_transactions(spark: SparkSession, cards_path: str, transactions_path: str) -> DataFrame:
    """The shared transactions, each with the number of cards that have its
    token, and the currency where that is one card."""
    cards = (read_lake(spark, cards_path, SHARED_CARDS, S.CARD_DAY).groupBy("card_token")
             .agg(F.count(F.lit(1)).alias("n"), F.max("currency").alias("only")))
    return (read_lake(spark, transactions_path, SHARED_TRANSACTIONS, S.TXN_DAY)
            .join(cards, "card_token", "left")
            .select("transaction_id", "card_token", "transaction_time", "value",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_cards"),
                    F.when(F.col("n") == 1, F.col("only")).alias("currency")))
