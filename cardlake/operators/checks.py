"""Declared-constraint checks, reported as violation rows.

Parquet enforces no constraints, so the store's declarations (not null, text
width, foreign keys, unique keys) become scans that report offending rows.
Each per-row rule is evaluated in a single pass over a table: the failing
column names are collected into an array per row and exploded, so a table is
read once however many columns are checked, and rows without any failure are
skipped early. Transaction re-sent copies give one violation: duplicates are
removed from the (small) violation rows, not from the whole log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.operators.ledger import distinct_transactions, money

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
FOREIGN_KEY = "foreign_key"
UNIQUE = "unique"
UNKNOWN_CARD = "unknown_card"
AMBIGUOUS_CARD = "ambiguous_card"

# Unique keys of the stored tables and the log.
UNIQUE_KEYS = {
    "people": ["customer_id", "id_code"],
    "cards": ["card_id", "card_no"],
    "transactions": ["transaction_id"],
}


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def null_violations(df: DataFrame, dataset: str) -> DataFrame:
    cols = S.REQUIRED[dataset]
    key = S.ROW_KEY[dataset]
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    out = (df.where(_any([F.col(c).isNull() for c in cols]))
           .select(F.col(key).cast("string").alias("row_key"), F.explode(failing).alias("column_name"))
           .select(F.lit(dataset).alias("dataset"), "row_key", "column_name",
                   F.lit(NOT_NULL).alias("rule")))
    return out.distinct() if dataset == "transactions" else out


def length_violations(df: DataFrame, dataset: str) -> DataFrame:
    widths = S.WIDTHS[dataset]
    key = S.ROW_KEY[dataset]
    too_long = [F.char_length(F.col(c)) > w for c, w in widths.items()]
    failing = F.array_compact(F.array(*[
        F.when(F.char_length(F.col(c)) > w,
               F.struct(F.lit(c).alias("column_name"),
                        F.char_length(F.col(c)).cast("int").alias("length")))
        for c, w in widths.items()]))
    out = (df.where(_any(too_long))
           .select(F.col(key).cast("string").alias("row_key"), F.explode(failing).alias("v"))
           .select(F.lit(dataset).alias("dataset"), "row_key", "v.column_name", "v.length",
                   F.lit(MAX_LENGTH).alias("rule")))
    return out.distinct() if dataset == "transactions" else out


def row_violations(df: DataFrame, dataset: str) -> DataFrame:
    """Not-null and width violations of one table in a single pass:
    (dataset, row_key, rule, column_name)."""
    key = S.ROW_KEY[dataset]
    nulls = [F.when(F.col(c).isNull(), F.struct(F.lit(NOT_NULL).alias("rule"),
                                                F.lit(c).alias("column_name")))
             for c in S.REQUIRED[dataset]]
    longs = [F.when(F.char_length(F.col(c)) > w, F.struct(F.lit(MAX_LENGTH).alias("rule"),
                                                          F.lit(c).alias("column_name")))
             for c, w in S.WIDTHS[dataset].items()]
    failing = F.array_compact(F.array(*nulls, *longs))
    any_fail = _any([F.col(c).isNull() for c in S.REQUIRED[dataset]]
                    + [F.char_length(F.col(c)) > w for c, w in S.WIDTHS[dataset].items()])
    out = (df.where(any_fail)
           .select(F.col(key).cast("string").alias("row_key"), F.explode(failing).alias("v"))
           .select(F.lit(dataset).alias("dataset"), "row_key", "v.rule", "v.column_name"))
    return out.distinct() if dataset == "transactions" else out


def check_not_null(people: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Every null in a column declared not null, one row per (row, column)."""
    return (null_violations(people, "people")
            .unionByName(null_violations(cards, "cards"))
            .unionByName(null_violations(txns, "transactions")))


def check_max_length(people: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Every text value longer than its declared width, with its length."""
    return (length_violations(people, "people")
            .unionByName(length_violations(cards, "cards"))
            .unionByName(length_violations(txns, "transactions")))


def check_foreign_keys(people: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Cards whose holder is not a stored person; transactions (once per id)
    whose card number is not a stored card. Null references are skipped."""
    holders = people.select(F.col("customer_id").alias("holder_id"))
    bad_cards = (cards.select("card_id", "holder_id").where(F.col("holder_id").isNotNull())
                 .join(holders, "holder_id", "left_anti")
                 .select(F.lit("cards").alias("dataset"), F.col("card_id").alias("row_key"),
                         F.lit("holder_id").alias("column_name")))
    known = cards.select("card_no").where(F.col("card_no").isNotNull()).distinct()
    bad_txns = (txns.select("transaction_id", "card_no").where(F.col("card_no").isNotNull())
                .join(known, "card_no", "left_anti")
                .select(F.lit("transactions").alias("dataset"),
                        F.col("transaction_id").alias("row_key"),
                        F.lit("card_no").alias("column_name"))
                .distinct())
    return bad_cards.unionByName(bad_txns).withColumn("rule", F.lit(FOREIGN_KEY))


def repeated_values(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Non-null values of each column that more than one row carries.

    All columns are counted in one pass, as pairs of column and value. Every
    task counts its own pairs before the shuffle, so a value that a large share
    of all rows carries is no burden.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(dataset).alias("dataset"), "column_name", "value", "n_rows"))


def check_unique(people: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Repeated values of every unique key, re-sent copies included."""
    tables = {"people": people, "cards": cards, "transactions": txns}
    return reduce(DataFrame.unionByName, [repeated_values(tables[ds], ds, cols) for ds, cols in UNIQUE_KEYS.items()])


def stored_conflicts(batch: DataFrame, stored: DataFrame, dataset: str, column: str) -> DataFrame:
    """Values of ``column`` in an incoming batch that are already stored,
    with the number of distinct batch rows carrying each.

    The batch side is grouped first (it is small); the stored side is only
    scanned for the key column and joined against those groups, and matches
    are collapsed again, so stored repeats do not multiply the result.
    """
    counts = (batch.distinct()
              .select(F.col(column).cast("string").alias("value"))
              .where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")))
    keys = stored.select(F.col(column).cast("string").alias("value"))
    return (keys.join(counts, "value")
            .groupBy("value").agg(F.max("n_rows").alias("n_rows"))
            .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"),
                    "value", "n_rows"))


def check_key_conflicts(people: DataFrame, cards: DataFrame,
                        new_people: DataFrame, new_cards: DataFrame) -> DataFrame:
    """Unique-key values of the incoming batches that are already stored."""
    return (stored_conflicts(new_people, people, "new_people", "customer_id")
            .unionByName(stored_conflicts(new_people, people, "new_people", "id_code"))
            .unionByName(stored_conflicts(new_cards, cards, "new_cards", "card_id"))
            .unionByName(stored_conflicts(new_cards, cards, "new_cards", "card_no")))


def constraint_report(people: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """All four rules as one violations table: dataset, row_key, rule, column_name.
    For 'unique', row_key is the repeated value itself. Each table is read
    once for its per-row rules; foreign keys and repeated keys add one
    join and one aggregate."""
    cols = ["dataset", "row_key", "rule", "column_name"]
    rows = (row_violations(people, "people")
            .unionByName(row_violations(cards, "cards"))
            .unionByName(row_violations(txns, "transactions")))
    fk = check_foreign_keys(people, cards, txns).select(*cols)
    un = (check_unique(people, cards, txns)
          .select("dataset", F.col("value").alias("row_key"), F.lit(UNIQUE).alias("rule"),
                  "column_name"))
    return rows.unionByName(fk).unionByName(un)


def judge_transactions(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """The log (once per transaction) with the first ``rule`` each row breaks:
    not_null, max_length, unknown_card, ambiguous_card; null for clean rows.

    A caller that needs both kinds writes the judged rows once and splits
    them from there, so the log is read and joined once."""
    t = distinct_transactions(txns, S.TXN_COLUMNS)
    counts = (cards.where(F.col("card_no").isNotNull())
              .groupBy("card_no").agg(F.count(F.lit(1)).alias("n_cards")))
    rule = (F.when(F.col("transaction_id").isNull() | F.col("card_no").isNull()
                   | F.col("transaction_time").isNull(), F.lit(NOT_NULL))
            .when((F.char_length("card_no") > S.WIDTHS["transactions"]["card_no"])
                  | (F.char_length("comment") > S.WIDTHS["transactions"]["comment"]),
                  F.lit(MAX_LENGTH))
            .when(F.col("n_cards").isNull(), F.lit(UNKNOWN_CARD))
            .when(F.col("n_cards") > 1, F.lit(AMBIGUOUS_CARD)))
    return (t.join(counts, "card_no", "left")
            .select("transaction_id", "card_no", "transaction_time", "comment",
                    money("value").alias("value"), rule.alias("rule")))
