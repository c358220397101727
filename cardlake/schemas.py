"""Declared schemas of the card store, the transaction log, the lake and the
state tables, with the declared text widths and required columns.

Amounts are carried as ``decimal(28,2)`` rather than floating point so that
sums stay exact; sums widen to ``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(28, 2)
MONEY_SUM = T.DecimalType(38, 2)

PEOPLE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("id_code", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("second_name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birth_date", T.TimestampNTZType()),
])

# Cards as stored in the source: the balance is a double there.
CARDS_SOURCE = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("holder_id", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("valid_until", T.TimestampNTZType()),
    T.StructField("created_on", T.TimestampNTZType()),
    T.StructField("last_used_on", T.TimestampNTZType()),
])

# Transaction log as stored in the source, with the batch commit time.
TXNS_SOURCE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("comment", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MARKERS_SOURCE = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

# Export column lists, in declared order.
CARD_COLUMNS = ["card_id", "holder_id", "card_no", "currency", "amount",
                "valid_until", "created_on", "last_used_on"]
TXN_COLUMNS = ["transaction_id", "card_no", "transaction_time", "comment", "value"]
PEOPLE_COLUMNS = [f.name for f in PEOPLE.fields]

CARDS = T.StructType([
    f if f.name != "amount" else T.StructField("amount", MONEY) for f in CARDS_SOURCE.fields
])
TRANSACTIONS = T.StructType([
    f if f.name != "value" else T.StructField("value", MONEY)
    for f in TXNS_SOURCE.fields if f.name != "loaded_at"
])

TXN_DAY = "partition_date"
CARD_DAY = "created_date"

TRANSACTIONS_LAKE = T.StructType(TRANSACTIONS.fields + [T.StructField(TXN_DAY, T.StringType())])
CARDS_LAKE = T.StructType(CARDS.fields + [T.StructField(CARD_DAY, T.StringType())])

# Typed marker table written by the jobs (append-only; highest run_id wins).
MARKERS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("marker", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
])

VIOLATIONS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
])

# Outputs of the streaming jobs.
LATE_ROWS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("delay_seconds", T.LongType()),
    T.StructField(TXN_DAY, T.StringType()),
])
QUARANTINE = T.StructType(TRANSACTIONS.fields + [T.StructField("rule", T.StringType())])
DAILY_TOTALS = T.StructType([
    T.StructField(TXN_DAY, T.StringType()),
    T.StructField("n_transactions", T.LongType()),
    T.StructField("net_value", MONEY_SUM),
    T.StructField("n_null_value", T.LongType()),
])
STREAM_MARKS = T.StructType([
    T.StructField("max_transaction_time", T.TimestampNTZType()),
    T.StructField("max_loaded_at", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()),
])
BALANCES = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", MONEY_SUM),
    T.StructField("n_posted", T.LongType()),
    T.StructField("last_used_on", T.TimestampNTZType()),
])
# What one micro-batch posted to a card.
POSTINGS = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("posted", MONEY_SUM),
    T.StructField("n_posted", T.LongType()),
    T.StructField("last_used_on", T.TimestampNTZType()),
])

# Declared text widths in characters (code points).
WIDTHS = {
    "people": {"customer_id": 90, "name": 90, "second_name": 90, "surname": 30,
               "language": 90, "city": 90, "phone": 90},
    "cards": {"card_id": 90, "holder_id": 90, "card_no": 30, "currency": 30},
    "transactions": {"transaction_id": 90, "card_no": 30, "comment": 256},
}

# Columns declared NOT NULL.
REQUIRED = {
    "people": ["customer_id", "id_code", "name", "surname", "language", "city", "phone",
               "birth_date"],
    "cards": ["card_id", "holder_id", "card_no", "currency", "amount", "valid_until",
              "created_on"],
    "transactions": ["transaction_id", "card_no", "transaction_time"],
}

# First column of each dataset: the row key used in violation reports.
ROW_KEY = {"people": "customer_id", "cards": "card_id", "transactions": "transaction_id"}

# Marker names written by the producer jobs.
MAX_TRANSACTION_TIME = "max_transaction_time"
MAX_CREATED_ON = "max_created_on"
LAST_SESSION = "last_session"
