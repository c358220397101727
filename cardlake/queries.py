"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the stored tables
(``people``, ``cards``, ``txns``, ``new_people``, ``new_cards``, ``markers``,
each as ``<name>.parquet``) and returns a DataFrame. Jobs that write (lakes,
markers, stores, streams) write into a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.

The standard parameters of the scheduled runs are module constants.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas as S
from cardlake.functions.time import parse_marker
from cardlake.operators import approx, batches, checks, generate, ledger, markers, screening, statements, transforms
from cardlake.plans import audit, catch_up, export, incremental, jobs, maintenance, mixed_lake, recovery, schedule, sharing
from cardlake.session import apply_runtime_conf, run_folder
from cardlake.sources import lake, tables
from cardlake.sources.tables import conform_cards, conform_transactions
from cardlake.streaming import jobs as stream_jobs
from cardlake.streaming import live, sinks, state
from cardlake.streaming import sources as stream_sources

# Standard run parameters.
AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0)
TRANSACTION_MARKER = "2024-01-24 12:00:00.500000"
CARD_MARKER = "2023-12-24 12:00:00.500000"
FIRST_DAY = "2024-01-24"
LAST_DAY = "2024-01-31"
REPLACE_FROM = dt.datetime(2024, 1, 24, 12, 0, 0)
LOOKBACK = dt.timedelta(days=1)
FIRST_EXPORT = dt.datetime(2024, 1, 1, 0, 20, 0)
LAST_EXPORT = dt.datetime(2024, 1, 31, 23, 20, 0)


def _prep(spark: SparkSession) -> None:
    apply_runtime_conf(spark)


def _txns(spark, root):
    return tables.read_txns_source(spark, root)


def _cards(spark, root):
    return tables.read_cards_source(spark, root)


def _people(spark, root):
    return tables.read_people(spark, root)


# ---- reads -----------------------------------------------------------------

def read_transactions_typed(spark: SparkSession, root: str) -> DataFrame:
    """The whole transaction source in the declared export schema."""
    _prep(spark)
    return tables.read_transactions(spark, root)


def read_cards_typed(spark: SparkSession, root: str) -> DataFrame:
    """The whole card store in the declared card schema."""
    _prep(spark)
    return tables.read_cards(spark, root)


def read_people_typed(spark: SparkSession, root: str) -> DataFrame:
    """The whole people store with its declared schema."""
    _prep(spark)
    return tables.read_people(spark, root)


# ---- selections --------------------------------------------------------------

def transactions_since(spark: SparkSession, root: str) -> DataFrame:
    """Transactions at or after the standard marker floored to the second."""
    _prep(spark)
    t = transforms.since_marker(_txns(spark, root), "transaction_time", TRANSACTION_MARKER)
    return conform_transactions(t)


def cards_since(spark: SparkSession, root: str) -> DataFrame:
    """Cards created at or after the standard card marker floored to the second."""
    _prep(spark)
    return conform_cards(transforms.since_marker(_cards(spark, root), "created_on", CARD_MARKER))


def valid_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards still valid at the standard run time."""
    _prep(spark)
    return (transforms.valid_cards(_cards(spark, root), AS_OF)
            .select("card_id", "card_no", "holder_id", "valid_until"))


def card_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The incoming card batch with column defaults applied."""
    _prep(spark)
    return transforms.with_card_defaults(tables.read_cards_source(spark, root, "new_cards"))


# ---- lake writes -------------------------------------------------------------

def daily_net_value(spark: SparkSession, root: str) -> DataFrame:
    """Export since the standard marker (append), then rows and net value per
    day as they landed in the lake."""
    _prep(spark)
    path = run_folder(spark, "daily-net-value") + "/transactions"
    rows = transforms.with_transaction_day(conform_transactions(
        transforms.since_marker(_txns(spark, root), "transaction_time", TRANSACTION_MARKER)))
    lake.write_lake(rows, path, S.TXN_DAY, lake.APPEND, ["transaction_time"])
    back = lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY)
    return audit.daily_net_value(back)


def export_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One hourly transaction export into an empty lake, read back."""
    _prep(spark)
    path = run_folder(spark, "export-transactions") + "/transactions"
    export.export_transactions(_txns(spark, root), tables.read_markers_source(spark, root), path)
    return lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY)


def export_cards(spark: SparkSession, root: str) -> DataFrame:
    """One hourly card export into an empty lake, read back."""
    _prep(spark)
    path = run_folder(spark, "export-cards") + "/cards"
    export.export_cards(_cards(spark, root), tables.read_markers_source(spark, root), path)
    return lake.read_lake(spark, path, S.CARDS_LAKE, S.CARD_DAY)


def export_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled export (cards, then transactions) and its audit rows."""
    _prep(spark)
    base = run_folder(spark, "export-run")
    return export.export_run(_cards(spark, root), _txns(spark, root),
                             tables.read_markers_source(spark, root),
                             base + "/cards", base + "/transactions", base + "/audit")


def append_transactions_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction appended twice to an empty lake, read back."""
    _prep(spark)
    path = run_folder(spark, "append-lake") + "/transactions"
    rows = transforms.with_transaction_day(conform_transactions(_txns(spark, root)))
    lake.write_lake(rows, path, S.TXN_DAY, lake.APPEND, ["transaction_time"])
    lake.write_lake(rows, path, S.TXN_DAY, lake.APPEND, ["transaction_time"])
    return lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY)


def replace_lake_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction into a lake, then rows from mid-day 2024-01-24 in
    replace mode: only the days present in the new rows are rewritten."""
    _prep(spark)
    path = run_folder(spark, "replace-lake") + "/transactions"
    rows = transforms.with_transaction_day(conform_transactions(_txns(spark, root)))
    lake.write_lake(rows, path, S.TXN_DAY, lake.APPEND, ["transaction_time"])
    newer = transforms.since(rows, "transaction_time", REPLACE_FROM)
    lake.write_lake(newer, path, S.TXN_DAY, lake.REPLACE, ["transaction_time"])
    return lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY)


def incremental_export_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rerunnable transaction export: a first run and an immediate rerun."""
    _prep(spark)
    base = run_folder(spark, "incremental-transactions")
    txns = _txns(spark, root)
    for _ in range(2):
        incremental.incremental_export_transactions(txns, base + "/lake", base + "/state", LOOKBACK)
    return lake.read_lake(spark, base + "/lake", S.TRANSACTIONS_LAKE, S.TXN_DAY)


def incremental_export_cards(spark: SparkSession, root: str) -> DataFrame:
    """Rerunnable card export: a first run and an immediate rerun."""
    _prep(spark)
    base = run_folder(spark, "incremental-cards")
    cards = _cards(spark, root)
    for _ in range(2):
        incremental.incremental_export_cards(cards, base + "/lake", base + "/state", LOOKBACK)
    return lake.read_lake(spark, base + "/lake", S.CARDS_LAKE, S.CARD_DAY)


def read_lake_days(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake with the incremental export, then read one day range
    back, listing only those day folders."""
    _prep(spark)
    base = run_folder(spark, "read-lake-days")
    incremental.incremental_export_transactions(_txns(spark, root), base + "/lake",
                                                base + "/state", LOOKBACK)
    return lake.read_lake(spark, base + "/lake", S.TRANSACTIONS_LAKE, S.TXN_DAY,
                          FIRST_DAY, LAST_DAY)


def backfill_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Build a lake with the marker-driven export (which skips late rows),
    backfill a day range from the source, and read that range back."""
    _prep(spark)
    path = run_folder(spark, "backfill") + "/transactions"
    txns = _txns(spark, root)
    export.export_transactions(txns, tables.read_markers_source(spark, root), path)
    incremental.backfill_transactions(txns, path, FIRST_DAY, LAST_DAY)
    return lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY, FIRST_DAY, LAST_DAY)


# ---- ledger ------------------------------------------------------------------

def postable_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that may be posted at the standard run time."""
    _prep(spark)
    return ledger.postable(_txns(spark, root), _cards(spark, root), AS_OF)


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions posting refuses, with the first reason."""
    _prep(spark)
    return ledger.rejected(_txns(spark, root), _cards(spark, root), AS_OF)


def post_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The full next card snapshot after posting everything at the run time."""
    _prep(spark)
    return ledger.post(_cards(spark, root), _txns(spark, root), AS_OF)


def card_balance_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The balance updates of a full posting, merged into a new card
    snapshot by card_id; returns the updates."""
    _prep(spark)
    cards = _cards(spark, root)
    updates = ledger.balance_updates(cards, _txns(spark, root), AS_OF)
    path = run_folder(spark, "balance-upsert")
    updates.write.parquet(path + "/updates")
    written = spark.read.parquet(path + "/updates")
    ledger.apply_balance_updates(cards, written).write.parquet(path + "/cards")
    return written.select("card_id", "amount", "last_used_on")


def net_value_per_card(spark: SparkSession, root: str) -> DataFrame:
    """Net movement and transaction counts per card number."""
    _prep(spark)
    return ledger.net_by_card(_txns(spark, root))


def balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose stored amount differs from the sum of their logged values."""
    _prep(spark)
    return ledger.balance_drift(_cards(spark, root), _txns(spark, root))


def card_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each card with its transactions, flat."""
    _prep(spark)
    return ledger.card_transactions(_cards(spark, root), _txns(spark, root))


def person_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each person with the sorted list of their card ids."""
    _prep(spark)
    return ledger.person_cards(_people(spark, root), _cards(spark, root))


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction with the number of copies that arrived."""
    _prep(spark)
    d = ledger.dedup_with_copies(_txns(spark, root).select(*S.TXNS_SOURCE.fieldNames()))
    return d.select("transaction_id", "card_no", "transaction_time", "comment",
                    ledger.money("value").alias("value"), "loaded_at", "n_copies")


# ---- checks ------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in required columns across people, cards and transactions."""
    _prep(spark)
    return checks.check_not_null(_people(spark, root), _cards(spark, root), _txns(spark, root))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared width."""
    _prep(spark)
    return checks.check_max_length(_people(spark, root), _cards(spark, root), _txns(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cards without a stored holder, transactions without a stored card."""
    _prep(spark)
    return checks.check_foreign_keys(_people(spark, root), _cards(spark, root),
                                     _txns(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the unique keys."""
    _prep(spark)
    return checks.check_unique(_people(spark, root), _cards(spark, root), _txns(spark, root))


def check_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Incoming batch keys that are already stored."""
    _prep(spark)
    return checks.check_key_conflicts(_people(spark, root), _cards(spark, root),
                                      tables.read_people(spark, root, "new_people"),
                                      tables.read_cards_source(spark, root, "new_cards"))


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """All declared-constraint violations, written as a violations table."""
    _prep(spark)
    path = run_folder(spark, "constraint-report") + "/violations"
    checks.constraint_report(_people(spark, root), _cards(spark, root),
                             _txns(spark, root)).write.parquet(path)
    return spark.read.schema(S.VIOLATIONS).parquet(path)


def quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Validated load: clean transactions to the lake once each, bad ones to
    a quarantine table with their first broken rule; returns the quarantine."""
    _prep(spark)
    base = run_folder(spark, "quarantine")
    checks.judge_transactions(_txns(spark, root), _cards(spark, root)).write.parquet(base + "/judged")
    judged = spark.read.schema(S.QUARANTINE).parquet(base + "/judged")
    judged.where(F.col("rule").isNotNull()).write.parquet(base + "/quarantine")
    clean = judged.where(F.col("rule").isNull()).drop("rule")
    lake.write_lake(transforms.with_transaction_day(clean), base + "/lake", S.TXN_DAY,
                    lake.APPEND, ["transaction_time"])
    return spark.read.parquet(base + "/quarantine")


# ---- markers and batches -----------------------------------------------------

def marker_resume(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every stored marker, parsed and floored."""
    _prep(spark)
    return markers.current_entries(tables.read_markers_source(spark, root)).select(
        "name", "entry_id", "run_id", "value", "marker", "bound")


def marker_advance(spark: SparkSession, root: str) -> DataFrame:
    """Record the latest batch's marker (its earliest transaction time) in
    an append-only marker table; returns the appended rows."""
    _prep(spark)
    txns = _txns(spark, root)
    stored = tables.read_markers_source(spark, root)
    latest = batches.latest_batch_time(txns)
    start = None if latest is None else batches.batch_start(batches.batch_rows(txns, latest))
    path = run_folder(spark, "marker-advance") + "/markers"
    markers.advance_marker(stored, S.MAX_TRANSACTION_TIME, start, latest or AS_OF, path)
    appended = markers.read_markers(spark, path)
    return appended.select("name", F.col("value").alias("v"), "run_id", "entry_id").select(
        "name", parse_marker(F.col("v")).alias("marker"), F.col("v").alias("value"),
        "run_id", "entry_id")


def card_batch_marker(spark: SparkSession, root: str) -> DataFrame:
    """Start time and size of the incoming card batch."""
    _prep(spark)
    return batches.card_batch_marker(tables.read_cards_source(spark, root, "new_cards"))


def transaction_batch_marker(spark: SparkSession, root: str) -> DataFrame:
    """The earliest transaction of the latest committed batch."""
    _prep(spark)
    return batches.transaction_batch_marker(_txns(spark, root))


def run_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size and time range of every committed batch."""
    _prep(spark)
    return batches.run_batch_sizes(_txns(spark, root))


def transactions_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction in time order with its 1-based position."""
    _prep(spark)
    return batches.transactions_by_time(_txns(spark, root))


# ---- monitoring and audits ---------------------------------------------------

def approx_active_cards_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cards used per day."""
    _prep(spark)
    return approx.active_cards_per_day(_txns(spark, root))


def approx_top_cards(spark: SparkSession, root: str) -> DataFrame:
    """The 20 card numbers with the most transactions."""
    _prep(spark)
    return approx.top_cards(_txns(spark, root), 20)


def export_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many hourly marker exports included each transaction."""
    _prep(spark)
    return audit.export_coverage(_txns(spark, root), tables.read_markers_source(spark, root),
                                 FIRST_EXPORT, LAST_EXPORT)


def lake_source_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly export twice with an unchanged marker (the append
    lake then holds repeats, and misses every late row before the marker)
    and reconcile that lake with the log per day."""
    _prep(spark)
    path = run_folder(spark, "reconcile") + "/transactions"
    txns = _txns(spark, root)
    stored = tables.read_markers_source(spark, root)
    export.export_transactions(txns, stored, path)
    export.export_transactions(txns, stored, path)
    return audit.reconcile(lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY), txns)


# ---- streams -----------------------------------------------------------------

def stream_export_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log into the day-partitioned lake from a checkpoint."""
    _prep(spark)
    base = run_folder(spark, "stream-export")
    stream_jobs.export_stream(stream_sources.txns_stream(spark, root), base + "/lake",
                              base + "/checkpoint")
    return lake.read_lake(spark, base + "/lake", S.TRANSACTIONS_LAKE, S.TXN_DAY)


def stream_export_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streamed export writing each transaction id once."""
    _prep(spark)
    base = run_folder(spark, "stream-export-dedup")
    stream_jobs.export_once_stream(stream_sources.txns_stream(spark, root), base + "/lake",
                                   base + "/checkpoint")
    return lake.read_lake(spark, base + "/lake", S.TRANSACTIONS_LAKE, S.TXN_DAY)


def stream_export_new_cards(spark: SparkSession, root: str) -> DataFrame:
    """Stream the incoming card batch into the card lake with defaults."""
    _prep(spark)
    base = run_folder(spark, "stream-new-cards")
    stream_jobs.export_new_cards_stream(stream_sources.cards_stream(spark, root, "new_cards"),
                                        base + "/lake", base + "/checkpoint")
    return lake.read_lake(spark, base + "/lake", S.CARDS_LAKE, S.CARD_DAY)


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Side output of rows committed more than a day after they happened."""
    _prep(spark)
    base = run_folder(spark, "stream-late")
    stream_jobs.late_rows_stream(stream_sources.txns_stream(spark, root), base + "/late",
                                 base + "/checkpoint", LOOKBACK)
    return lake.read_lake(spark, base + "/late", S.LATE_ROWS, S.TXN_DAY)


def stream_postable_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stream that may be posted at the standard run time."""
    _prep(spark)
    base = run_folder(spark, "stream-postable")
    paths = stream_jobs.prepare_card_tables(_cards(spark, root), base, AS_OF, ("postable",))
    stream_jobs.postable_stream(stream_sources.txns_stream(spark, root), paths["postable"],
                                base + "/postable", base + "/checkpoint")
    return sinks.read_batches(spark, base + "/postable", S.TRANSACTIONS).drop(sinks.BATCH_COL)


def stream_quarantine_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Stream routing: orphan card numbers to a quarantine, the rest to the lake."""
    _prep(spark)
    base = run_folder(spark, "stream-orphans")
    paths = stream_jobs.prepare_card_tables(_cards(spark, root), base, None, ("known",))
    stream_jobs.quarantine_orphans_stream(stream_sources.txns_stream(spark, root),
                                          paths["known"], base + "/lake",
                                          base + "/quarantine", base + "/checkpoint")
    return sinks.read_batches(spark, base + "/quarantine", S.QUARANTINE).drop(sinks.BATCH_COL)


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running per-day totals of the stream, once per transaction."""
    _prep(spark)
    base = run_folder(spark, "stream-daily")
    stream_jobs.daily_totals_stream(stream_sources.txns_stream(spark, root), base + "/updates",
                                    base + "/checkpoint")
    return state.current_daily_totals(spark, base + "/checkpoint")


def stream_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest event and commit times and rows read by the stream."""
    _prep(spark)
    base = run_folder(spark, "stream-marks")
    stream_jobs.high_water_mark_stream(stream_sources.txns_stream(spark, root),
                                       base + "/updates", base + "/checkpoint")
    return state.current_marks(spark, base + "/checkpoint")


def stream_balances(spark: SparkSession, root: str) -> DataFrame:
    """Card balances kept current from the stream at a fixed run time."""
    _prep(spark)
    base = run_folder(spark, "stream-balances")
    paths = stream_jobs.prepare_card_tables(_cards(spark, root), base, AS_OF,
                                            ("postable", "opening"))
    stream_jobs.fixed_time_balances_stream(stream_sources.txns_stream(spark, root),
                                           paths["postable"], paths["opening"],
                                           base + "/updates", base + "/checkpoint", AS_OF)
    return state.current_balances(spark, base + "/checkpoint", paths["postable"], paths["opening"], AS_OF)


def replay_postings(spark: SparkSession, root: str) -> DataFrame:
    """Replay every committed batch in commit order, each posted at its own
    commit time, with balances carried in the stream's state."""
    _prep(spark)
    base = run_folder(spark, "replay-postings")
    paths = stream_jobs.prepare_card_tables(_cards(spark, root), base, None)
    stream_jobs.balances_stream(stream_sources.txns_stream(spark, root), paths["unique"],
                                base + "/postings", base + "/checkpoint")
    return stream_jobs.posted_balances(sinks.read_batches(spark, base + "/postings", S.POSTINGS),
                                       spark.read.parquet(paths["opening"]))


# ---- producer runs -----------------------------------------------------------

SEED = 42
ROUNDS = 5
PEOPLE_PER_ROUND = 10
TRANSACT_SINCE = dt.datetime(2024, 1, 31, 23, 30, 0)
MAX_VALUE = 1_000_000


def issue_cards(spark: SparkSession, root: str) -> DataFrame:
    """Issue a card with probability 1/2 to every stored person."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "issue-cards"))
    return jobs.issue_cards_run(_people(spark, root), _cards(spark, root),
                                tables.read_markers_source(spark, root), store, SEED, AS_OF)


def onboarding_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Five hourly onboarding runs of ten people each, with checks after each."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "onboarding-rounds"))
    return jobs.onboarding_rounds(_people(spark, root), _cards(spark, root),
                                  tables.read_markers_source(spark, root), store,
                                  ROUNDS, PEOPLE_PER_ROUND, SEED, AS_OF)


def onboard_batch(spark: SparkSession, root: str) -> DataFrame:
    """Validate and insert the incoming people and card batches."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "onboard-batch"))
    return jobs.onboard_batch(_people(spark, root), _cards(spark, root),
                              tables.read_people(spark, root, "new_people"),
                              tables.read_cards_source(spark, root, "new_cards"),
                              tables.read_markers_source(spark, root), store, AS_OF)


def post_transaction_batch(spark: SparkSession, root: str) -> DataFrame:
    """Post the latest committed batch at its commit time."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "post-batch"))
    return jobs.post_transaction_batch(_cards(spark, root), _txns(spark, root),
                                       tables.read_markers_source(spark, root), store)


def transact_batch(spark: SparkSession, root: str) -> DataFrame:
    """Generate and post the half-hour transaction run before the run time."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "transact-batch"))
    return jobs.transact_batch(_cards(spark, root), tables.read_markers_source(spark, root),
                               store, SEED, TRANSACT_SINCE, AS_OF, MAX_VALUE)


def generate_people(spark: SparkSession, root: str) -> DataFrame:
    """One onboarding run's new people: fresh ids and codes no stored person
    holds, seeded and independent of the cluster layout."""
    _prep(spark)
    return generate.generate_people(_people(spark, root), PEOPLE_PER_ROUND, SEED, AS_OF)


def export_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly marker export over the month: its bound, the log rows
    committed by then and the rows it appended to the lake."""
    _prep(spark)
    return audit.export_history(_txns(spark, root), tables.read_markers_source(spark, root),
                                FIRST_EXPORT, LAST_EXPORT)


def card_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Each card's balance after every committed batch that posted to it."""
    _prep(spark)
    return ledger.balance_history(_cards(spark, root), _txns(spark, root))


def overdraft_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each card was overdrawn, since posting never checks for it."""
    _prep(spark)
    return ledger.overdraft_periods(_cards(spark, root), _txns(spark, root))


BALANCE_AT = dt.datetime(2024, 1, 15, 0, 0, 0)


def card_balance_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every card's balance at mid-month, from the batches committed by then."""
    _prep(spark)
    return ledger.balance_as_of(_cards(spark, root), _txns(spark, root), BALANCE_AT)


# ---- reports and lake upkeep -------------------------------------------------

CARDS_EXPORTED_TO = dt.datetime(2024, 1, 31, 23, 0, 0)
SWITCH = dt.datetime(2024, 1, 16, 0, 0, 0)
REBUILT_DAYS = ("2024-01-14", "2024-01-17")
FIRST_RUN = dt.datetime(2024, 2, 1, 1, 0, 0)
HOURS = 3
SECRET_SETTING = "spark.cardlake.secret"


def currency_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily turnover per currency, taken from the card."""
    _prep(spark)
    return statements.currency_turnover(_cards(spark, root), _txns(spark, root))


def holder_statements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statements per card holder and currency."""
    _prep(spark)
    return statements.holder_statements(_people(spark, root), _cards(spark, root), _txns(spark, root))


def compact_transaction_lake(spark: SparkSession, root: str) -> DataFrame:
    """Append the log to a lake one commit day at a time, merge the small
    files that this leaves, and report each day before and after."""
    _prep(spark)
    base = run_folder(spark, "compact-lake")
    path, txns = base + "/transactions", _txns(spark, root)
    loaded = txns.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day")
    for row in loaded.collect():
        day = txns.where(F.col("loaded_at").isNull()) if row["day"] is None else transforms.between_days(
            txns, "loaded_at", str(row["day"]), str(row["day"]))
        lake.write_lake(transforms.with_transaction_day(conform_transactions(day)), path, S.TXN_DAY,
                        lake.APPEND, ["transaction_time"])
    maintenance.day_files(spark, path, S.TXN_DAY).write.parquet(base + "/before")
    maintenance.compact_lake(spark, path, S.TXN_DAY, S.TRANSACTIONS_LAKE, "transaction_time")
    totals = audit.daily_net_value(lake.read_lake(spark, path, S.TRANSACTIONS_LAKE, S.TXN_DAY))
    before = spark.read.parquet(base + "/before").select(F.col("day").alias(S.TXN_DAY),
                                                         F.col("files").alias("files_before"))
    after = maintenance.day_files(spark, path, S.TXN_DAY).select(F.col("day").alias(S.TXN_DAY),
                                                                 F.col("files").alias("files_after"))
    return (totals.withColumnRenamed("n_transactions", "n_rows")
            .join(before, S.TXN_DAY).join(after, S.TXN_DAY))


def refresh_card_lake(spark: SparkSession, root: str) -> DataFrame:
    """Cards exported when they were new, then brought level with the store."""
    _prep(spark)
    base = run_folder(spark, "refresh-cards")
    cards = _cards(spark, root)
    new = transforms.with_card_defaults(
        cards.where(F.col("created_on") < F.lit(CARDS_EXPORTED_TO).cast("timestamp_ntz"))
        .withColumn("amount", F.lit(0.0)))
    lake.write_lake(transforms.with_card_day(new), base + "/cards", S.CARD_DAY, lake.APPEND, ["created_on"])
    return maintenance.refresh_card_lake(cards, base + "/cards", base + "/report")


def pseudonymous_lake(spark: SparkSession, root: str) -> DataFrame:
    """Copies of both lakes without readable card numbers, holders or names.

    The secret comes from the session setting ``spark.cardlake.secret``; a
    session without it gets tokens of its own, which match no other run's."""
    _prep(spark)
    base = run_folder(spark, "shared-lakes")
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    sharing.share_lakes(_cards(spark, root), _txns(spark, root), secret, base + "/cards", base + "/transactions")
    return sharing.shared_transactions(spark, base + "/cards", base + "/transactions")


def switch_export_to_stream(spark: SparkSession, root: str) -> DataFrame:
    """Export by batches up to the switch, by a restarted stream from then on,
    rebuild the days around the switch, and read the whole lake."""
    _prep(spark)
    base = run_folder(spark, "switch-export")
    txns = _txns(spark, root)
    mixed_lake.export_before(txns, base + "/lake", SWITCH)
    for _ in range(2):
        mixed_lake.stream_after(stream_sources.txns_stream(spark, root), base + "/lake", base + "/checkpoint", SWITCH)
    mixed_lake.rebuild_days(txns, base + "/lake", *REBUILT_DAYS)
    return mixed_lake.read_mixed_lake(spark, base + "/lake")


def live_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One stream, stopped and started again, feeds the lake, the balances
    and the refused transactions; returns what each day received."""
    _prep(spark)
    base = run_folder(spark, "live-ledger")
    live.prepare_cards(_cards(spark, root), base + "/cards")
    for _ in range(2):
        live.live_ledger(stream_sources.txns_stream(spark, root), base + "/cards", base, base + "/checkpoint")
    return live.ledger_days(spark, base)


def scheduled_runs(spark: SparkSession, root: str) -> DataFrame:
    """Three hours of the scheduled jobs on one store."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "scheduled-runs"))
    return schedule.scheduled_runs(_people(spark, root), _cards(spark, root), _txns(spark, root),
                                   tables.read_markers_source(spark, root), store, FIRST_RUN, HOURS,
                                   PEOPLE_PER_ROUND, SEED)


def incoming_hour(spark: SparkSession, root: str) -> DataFrame:
    """The incoming batches onboarded, posted and exported, twice."""
    _prep(spark)
    store = jobs.Store(run_folder(spark, "incoming-hour"))
    return schedule.incoming_hour(_people(spark, root), _cards(spark, root), _txns(spark, root),
                                  tables.read_people(spark, root, "new_people"),
                                  tables.read_cards_source(spark, root, "new_cards"),
                                  tables.read_markers_source(spark, root), store, FIRST_RUN)


MISSED_DAY = "2024-01-20"


def catch_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """All batches posted and exported but those of one day, which an outage
    kept out; then these entered late."""
    _prep(spark)
    base = run_folder(spark, "catch-up")
    cards, txns, store = _cards(spark, root), _txns(spark, root), jobs.Store(base + "/store")
    on_time = txns.where(F.to_date("loaded_at") != F.lit(MISSED_DAY).cast("date"))
    catch_up.enter_batches(cards, on_time, store, AS_OF)
    catch_up.export_batches(on_time, base + "/lake")
    return catch_up.catch_up(cards, txns, store, base + "/lake", base + "/report", AS_OF)


FAULTY_DAYS = ("2024-01-15", "2024-01-15")


def undo_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches posted and exported, the faulty ones with those after them;
    then the faulty ones taken back from balances, transactions and lake."""
    _prep(spark)
    base = run_folder(spark, "undo-batches")
    cards, txns, store = _cards(spark, root), _txns(spark, root), jobs.Store(base + "/store")
    start = F.lit(FAULTY_DAYS[0]).cast("timestamp_ntz")
    catch_up.enter_batches(cards, txns.where(F.col("loaded_at") < start), store, dt.datetime.fromisoformat(FAULTY_DAYS[0]))
    catch_up.enter_batches(cards, txns.where(F.col("loaded_at") >= start), store, AS_OF)
    catch_up.export_batches(txns, base + "/lake")
    return recovery.undo_batches(cards, txns, store, base + "/lake", *FAULTY_DAYS)


def restore_store(spark: SparkSession, root: str) -> DataFrame:
    """Cards, balances and transactions rebuilt from what the last export left
    in the lakes."""
    _prep(spark)
    base = run_folder(spark, "restore-store")
    exported = F.lit(LAST_EXPORT).cast("timestamp_ntz")
    cards = conform_cards(_cards(spark, root).where(F.col("created_on") <= exported))
    lake.write_lake(transforms.with_card_day(cards), base + "/cards", S.CARD_DAY, sort_cols=["created_on"])
    catch_up.export_batches(_txns(spark, root).where(F.col("loaded_at") <= exported), base + "/transactions")
    return recovery.restore_store(spark, base + "/cards", base + "/transactions", jobs.Store(base + "/store"))


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions far larger than what their card had seen before."""
    _prep(spark)
    return screening.unusual_transactions(_txns(spark, root))
