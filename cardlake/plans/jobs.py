"""Producer runs: onboarding, transaction runs and their markers.

A *store* is a folder of append-only Parquet tables a run adds to:
``people``, ``cards``, ``transactions``, ``card_changes``, ``markers`` and
``quarantine/*``. Balances are not stored but added up: the opening amount plus
what every run posted to the card. So a run writes only the cards it touched,
and runs may come in any order. From time to time the changes so far are merged
into ``card_totals``, which bounds what a reader has to add up.

A run's transactions and changes count together, once the run is listed (see
``sources.current``). Data is always written before the marker that records it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas as S
from cardlake.functions.time import as_datetime
from cardlake.operators import checks
from cardlake.operators.batches import batch_rows, latest_batch_time
from cardlake.operators.generate import generate_people, generate_transactions, issue_cards
from cardlake.operators.ledger import balance_changes, distinct_transactions
from cardlake.operators.markers import (append_markers, current_marker, marker_rows, next_ids,
                                        read_markers)
from cardlake.operators.transforms import with_amount_default
from cardlake.session import all_cores
from cardlake.sources import current
from cardlake.sources.lake import path_exists
from cardlake.sources.tables import conform_cards, conform_transactions


RUN_COL = "run"

CHANGES = T.StructType([
    T.StructField("card_id", T.StringType()), T.StructField("card_no", T.StringType()),
    T.StructField("posted", S.MONEY_SUM), T.StructField("n_posted", T.LongType()),
    T.StructField("last_used_on", T.TimestampNTZType())])
# Stored transactions of many batches keep their commit times; others have none.
COMMITTED = T.StructType([*S.TRANSACTIONS.fields, T.StructField("loaded_at", T.TimestampNTZType())])
GENERATED, SEVERAL = "generated", "several"  # kinds of runs that did not post one batch
MERGES = "snapshot string, run string, write string"
MERGE_EVERY = 48  # runs whose changes are added up one by one until they are merged


def run_label(t: dt.datetime) -> str:
    """Partition label of a run, from its run time."""
    return t.strftime("%Y%m%dT%H%M%S%f")


@dataclass
class Store:
    """One store folder. Each run inserts into its own ``run=<label>``
    partition of a table (replaced whole if the run is retried), so a run
    can read back exactly the rows it added and the table is the union of
    all runs."""
    root: str

    @property
    def people(self) -> str:
        return f"{self.root}/people"

    @property
    def cards(self) -> str:
        return f"{self.root}/cards"

    @property
    def transactions(self) -> str:
        return f"{self.root}/transactions"

    @property
    def markers(self) -> str:
        return f"{self.root}/markers"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{dataset}"

    @property
    def card_changes(self) -> str:
        return f"{self.root}/card_changes"

    @property
    def card_totals(self) -> str:
        return f"{self.root}/card_totals"

    @property
    def posted(self) -> str:
        """Where the runs are listed that entered transactions."""
        return f"{self.root}/posted"

    def judged(self, dataset: str) -> str:
        return f"{self.root}/judged/{dataset}"

    def all_people(self, people: DataFrame, label: str) -> DataFrame:
        """People of the source and of all runs before the labelled one."""
        return people.select(*S.PEOPLE_COLUMNS).unionByName(
            self.read(people.sparkSession, self.people, S.PEOPLE, before=label))

    def known_cards(self, cards: DataFrame, label: str) -> DataFrame:
        """Cards of the source and of all runs before the labelled one, with
        their opening balances."""
        return conform_cards(cards).unionByName(self.read(cards.sparkSession, self.cards, S.CARDS, before=label))

    def all_cards(self, cards: DataFrame, label: str) -> DataFrame:
        """The known cards with their balances before the labelled run. A
        retried run thus starts from the same balances as its first attempt.
        A late run never moves ``last_used_on`` back."""
        changes = self.changes_before(cards.sparkSession, label).select(
            "card_id", "card_no", "posted", F.col("last_used_on").alias("_posted_on"))
        held = self.known_cards(cards, label).join(changes, ["card_id", "card_no"], "left")
        now = {"amount": (F.col("amount") + F.coalesce("posted", F.lit(0))).cast(S.MONEY),
               "last_used_on": F.greatest("last_used_on", "_posted_on")}
        return held.select(*[now.get(c, F.col(c)).alias(c) for c in S.CARD_COLUMNS])

    def runs(self, spark, before: str | None = None) -> set[current.Folder]:
        """The runs that entered transactions; ``kind`` is the batch's commit time or how they were made."""
        if not path_exists(spark, f"{self.posted}/{current.LIST}"):
            return set()
        return {f for f in current.folders(spark, self.posted) if before is None or f.part < before}

    def entered(self, spark, runs: set[current.Folder], schema: T.StructType = S.TRANSACTIONS) -> DataFrame:
        """The transactions that these runs entered."""
        paths = [f.path(self.transactions, RUN_COL) for f in runs]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def enter(self, transactions: DataFrame, changes, label: str, kind: str) -> tuple[DataFrame, DataFrame]:
        """Enter a run's transactions and, in the same moment, the
        ``changes(transactions)`` that they make. Replaces an earlier attempt
        at the run. Returns both, read back."""
        spark = transactions.sparkSession
        run = current.Folder(label, current.new_write(), kind)
        before = {f for f in self.runs(spark) if f.part == label}
        with all_cores(spark):
            transactions.write.parquet(run.path(self.transactions, RUN_COL))
            changes(self.entered(spark, {run}, COMMITTED)).write.parquet(run.path(self.card_changes, RUN_COL))
        current.take_effect(spark, self.posted, run.write, kind, [label], before)
        self.merge_changes(spark)
        return self.entered(spark, {run}), spark.read.schema(CHANGES).parquet(run.path(self.card_changes, RUN_COL))

    def _merged(self, spark, runs: set[current.Folder]) -> tuple[str | None, set[current.Folder]]:
        """The snapshot that covers most of these runs and nothing else."""
        if not path_exists(spark, f"{self.card_totals}/runs"):
            return None, set()
        covered: dict[str, set] = {}
        for r in spark.read.schema(MERGES).parquet(f"{self.card_totals}/runs").collect():
            covered.setdefault(r["snapshot"], set()).add(current.Folder(r["run"], r["write"], ""))
        return max(((k, v) for k, v in covered.items() if v <= runs), key=lambda x: len(x[1]), default=(None, set()))

    def changes_before(self, spark, label: str | None = None) -> DataFrame:
        """Everything posted to each card by the runs before the labelled one, or by all."""
        return self._total(spark, self.runs(spark, label))

    def posted_sum(self, spark, label: str) -> DataFrame:
        """One row: the sum (``posted``) of what the runs before the labelled one posted to all cards."""
        return self._changes(spark, self.runs(spark, label)).agg(F.sum("posted").alias("posted"))

    def _changes(self, spark, runs: set[current.Folder]) -> DataFrame:
        """What these runs posted, in one row or several for each card."""
        snapshot, merged = self._merged(spark, runs)
        paths = [f.path(self.card_changes, RUN_COL) for f in runs - merged]
        paths += [f"{self.card_totals}/{snapshot}"] if snapshot else []
        if not paths:
            return spark.createDataFrame([], CHANGES)
        return spark.read.schema(CHANGES).parquet(*paths)

    def _total(self, spark, runs: set[current.Folder]) -> DataFrame:
        return self._changes(spark, runs).groupBy("card_id", "card_no").agg(
            F.sum("posted").cast(S.MONEY_SUM).alias("posted"), F.sum("n_posted").alias("n_posted"),
            F.max("last_used_on").alias("last_used_on"))

    def merge_changes(self, spark, every: int = MERGE_EVERY) -> None:
        """Write a new snapshot if ``every`` runs or more are in none. It counts
        only as long as each run in it does, so retried runs stay right."""
        runs = self.runs(spark)
        if len(runs - self._merged(spark, runs)[1]) < every:
            return
        snapshot = current.new_write()
        self._total(spark, runs).write.parquet(f"{self.card_totals}/{snapshot}")
        spark.createDataFrame([(snapshot, f.part, f.write) for f in runs], MERGES).coalesce(1).write.mode(
            "append").parquet(f"{self.card_totals}/runs")

    def all_markers(self, markers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
        """Markers of the source and of the store, written before ``as_of``."""
        both = markers.unionByName(read_markers(markers.sparkSession, self.markers))
        return both if as_of is None else both.where(F.col("written_at") < F.lit(as_of).cast("timestamp_ntz"))

    def insert(self, df: DataFrame, path: str, label: str) -> int:
        """Write ``df`` as run ``label`` of the table at ``path``; returns the
        number of rows written (observed during the write)."""
        obs = Observation(f"insert_{uuid.uuid4().hex}")
        (df.observe(obs, F.count(F.lit(1)).alias("n")).withColumn(RUN_COL, F.lit(label))
         .write.partitionBy(RUN_COL).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))
        return int(obs.get["n"])

    def read(self, spark, path: str, schema: T.StructType, label: str | None = None,
             before: str | None = None) -> DataFrame:
        """Rows of one run (``label``), of the runs ``before`` one, or of all,
        without the run column."""
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField(RUN_COL, T.StringType())])
        df = spark.read.schema(full).option("basePath", path).parquet(path)
        if label is not None:
            df = df.where(F.col(RUN_COL) == F.lit(label))
        if before is not None:
            df = df.where(F.col(RUN_COL) < F.lit(before))
        return df.drop(RUN_COL)


def _record_markers(markers: DataFrame, entries: list[tuple[str, dt.datetime | None]],
                    written_at: dt.datetime, path: str) -> None:
    """Append marker entries to the store's marker table, numbered after
    every entry stored there or in ``markers``; None values are skipped."""
    kept = [(n, v) for n, v in entries if v is not None]
    if not kept:
        return
    spark = markers.sparkSession
    run_id, entry_id = next_ids(markers.unionByName(read_markers(spark, path)))
    append_markers(marker_rows(spark, kept, run_id, entry_id, written_at), path)


def _first(conds: list[tuple[F.Column, str]]) -> F.Column:
    out = None
    for cond, rule in conds:
        out = F.when(cond, F.lit(rule)) if out is None else out.when(cond, F.lit(rule))
    return out


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def _too_long(cols: dict[str, int]) -> F.Column:
    return _any([F.coalesce(F.char_length(c) > w, F.lit(False)) for c, w in cols.items()])


def _flag_stored(batch: DataFrame, stored: DataFrame, column: str, flag: str) -> DataFrame:
    """Mark batch rows whose ``column`` value is already stored. The batch's
    distinct values are matched against a scan of the stored key column,
    so the stored side is never shuffled as a whole."""
    values = batch.select(column).where(F.col(column).isNotNull()).distinct()
    hits = (stored.select(column).join(values, column).distinct()
            .withColumn(flag, F.lit(True)))
    return batch.join(hits, column, "left").fillna(False, [flag])


def _flag_shared(batch: DataFrame, column: str, flag: str) -> DataFrame:
    """Mark batch rows whose ``column`` value another batch row also carries."""
    counts = (batch.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_n")))
    return (batch.join(counts, column, "left")
            .withColumn(flag, F.coalesce(F.col("_n") > 1, F.lit(False))).drop("_n"))


def validate_people(people: DataFrame, new_people: DataFrame) -> DataFrame:
    """Incoming people (exact repeats once) with the first rule each breaks."""
    b = new_people.distinct()
    b = _flag_stored(b, people, "customer_id", "_stored_id")
    b = _flag_stored(b, people, "id_code", "_stored_code")
    b = _flag_shared(b, "customer_id", "_shared_id")
    b = _flag_shared(b, "id_code", "_shared_code")
    required = [c for c in S.PEOPLE_COLUMNS if c != "second_name"]
    rule = _first([
        (_any([F.col(c).isNull() for c in required]), checks.NOT_NULL),
        (_too_long(S.WIDTHS["people"]), checks.MAX_LENGTH),
        (F.col("_stored_id") | F.col("_stored_code"), "stored_key"),
        (F.col("_shared_id") | F.col("_shared_code"), "batch_key"),
    ])
    return b.select(*S.PEOPLE_COLUMNS, rule.alias("rule"))


def validate_cards(people: DataFrame, cards: DataFrame, accepted_people: DataFrame,
                   new_cards: DataFrame) -> DataFrame:
    """Incoming cards (exact repeats once) with the first rule each breaks;
    a holder must be a stored or an accepted new person."""
    b = new_cards.distinct()
    b = _flag_stored(b, cards, "card_id", "_stored_id")
    b = _flag_stored(b, cards, "card_no", "_stored_no")
    b = _flag_shared(b, "card_id", "_shared_id")
    b = _flag_shared(b, "card_no", "_shared_no")
    holders = people.select(F.col("customer_id").alias("holder_id")).unionByName(
        accepted_people.select(F.col("customer_id").alias("holder_id")))
    b = _flag_stored(b, holders, "holder_id", "_known_holder")
    required = [c for c in S.CARD_COLUMNS if c not in ("amount", "last_used_on")]
    rule = _first([
        (_any([F.col(c).isNull() for c in required]), checks.NOT_NULL),
        (_too_long({"card_no": 30, "currency": 30}), checks.MAX_LENGTH),
        (F.col("_stored_id") | F.col("_stored_no"), "stored_key"),
        (F.col("_shared_id") | F.col("_shared_no"), "batch_key"),
        (~F.col("_known_holder"), checks.FOREIGN_KEY),
    ])
    return b.select(*S.CARD_COLUMNS, rule.alias("rule"))


def onboard_batch(people: DataFrame, cards: DataFrame, new_people: DataFrame,
                  new_cards: DataFrame, markers: DataFrame, store: Store,
                  written_at: dt.datetime) -> DataFrame:
    """Validate the incoming batches, insert accepted people, then accepted
    cards (a missing amount defaults to 0.00), quarantine rejected rows with their rule,
    and record the card marker (earliest accepted ``created_on``) last.
    Returns the inserted cards, read back."""
    spark = people.sparkSession
    label = run_label(written_at)
    people, cards = store.all_people(people, label), store.all_cards(cards, label)
    rule = T.StructField("rule", T.StringType())
    store.insert(validate_people(people, new_people), store.judged("people"), label)
    vp = store.read(spark, store.judged("people"), T.StructType([*S.PEOPLE.fields, rule]), label)
    store.insert(vp.where(F.col("rule").isNotNull()), store.quarantine("people"), label)
    store.insert(vp.where(F.col("rule").isNull()).drop("rule"), store.people, label)
    accepted_people = store.read(spark, store.people, S.PEOPLE, label)
    store.insert(validate_cards(people, cards, accepted_people, new_cards), store.judged("cards"), label)
    vc = store.read(spark, store.judged("cards"), T.StructType([*S.CARDS_SOURCE.fields, rule]), label)
    store.insert(vc.where(F.col("rule").isNotNull()), store.quarantine("cards"), label)
    store.insert(with_amount_default(vc.where(F.col("rule").isNull())), store.cards, label)
    inserted = store.read(spark, store.cards, S.CARDS, label)
    start = inserted.agg(F.min("created_on").alias("t")).first()["t"]
    _record_markers(markers, [(S.MAX_CREATED_ON, start)], written_at, store.markers)
    return inserted


def post_transaction_batch(cards: DataFrame, txns: DataFrame, markers: DataFrame,
                           store: Store, loaded_at: dt.datetime | None = None,
                           run_at: dt.datetime | None = None) -> DataFrame:
    """Post one committed batch (default: the latest) at its commit time.

    ``run_at`` is the time of the run itself where that is another one. What
    other runs have entered of the batch is left out, so a batch that comes
    again posts nothing. Batches may be posted in any order.

    Enters the batch's transactions (once each) with the changes to the cards
    they are accepted for, then the ``max_transaction_time`` marker (the
    batch's earliest transaction time; unchanged for an empty batch).
    Returns the cards posted to, with their new balances.
    """
    spark = cards.sparkSession
    run_time = loaded_at or latest_batch_time(txns)
    if run_time is None:
        return spark.createDataFrame([], "card_id string, card_no string, amount decimal(38,2), "
                                         "n_posted bigint, last_used_on timestamp_ntz")
    label, kind = run_label(run_at or run_time), run_label(run_time)
    batch = batch_rows(txns, run_time)
    others = {f for f in store.runs(spark) if f.kind in (kind, SEVERAL) and f.part != label}
    if others:
        batch = batch.join(store.entered(spark, others).select("transaction_id"), "transaction_id", "left_anti")
    known = store.known_cards(cards, label)
    entered, changes = store.enter(conform_transactions(distinct_transactions(batch, S.TXN_COLUMNS)),
                                   lambda rows: balance_changes(known, rows, run_time), label, kind)
    start = entered.agg(F.min("transaction_time").alias("t")).first()["t"]
    _record_markers(markers, [(S.MAX_TRANSACTION_TIME, start)], run_at or run_time, store.markers)
    total = store.changes_before(spark).select("card_id", "card_no", F.col("posted").alias("_all"))
    opening = known.select("card_id", "card_no", F.col("amount").alias("_opening"))
    return changes.join(total, ["card_id", "card_no"]).join(opening, ["card_id", "card_no"]).select(
        "card_id", "card_no", (F.col("_opening") + F.col("_all")).cast(S.MONEY_SUM).alias("amount"), "n_posted",
        "last_used_on")


def session_start(markers: DataFrame, as_of: dt.datetime) -> dt.datetime:
    """Where a transaction run's interval starts: the stored ``last_session``
    marker, or the run time itself when it is blank or missing."""
    return current_marker(markers, S.LAST_SESSION) or as_of


def transact_batch(cards: DataFrame, markers: DataFrame, store: Store, seed: int,
                   since: dt.datetime | str, as_of: dt.datetime | str,
                   max_value: int = 1_000_000) -> DataFrame:
    """The producer's transaction run: generate 0 or 1 transaction per
    postable card for ``[since, as_of]``, enter them with the changes to
    their cards, then record ``max_transaction_time`` (earliest generated
    time) and ``last_session = as_of``. Returns the generated rows."""
    as_of = as_datetime(as_of)
    label = run_label(as_of)
    known = store.known_cards(cards, label)
    generated, _ = store.enter(generate_transactions(known, seed, since, as_of, max_value),
                               lambda rows: balance_changes(known, rows, as_of, once=True), label, GENERATED)
    start = generated.agg(F.min("transaction_time").alias("t")).first()["t"]
    _record_markers(markers, [(S.MAX_TRANSACTION_TIME, start), (S.LAST_SESSION, as_of)], as_of,
                    store.markers)
    return generated


def issue_cards_run(people: DataFrame, cards: DataFrame, markers: DataFrame, store: Store, seed: int,
                    as_of: dt.datetime | str, p: float = 0.5) -> DataFrame:
    """Issue cards to stored people, insert them, then record the card
    marker (their common creation time). Returns the inserted cards."""
    spark = people.sparkSession
    as_of = as_datetime(as_of)
    label = run_label(as_of)
    people, cards = store.all_people(people, label), store.all_cards(cards, label)
    store.insert(issue_cards(people, seed, as_of, p, cards), store.cards, label)
    inserted = store.read(spark, store.cards, S.CARDS, label)
    start = inserted.agg(F.min("created_on").alias("t")).first()["t"]
    _record_markers(markers, [(S.MAX_CREATED_ON, start)], as_of, store.markers)
    return inserted


def added_row_violations(people: DataFrame, cards: DataFrame, added_people: DataFrame,
                         added_cards: DataFrame) -> DataFrame:
    """Constraint violations that concern added rows: nulls and widths of
    added rows, added keys repeated anywhere, added cards without a holder.
    ``people`` and ``cards`` are the full tables including the added rows.
    Returns violation rows (dataset, row_key, rule, column_name)."""
    cols = ["dataset", "row_key", "rule", "column_name"]
    parts = []
    for df, ds in ((added_people, "people"), (added_cards, "cards")):
        parts.append(checks.null_violations(df, ds).select(*cols))
        parts.append(checks.length_violations(df, ds).select(*cols))
    for added, full, ds in ((added_people, people, "people"), (added_cards, cards, "cards")):
        for col in checks.UNIQUE_KEYS[ds]:
            keys = added.select(F.col(col).cast("string").alias("value")).where(
                F.col("value").isNotNull()).distinct()
            repeated = (full.select(F.col(col).cast("string").alias("value")).join(keys, "value")
                        .groupBy("value").count().where(F.col("count") > 1))
            parts.append(repeated.select(F.lit(ds).alias("dataset"),
                                         F.col("value").alias("row_key"),
                                         F.lit(checks.UNIQUE).alias("rule"),
                                         F.lit(col).alias("column_name")))
    holders = people.select(F.col("customer_id").alias("holder_id"))
    parts.append(added_cards.join(holders, "holder_id", "left_anti").select(
        F.lit("cards").alias("dataset"), F.col("card_id").alias("row_key"),
        F.lit(checks.FOREIGN_KEY).alias("rule"), F.lit("holder_id").alias("column_name")))
    return reduce(DataFrame.unionByName, parts)


def people_run(people: DataFrame, cards: DataFrame, markers: DataFrame, store: Store, n: int,
               seed: int, as_of: dt.datetime) -> tuple[int, int]:
    """One scheduled onboarding run: a card with probability 1/2 for every
    person stored before it, ``n`` new people, then the card marker and
    ``last_session``. Returns the numbers of people and cards added."""
    label = run_label(as_of)
    before = store.all_people(people, label)
    with all_cores(people.sparkSession):
        issued = issue_cards(before, seed, as_of, cards=store.known_cards(cards, label))
        new_people = generate_people(before, n, seed, as_of)
        n_people = store.insert(new_people, store.people, label)
        n_issued = store.insert(issued, store.cards, label)
    _record_markers(markers, [(S.MAX_CREATED_ON, as_of if n_issued else None),
                              (S.LAST_SESSION, as_of)], as_of, store.markers)
    return n_people, n_issued


def onboarding_rounds(people: DataFrame, cards: DataFrame, markers: DataFrame, store: Store,
                      rounds: int, n: int, seed: int, first_as_of: dt.datetime | str,
                      step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Run ``rounds`` hourly onboarding runs: each adds ``n`` people and
    issues a card with probability 1/2 to every person stored before it,
    then records the card marker and ``last_session``. Returns one row per
    round with the running totals and the violation count on added rows."""
    spark = people.sparkSession
    first_as_of = as_datetime(first_as_of)
    total = people.count()
    out = []
    for r in range(1, rounds + 1):
        as_of = first_as_of + (r - 1) * step
        n_people, n_issued = people_run(people, cards, markers, store, n, seed, as_of)
        total += n_people
        added_p = store.read(spark, store.people, S.PEOPLE)
        added_c = store.read(spark, store.cards, S.CARDS)
        all_people = people.unionByName(added_p)
        all_cards = cards.select(*S.CARD_COLUMNS).unionByName(
            added_c.withColumn("amount", F.col("amount").cast("double")))
        bad = added_row_violations(all_people, all_cards, added_p, added_c).count()
        out.append((r, as_of, total, n_issued, bad))
    return spark.createDataFrame(out, "round int, as_of timestamp_ntz, people_total bigint, "
                                      "cards_issued bigint, violations bigint")
