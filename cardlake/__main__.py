"""Command-line entry for the scheduled jobs: ``python -m cardlake <job> ...``.

Each job reads the stored tables under ``--root`` and writes to the paths it
is given; the Spark master and resources come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from cardlake.functions.time import utc_now
from cardlake.operators.checks import constraint_report
from cardlake.plans import export, incremental, jobs
from cardlake.session import build_session
from cardlake.sources import tables
from cardlake.streaming import jobs as stream_jobs
from cardlake.streaming import sources as stream_sources


def _ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="cardlake")
    sub = ap.add_subparsers(dest="job", required=True)

    p = sub.add_parser("export", help="hourly marker-driven export of cards, then transactions")
    p.add_argument("--root", required=True)
    p.add_argument("--cards-lake", required=True)
    p.add_argument("--transactions-lake", required=True)
    p.add_argument("--audit")

    p = sub.add_parser("incremental-export", help="rerunnable export with its own mark")
    p.add_argument("--root", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--dataset", choices=["transactions", "cards"], default="transactions")
    p.add_argument("--lookback-hours", type=float, default=24.0)

    p = sub.add_parser("backfill", help="rewrite lake days from the source")
    p.add_argument("--root", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--first-day", required=True)
    p.add_argument("--last-day", required=True)

    p = sub.add_parser("onboard", help="validate and insert incoming people and cards")
    p.add_argument("--root", required=True)
    p.add_argument("--store", required=True)

    p = sub.add_parser("post-batch", help="post one committed transaction batch")
    p.add_argument("--root", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--loaded-at")

    p = sub.add_parser("transact", help="generate and post a transaction run")
    p.add_argument("--root", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--seed", type=int, required=True)
    p.add_argument("--since", help="interval start; default: the stored last_session")
    p.add_argument("--as-of", required=True)
    p.add_argument("--max-value", type=int, default=1_000_000)

    p = sub.add_parser("people-cards", help="add new people and issue cards to earlier ones")
    p.add_argument("--root", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--people", type=int, default=10)
    p.add_argument("--seed", type=int, required=True)
    p.add_argument("--as-of", required=True)

    p = sub.add_parser("check", help="write all constraint violations to a new folder")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("stream-export", help="stream the log into the lake")
    p.add_argument("--root", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--dedup", action="store_true")
    p.add_argument("--max-files-per-trigger", type=int)

    p = sub.add_parser("stream-balances", help="keep card balances current from the log")
    p.add_argument("--root", required=True)
    p.add_argument("--run", required=True, help="new folder for the prepared card tables")
    p.add_argument("--updates", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--max-files-per-trigger", type=int)

    a = ap.parse_args(argv)
    spark = build_session()
    if a.job == "export":
        export.export_run(tables.read_cards_source(spark, a.root),
                          tables.read_txns_source(spark, a.root),
                          tables.read_markers_source(spark, a.root),
                          a.cards_lake, a.transactions_lake, a.audit).show()
    elif a.job == "incremental-export":
        lookback = dt.timedelta(hours=a.lookback_hours)
        if a.dataset == "transactions":
            incremental.incremental_export_transactions(
                tables.read_txns_source(spark, a.root), a.lake, a.state, lookback)
        else:
            incremental.incremental_export_cards(
                tables.read_cards_source(spark, a.root), a.lake, a.state, lookback)
    elif a.job == "backfill":
        incremental.backfill_transactions(tables.read_txns_source(spark, a.root), a.lake,
                                          a.first_day, a.last_day)
    elif a.job == "onboard":
        jobs.onboard_batch(tables.read_people(spark, a.root),
                           tables.read_cards_source(spark, a.root),
                           tables.read_people(spark, a.root, "new_people"),
                           tables.read_cards_source(spark, a.root, "new_cards"),
                           tables.read_markers_source(spark, a.root), jobs.Store(a.store),
                           utc_now())
    elif a.job == "post-batch":
        jobs.post_transaction_batch(tables.read_cards_source(spark, a.root),
                                    tables.read_txns_source(spark, a.root),
                                    tables.read_markers_source(spark, a.root),
                                    jobs.Store(a.store), _ts(a.loaded_at))
    elif a.job == "transact":
        markers = tables.read_markers_source(spark, a.root)
        as_of = _ts(a.as_of)
        since = _ts(a.since) or jobs.session_start(jobs.Store(a.store).all_markers(markers, as_of), as_of)
        jobs.transact_batch(tables.read_cards_source(spark, a.root), markers,
                            jobs.Store(a.store), a.seed, since, as_of, a.max_value)
    elif a.job == "people-cards":
        jobs.people_run(tables.read_people(spark, a.root), tables.read_cards_source(spark, a.root),
                        tables.read_markers_source(spark, a.root), jobs.Store(a.store),
                        a.people, a.seed, _ts(a.as_of))
    elif a.job == "check":
        constraint_report(tables.read_people(spark, a.root),
                          tables.read_cards_source(spark, a.root),
                          tables.read_txns_source(spark, a.root)).write.parquet(a.out)
    elif a.job == "stream-balances":
        as_of = _ts(a.as_of)
        paths = stream_jobs.prepare_card_tables(tables.read_cards_source(spark, a.root), a.run,
                                                as_of, ("postable", "opening"))
        stream_jobs.fixed_time_balances_stream(
            stream_sources.txns_stream(spark, a.root,
                                       max_files_per_trigger=a.max_files_per_trigger),
            paths["postable"], paths["opening"], a.updates, a.checkpoint, as_of)
    elif a.job == "stream-export":
        run = stream_jobs.export_once_stream if a.dedup else stream_jobs.export_stream
        run(stream_sources.txns_stream(spark, a.root,
                                       max_files_per_trigger=a.max_files_per_trigger),
            a.lake, a.checkpoint)



if __name__ == "__main__":
    main()
