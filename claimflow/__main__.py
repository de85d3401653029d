"""Command line for the daily jobs: ``python -m claimflow <job> --tables DIR --store DIR [--date D]``.

Jobs: ``daily-batch`` (select, record, write the ACH file), ``payment-day`` (the batch, its responses and the
reconciliation of a date), ``responses`` (apply the processor's
files of a date), ``responses-stream`` (apply every landed file as a stream), ``responses-landed`` (the same over
JSON documents landed under ``--landing``), ``reconcile`` (ledger
variance report of a date), ``fact-load`` and ``fact-incremental`` (payment fact). The session must
name a shared checkpoint folder (``spark.checkpoint.dir``) for staged tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from claimflow.plans import ANSWERED_BATCH_DATE, NEW_BATCH_DATE
from claimflow.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="claimflow", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=["daily-batch", "payment-day", "responses", "responses-stream", "responses-landed",
                                   "reconcile", "fact-load",
                                   "fact-incremental"])
    p.add_argument("--tables", required=True, help="folder of <name>.parquet input tables")
    p.add_argument("--store", required=True, help="folder of the written tables (payments, report, fact, file)")
    p.add_argument("--landing", help="folder of landed response documents (confirmations/, rejections/)")
    p.add_argument("--date", type=dt.date.fromisoformat, help="batch or payment date, yyyy-MM-dd")
    p.add_argument("--run-id", help="scheduler run id of the daily batch (default: the date's scheduled run)")
    p.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    from claimflow.plans import cycle, disbursement, fact, reconciliation, responses
    from claimflow.streaming import responses as response_stream
    if args.job == "daily-batch":
        run = disbursement.run_daily_batch(spark, args.tables, args.store, args.date or NEW_BATCH_DATE, args.run_id,
                                           submitted_at=dt.datetime.now(dt.timezone.utc))
        print(f"recorded {run.batch.count()} payments; held back {run.held_back.count()} provider problems; "
              f"file {run.file_path or 'none'}")
    elif args.job == "payment-day":
        out = cycle.daily_payment_cycle(spark, args.tables, args.date or ANSWERED_BATCH_DATE, args.run_id, args.store)
        print(f"providers of the day: {out.count()}")
    elif args.job == "responses":
        out = responses.processor_response_apply(spark, args.tables, args.date or ANSWERED_BATCH_DATE,
                                                 store_dir=args.store)
        print(f"payments after responses: {out.count()}")
    elif args.job == "responses-stream":
        print(f"payments after all landed files: {response_stream.responses_stream(spark, args.tables, args.store).count()}")
    elif args.job == "responses-landed":
        if not args.landing:
            raise SystemExit("responses-landed needs --landing")
        out = response_stream.landed_responses_stream(spark, args.tables, args.landing, args.store)
        print(f"payments after all landed documents: {out.count()}")
    elif args.job == "reconcile":
        rows = reconciliation.ledger_reconciliation(spark, args.tables, args.date or ANSWERED_BATCH_DATE,
                                                    store_dir=args.store)
        print(f"reconciled providers: {rows.count()}")
    elif args.job == "fact-load":
        print(f"fact rows: {fact.payment_fact_load(spark, args.tables, store_dir=args.store).count()}")
    else:
        target = f"{args.store.rstrip('/')}/payment_fact"
        print(f"fact rows: {fact.load_increment(spark, fact.build_fact(spark, args.tables), target).count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
