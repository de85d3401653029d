"""One payment day from end to end on one store of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans import ANSWERED_BATCH_DATE
from claimflow.plans.disbursement import read_payments, run_daily_batch
from claimflow.plans.reconciliation import finance_batch_summary, run_reconciliation
from claimflow.plans.responses import processor_response_apply
from claimflow.session import new_run_dir
from claimflow.sinks.tables import overwrite_partitions
from claimflow.sources.tables import Source, Tables


def provider_day(payments: DataFrame, reconciled: DataFrame, d: dt.date) -> DataFrame:
    """Per provider (null is one): payments dated ``d`` by status, beside its row of the reconciliation.

    Both sides are stacked and added up once, so a provider may be on either side alone.
    """
    money, zero = "decimal(28,2)", F.lit(0)
    statuses = {"submitted": "SUBMITTED", "settled": "SETTLED", "rejected": "REJECTED"}
    paid = payments.filter(F.col("payment_batch_date") == F.lit(d)).select(
        "provider_npi", F.lit(1).alias("claims"),
        *[F.when(F.col("payment_status") == s, F.col("final_payment_amount_usd")).alias(n) for n, s in statuses.items()])
    both = paid.unionByName(reconciled.select(
        "provider_npi", zero.alias("claims"), "ledger_amount_usd", "variance_usd", "status"), allowMissingColumns=True)
    return both.groupBy("provider_npi").agg(
        F.sum("claims").alias("claim_count"),
        *[F.coalesce(F.sum(n), zero).cast(money).alias(f"{n}_amount_usd") for n in statuses],
        *[F.coalesce(F.max(c), zero).cast("decimal(28,6)").alias(c) for c in ("ledger_amount_usd", "variance_usd")],
        F.coalesce(F.max("status"), F.lit("MATCHED")).alias("status"))


def run_payment_day(spark: SparkSession, tables_dir: str | Source, store_dir: str, d: dt.date,
                    run_id: str | None = None) -> DataFrame:
    """Pay the claims due on ``d``, apply the processor's responses and reconcile with the ledger.

    Each step works on the payments that the one before left in the store, which also gets the file, the
    manual-review list, the variance report and the finance summary of ``d``. A late file submission
    fails before anything is written; a second run changes nothing. Returns one row per provider.
    """
    store = store_dir.rstrip("/")
    batch = run_daily_batch(spark, tables_dir, store, d, run_id)
    processor_response_apply(spark, tables_dir, d, batch.batch_id, store)
    t = Tables(spark, tables_dir)
    after = Source(t.source.folder, t.source.schema, {**t.source.paths, "payments": batch.payments_path})
    reconciled = run_reconciliation(spark, after, f"{store}/variance_report", d)
    overwrite_partitions(finance_batch_summary(spark, after, d), f"{store}/finance_summary", ["batch_date"])
    return provider_day(read_payments(spark, batch.payments_path), reconciled, d)


def daily_payment_cycle(spark: SparkSession, tables_dir: str | Source, d: dt.date = ANSWERED_BATCH_DATE,
                        run_id: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Payment day ``d`` in a store folder; one row per provider with payments or ledger lines of the day."""
    return run_payment_day(spark, tables_dir, store_dir or new_run_dir(spark, "payment-day"), d, run_id)
