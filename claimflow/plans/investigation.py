"""Queries for operations and audit: unpaid claims, corrections, variance evidence, and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.stamps import stamp
from claimflow.operators import investigation as ops
from claimflow.operators import reconciliation as reconciliation_ops
from claimflow.plans import ANSWERED_BATCH_DATE, NEW_BATCH_DATE, claims, fact, reconciliation, responses
from claimflow.sources.tables import Tables

RUN_TIME = dt.datetime(2025, 11, 28, 14, tzinfo=dt.timezone.utc)

# Expected rows of audit_stamps but for the stamp (DuckDB dialect, views named after the tables).
AUDIT_STAMP_ROWS_SQL = (
    "SELECT 'payment_fact' AS table_name, payment_batch_date AS batch_date, count(*) AS row_count "
    f"FROM ({fact.PAYMENT_FACT_ROWS_SQL}) GROUP BY payment_batch_date UNION ALL "
    "SELECT 'variance_report', payment_date, count(*) "
    f"FROM ({reconciliation.RECONCILIATION_ALL_DATES_SQL}) GROUP BY payment_date")


def unpaid_claim_reasons(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Why the batch of ``d`` leaves approved claims unpaid, as a worklist."""
    t = Tables(spark, tables_dir)
    return ops.unpaid_claim_reasons(t.adjudications, t.provider_bank, t.payments, d)


def payment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid claims whose newest decision calls for another amount than was paid."""
    t = Tables(spark, tables_dir)
    return ops.payment_corrections(t.payments, t.adjudications)


def variance_investigation(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE) -> DataFrame:
    """Providers off the ledger on ``d`` with late decisions, rejections and half-cent rounding."""
    payments, lines = reconciliation.reconciliation_inputs(spark, tables_dir)
    return ops.variance_evidence(reconciliation_ops.reconcile(payments, lines, d), payments, claims.late_adjudications(spark, tables_dir, d),
                                 responses.rejections_read(spark, tables_dir), claims.rounding_mode_differences(spark, tables_dir), d)


def audit_stamps(spark: SparkSession, tables_dir: str, at: dt.datetime | None = RUN_TIME) -> DataFrame:
    """What a run at ``at`` (None: now) writes to the payment fact and the variance report: rows per
    table and date, with the stamp that they share."""
    at = at or dt.datetime.now(dt.timezone.utc)
    report = stamp(reconciliation.reconciliation_all_dates(spark, tables_dir), "reconciled_at", at)
    stamped = [("payment_fact", fact.build_fact(spark, tables_dir, at), "payment_batch_date", "_loaded_at"),
               ("variance_report", report, "payment_date", "reconciled_at")]
    first, second = (rows.groupBy(F.col(date).alias("batch_date")).agg(F.count(F.lit(1)).alias("row_count"), F.max(column).alias("stamped_at"))
                     .select(F.lit(name).alias("table_name"), "batch_date", "row_count", "stamped_at") for name, rows, date, column in stamped)
    return first.unionByName(second)
