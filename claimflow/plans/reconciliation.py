"""Ledger reconciliation: per provider and date, do recorded payments agree with ledger debits?"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.stamps import stamp
from claimflow.operators import monitoring
from claimflow.operators import reconciliation as ops
from claimflow.plans import ANSWERED_BATCH_DATE, SUMMARY_BATCH_DATE
from claimflow.session import new_run_dir
from claimflow.sinks.tables import create_table, exists, finish_swaps, swap_partitions
from claimflow.sources.ledger import ledger_lines
from claimflow.sources.tables import Source, Tables, read_table

REPORT_COLUMNS = schemas.VARIANCE_REPORT_COLUMNS
REPORT_PARTITION = "payment_date"

_PAID = ("SELECT provider_npi, sum(final_payment_amount_usd) AS paid FROM payments "
         "WHERE payment_batch_date = DATE '2025-11-27' AND payment_status IN ('SUBMITTED') GROUP BY provider_npi")
_LINES = ("SELECT page_id, query_date, pos AS position, item.accountingDate AS accountingDate, "
          "item.description AS description, item.reference3 AS reference3, item.enteredDebit AS enteredDebit, "
          "item.enteredCredit AS enteredCredit, item.journalLineId AS journalLineId FROM ("
          "SELECT page_id, query_date, unnest(items) AS item, unnest(range(len(items))) AS pos "
          "FROM ledger_pages WHERE items IS NOT NULL AND len(items) > 0)")
_LEDGER = (f"SELECT reference3 AS provider_npi, sum(coalesce(enteredDebit, 0)) AS ledger FROM ({_LINES}) l "
           "WHERE accountingDate = DATE '2025-11-27' AND starts_with(description, 'CLAIM PAYMENT') "
           "GROUP BY reference3")
_MATCH = ("SELECT CASE WHEN p.provider_npi IS NOT NULL OR p.paid IS NOT NULL THEN p.provider_npi "
          "ELSE l.provider_npi END AS provider_npi, "
          "CAST(coalesce(p.paid, 0) AS DECIMAL(28,6)) AS payments_amount_usd, "
          "CAST(coalesce(l.ledger, 0) AS DECIMAL(28,6)) AS ledger_amount_usd "
          f"FROM ({_PAID}) p FULL OUTER JOIN ({_LEDGER}) l ON p.provider_npi IS NOT DISTINCT FROM l.provider_npi")
_STATUS = ("SELECT *, CASE WHEN variance_usd > 10000.00 THEN 'ALERT' WHEN variance_usd > 1.00 THEN 'REVIEW' "
           "ELSE 'MATCHED' END AS status FROM (SELECT *, "
           "CAST(abs(payments_amount_usd - ledger_amount_usd) AS DECIMAL(28,6)) AS variance_usd FROM ({m}))")

BATCH_PAYMENTS_SQL = ("SELECT * FROM payments WHERE payment_batch_date = DATE '2025-11-27' "
                      "AND payment_status IN ('SUBMITTED')")
PROVIDER_PAID_TOTALS_SQL = ("SELECT provider_npi, CAST(sum(final_payment_amount_usd) AS DECIMAL(28,2)) AS total_paid_usd, "
                            "count(*) AS claim_count FROM payments WHERE payment_batch_date = DATE '2025-11-27' "
                            "AND payment_status IN ('SUBMITTED') GROUP BY provider_npi")
LEDGER_LINES_SQL = ("SELECT page_id, query_date, CAST(position AS INTEGER) AS position, accountingDate, description, "
                    "reference3, CAST(coalesce(enteredDebit, 0) AS DECIMAL(18,6)) AS enteredDebit, enteredCredit, "
                    f"journalLineId FROM ({_LINES})")
LEDGER_CLAIM_ENTRIES_SQL = ("SELECT page_id, CAST(position AS INTEGER) AS position, reference3 AS provider_npi, description, "
                            "CAST(coalesce(enteredDebit, 0) AS DECIMAL(18,6)) AS debit_usd "
                            f"FROM ({_LINES}) WHERE accountingDate = DATE '2025-11-27' "
                            "AND starts_with(description, 'CLAIM PAYMENT')")
PROVIDER_LEDGER_TOTALS_SQL = ("SELECT provider_npi, CAST(ledger AS DECIMAL(28,6)) AS total_debit_usd "
                              f"FROM ({_LEDGER})")
RECONCILED_PROVIDERS_SQL = f"SELECT provider_npi FROM ({_PAID}) UNION SELECT provider_npi FROM ({_LEDGER})"
LEDGER_MATCH_SQL = _MATCH
VARIANCE_STATUS_SQL = _STATUS.format(m=_MATCH)
VARIANCE_REPORT_SQL = (f"SELECT provider_npi, payments_amount_usd, ledger_amount_usd, variance_usd, status, "
                       f"DATE '2025-11-27' AS payment_date FROM ({VARIANCE_STATUS_SQL}) WHERE status <> 'MATCHED'")
_ALL_PAID = ("SELECT payment_batch_date AS payment_date, provider_npi, sum(final_payment_amount_usd) AS paid "
             "FROM payments WHERE payment_status IN ('SUBMITTED') GROUP BY ALL")
_ALL_LEDGER = ("SELECT accountingDate AS payment_date, reference3 AS provider_npi, "
               f"sum(coalesce(enteredDebit, 0)) AS ledger FROM ({_LINES}) "
               "WHERE starts_with(description, 'CLAIM PAYMENT') AND accountingDate IS NOT NULL GROUP BY ALL")
RECONCILIATION_ALL_DATES_SQL = (
    "SELECT provider_npi, payments_amount_usd, ledger_amount_usd, variance_usd, status, payment_date FROM ("
    + _STATUS.format(m=(
        "SELECT CASE WHEN p.payment_date IS NOT NULL THEN p.provider_npi ELSE l.provider_npi END AS provider_npi, "
        "coalesce(p.payment_date, l.payment_date) AS payment_date, "
        "CAST(coalesce(p.paid, 0) AS DECIMAL(28,6)) AS payments_amount_usd, "
        "CAST(coalesce(l.ledger, 0) AS DECIMAL(28,6)) AS ledger_amount_usd "
        f"FROM ({_ALL_PAID}) p FULL OUTER JOIN ({_ALL_LEDGER}) l ON p.payment_date = l.payment_date "
        "AND p.provider_npi IS NOT DISTINCT FROM l.provider_npi")) + ")")
LEDGER_PAGE_COMPLETENESS_SQL = (
    "SELECT fetch_id, min(query_date) AS query_date, count(*) AS page_count, "
    "CAST(sum(coalesce(len(items), 0)) AS BIGINT) AS line_count, "
    "coalesce(count(DISTINCT page_offset) = count(*) AND min(page_offset) = 0 "
    "AND max(page_offset) = (count(*) - 1) * 500 AND count(*) FILTER (WHERE page_offset % 500 <> 0) = 0 "
    "AND NOT arg_max(hasMore, page_offset) "
    "AND count(*) FILTER (WHERE hasMore AND coalesce(len(items), 0) = 500) = count(*) - 1, false) AS complete "
    "FROM ledger_pages GROUP BY fetch_id")

LEDGER_RECONCILIATION_ROWS_SQL = ("SELECT provider_npi, payments_amount_usd, ledger_amount_usd, variance_usd, status, "
            f"DATE '2025-11-27' AS payment_date FROM ({VARIANCE_STATUS_SQL})")
_STORED_SETTLED = RECONCILIATION_ALL_DATES_SQL.replace("payment_status IN ('SUBMITTED')", "payment_status IN ('SETTLED')")
REPORT_REPLACE_DATE_SQL = (f"SELECT * FROM ({_STORED_SETTLED}) WHERE payment_date <> DATE '2025-11-27' OR NOT EXISTS "
                           f"(SELECT 1 FROM ({LEDGER_RECONCILIATION_ROWS_SQL})) UNION ALL SELECT * FROM ({LEDGER_RECONCILIATION_ROWS_SQL})")
FINANCE_BATCH_SUMMARY_SQL = (
    "SELECT DATE '2025-11-26' AS batch_date, coalesce(min(ach_batch_id), 'N/A') AS ach_batch_id, "
    "count(*) AS claim_count, CAST(coalesce(sum(final_payment_amount_usd), 0) AS DECIMAL(28,2)) AS total_amount_usd, "
    "count(*) FILTER (WHERE payment_status = 'SETTLED') AS settled_count, "
    "count(*) FILTER (WHERE payment_status = 'REJECTED') AS rejected_count, "
    "count(*) FILTER (WHERE payment_status = 'SUBMITTED') AS submitted_count, "
    "(SELECT count(*) FROM ({s}) WHERE status = 'REVIEW') AS review_count, "
    "(SELECT count(*) FROM ({s}) WHERE status = 'ALERT') AS alert_count "
    "FROM payments WHERE payment_batch_date = DATE '2025-11-26'").replace(
    "{s}", VARIANCE_STATUS_SQL.replace("DATE '2025-11-27'", "DATE '2025-11-26'"))

PROVIDER_VARIANCE_HISTORY_SQL = (
    "SELECT provider_npi, count(*) AS dates_reconciled, count(*) FILTER (WHERE status = 'REVIEW') AS review_days, "
    "count(*) FILTER (WHERE status = 'ALERT') AS alert_days, CAST(sum(variance_usd) AS DECIMAL(38,6)) "
    "AS total_variance_usd, max(variance_usd) AS max_variance_usd, max(payment_date) FILTER (WHERE status = 'ALERT') "
    f"AS last_alert_date FROM ({RECONCILIATION_ALL_DATES_SQL}) GROUP BY provider_npi")

_WITH_SETTLED_PAID = ("SELECT payment_batch_date AS payment_date, provider_npi, "
                      "sum(final_payment_amount_usd) FILTER (WHERE payment_status = 'SUBMITTED') AS submitted, "
                      "sum(final_payment_amount_usd) AS paid FROM payments "
                      "WHERE payment_status IN ('SUBMITTED', 'SETTLED') GROUP BY ALL")
_WITH_SETTLED_BAND = "CASE WHEN {v} > 10000.00 THEN 'ALERT' WHEN {v} > 1.00 THEN 'REVIEW' ELSE 'MATCHED' END"
SETTLED_RECONCILIATION_SQL = (
    "SELECT *, submitted_status <> 'MATCHED' AND with_settled_status = 'MATCHED' AS settled_explains FROM ("
    "SELECT *, " + _WITH_SETTLED_BAND.format(v="submitted_variance_usd") + " AS submitted_status, "
    + _WITH_SETTLED_BAND.format(v="with_settled_variance_usd") + " AS with_settled_status FROM ("
    "SELECT provider_npi, payment_date, ledger_amount_usd, submitted_amount_usd, "
    "CAST(abs(submitted_amount_usd - ledger_amount_usd) AS DECIMAL(28,6)) AS submitted_variance_usd, "
    "with_settled_amount_usd, "
    "CAST(abs(with_settled_amount_usd - ledger_amount_usd) AS DECIMAL(28,6)) AS with_settled_variance_usd FROM ("
    "SELECT CASE WHEN p.payment_date IS NOT NULL THEN p.provider_npi ELSE l.provider_npi END AS provider_npi, "
    "coalesce(p.payment_date, l.payment_date) AS payment_date, "
    "CAST(coalesce(l.ledger, 0) AS DECIMAL(28,6)) AS ledger_amount_usd, "
    "CAST(coalesce(p.submitted, 0) AS DECIMAL(28,6)) AS submitted_amount_usd, "
    "CAST(coalesce(p.paid, 0) AS DECIMAL(28,6)) AS with_settled_amount_usd "
    f"FROM ({_WITH_SETTLED_PAID}) p FULL OUTER JOIN ({_ALL_LEDGER}) l ON p.payment_date = l.payment_date "
    "AND p.provider_npi IS NOT DISTINCT FROM l.provider_npi)))")


def reconciliation_inputs(spark: SparkSession, tables_dir: str):
    """Payments and flattened ledger lines of a folder of tables."""
    t = Tables(spark, tables_dir)
    return t.payments, ledger_lines(t.ledger_pages)


def batch_payments(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                   statuses: Sequence[str] = ops.DEFAULT_STATUSES) -> DataFrame:
    """Payments of ``d`` whose status is in the reconciled set."""
    return ops.batch_payments(Tables(spark, tables_dir).payments, d, statuses)


def provider_paid_totals(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                         statuses: Sequence[str] = ops.DEFAULT_STATUSES) -> DataFrame:
    """Reconciled payments of ``d`` summed per provider, with their count."""
    return ops.paid_totals(batch_payments(spark, tables_dir, d, statuses))


def ledger_pages_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ledger pages flattened to one row per journal line."""
    return ledger_lines(Tables(spark, tables_dir).ledger_pages)


def ledger_claim_entries(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE) -> DataFrame:
    """Claim-payment ledger lines accounted on ``d``."""
    return ops.claim_entries(ledger_pages_read(spark, tables_dir), d)


def provider_ledger_totals(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE) -> DataFrame:
    """Claim-payment debits of ``d`` per provider NPI."""
    return ops.ledger_totals(ledger_claim_entries(spark, tables_dir, d))


def _sides(spark, tables_dir, d, statuses=ops.DEFAULT_STATUSES):
    payments, lines = reconciliation_inputs(spark, tables_dir)
    return (ops.paid_totals(ops.batch_payments(payments, d, statuses)),
            ops.ledger_totals(ops.claim_entries(lines, d)))


def reconciled_providers(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE) -> DataFrame:
    """Every provider on either side of ``d``, once."""
    return ops.all_providers(*_sides(spark, tables_dir, d))


def ledger_match(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE) -> DataFrame:
    """Paid and ledger totals of each provider of ``d``; a missing side is 0."""
    return ops.match_totals(*_sides(spark, tables_dir, d))


def variance_status(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE) -> DataFrame:
    """Each provider's variance and band for ``d``."""
    return ops.classify(ledger_match(spark, tables_dir, d))


def variance_report(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                    verbose: bool = False) -> DataFrame:
    """Report rows of ``d``; matched providers only when verbose."""
    return ops.variance_report(variance_status(spark, tables_dir, d), d, verbose)


def reconciliation_all_dates(spark: SparkSession, tables_dir: str,
                             statuses: Sequence[str] = ops.DEFAULT_STATUSES) -> DataFrame:
    """Reconciliation of every date of either side at once."""
    payments, lines = reconciliation_inputs(spark, tables_dir)
    return ops.reconcile_all_dates(payments, lines, statuses)


def settled_reconciliation(spark: SparkSession, tables_dir: str, d: dt.date | None = None) -> DataFrame:
    """Every date (or only ``d``) reconciled with SUBMITTED payments only and with settled payments
    counted too, so variances that settlement explains stand apart from real ones."""
    payments, lines = reconciliation_inputs(spark, tables_dir)
    return ops.reconcile_with_settled(payments, lines, d)


def ledger_page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed ledger paging run is complete."""
    return monitoring.ledger_page_completeness(Tables(spark, tables_dir).ledger_pages)


def replace_report_date(spark: SparkSession, report_path: str, new_rows: DataFrame) -> DataFrame:
    """Replace the stored rows of the dates in ``new_rows``; other dates stay; empty changes nothing.

    The new rows are kept whole beside the report until they are in place, so a stop loses no date.
    """
    rows = new_rows.select(*REPORT_COLUMNS, *[c for c in new_rows.columns if c not in REPORT_COLUMNS])
    if exists(spark, report_path):
        finish_swaps(spark, report_path, [REPORT_PARTITION], rows.schema)
        swap_partitions(rows, report_path, [REPORT_PARTITION], rows.schema)
    else:
        create_table(rows, report_path, [REPORT_PARTITION])
    return read_table(spark, report_path, new_rows.schema)


def run_reconciliation(spark: SparkSession, tables_dir: str | Source, report_path: str, d: dt.date = ANSWERED_BATCH_DATE,
                       statuses: Sequence[str] = ops.DEFAULT_STATUSES, at: dt.datetime | None = None) -> DataFrame:
    """The reconciliation job of date ``d``: compute, stamp, and replace the date in the report.

    Returns the rows of ``d`` (all providers, MATCHED included) with ``reconciled_at``.
    """
    payments, lines = reconciliation_inputs(spark, tables_dir)
    rows = stamp(ops.reconcile(payments, lines, d, statuses), "reconciled_at", at or dt.datetime.now(dt.timezone.utc))
    return (replace_report_date(spark, report_path, rows).filter(F.col(REPORT_PARTITION) == F.lit(d))
            .select(*REPORT_COLUMNS, "reconciled_at"))


def ledger_reconciliation(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                          statuses: Sequence[str] = ops.DEFAULT_STATUSES, store_dir: str | None = None) -> DataFrame:
    """Reconcile ``d`` and write the classified variance report; returns the rows of ``d``."""
    store = store_dir or new_run_dir(spark, "report-store")
    return run_reconciliation(spark, tables_dir, f"{store}/variance_report", d, statuses)


def finance_batch_summary(spark: SparkSession, tables_dir: str, d: dt.date = SUMMARY_BATCH_DATE) -> DataFrame:
    """One row for batch date ``d``: batch id, claims, total paid, outcomes and variance counts.

    Payment rows of ``d`` and the reconciliation rows of ``d`` are stacked and reduced by one
    aggregation, so there is exactly one row even when ``d`` has no payments.
    """
    payments, lines = reconciliation_inputs(spark, tables_dir)
    paid = payments.filter(F.col("payment_batch_date") == F.lit(d)).select(
        F.lit(True).alias("_payment"), "ach_batch_id", "final_payment_amount_usd", "payment_status",
        F.lit(None).cast("string").alias("status"))
    report = ops.reconcile(payments, lines, d).select(
        F.lit(False).alias("_payment"), F.lit(None).cast("string").alias("ach_batch_id"),
        F.lit(None).cast("decimal(18,2)").alias("final_payment_amount_usd"),
        F.lit(None).cast("string").alias("payment_status"), "status")
    status = F.col("payment_status")
    return paid.unionByName(report).agg(
        F.coalesce(F.min("ach_batch_id"), F.lit("N/A")).alias("ach_batch_id"),
        F.count_if(F.col("_payment")).alias("claim_count"),
        F.coalesce(F.sum("final_payment_amount_usd"), F.lit(0)).cast("decimal(28,2)").alias("total_amount_usd"),
        F.count_if(status == "SETTLED").alias("settled_count"),
        F.count_if(status == "REJECTED").alias("rejected_count"),
        F.count_if(status == "SUBMITTED").alias("submitted_count"),
        F.count_if(F.col("status") == "REVIEW").alias("review_count"),
        F.count_if(F.col("status") == "ALERT").alias("alert_count"),
    ).select(F.lit(d).alias("batch_date"), "ach_batch_id", "claim_count", "total_amount_usd", "settled_count",
             "rejected_count", "submitted_count", "review_count", "alert_count")


def provider_variance_history(spark: SparkSession, tables_dir: str,
                              statuses: Sequence[str] = ops.DEFAULT_STATUSES) -> DataFrame:
    """Per provider over all dates: reconciled dates, REVIEW and ALERT days, variance totals."""
    return monitoring.provider_variance_history(reconciliation_all_dates(spark, tables_dir, statuses))
