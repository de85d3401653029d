"""Processor responses: reading landed files and applying them to the payments table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import names
from claimflow.operators import monitoring
from claimflow.operators import responses as ops
from claimflow.plans import ANSWERED_BATCH_DATE, NEW_BATCH_DATE
from claimflow.plans.disbursement import PAYMENTS_PARTITION, payments_store, read_payments
from claimflow.session import new_run_dir
from claimflow.sinks.tables import discard, overwrite_partitions, stage, swap_partitions
from claimflow.sources import responses as src
from claimflow.sources.tables import Tables

# Expected-result SQL of the queries below (DuckDB dialect, views named after the tables).
_FOLDER_DATE = "try_cast(split_part(file_name, '/', 2) AS DATE)"
_CONF_ENTRIES = ("SELECT file_name, landed_at, {d} AS batch_date, CAST(pos AS INTEGER) AS position, "
                 "e.claim_id AS claim_id, e.settlement_date AS settlement_date FROM (SELECT file_name, landed_at, "
                 "unnest(settled_claims) AS e, unnest(range(len(settled_claims))) AS pos FROM {src} "
                 "WHERE settled_claims IS NOT NULL AND len(settled_claims) > 0)").replace("{d}", _FOLDER_DATE)
_REJ_ENTRIES = ("SELECT file_name, landed_at, {d} AS batch_date, CAST(pos AS INTEGER) AS position, "
                "e.claim_id AS claim_id, coalesce(e.rejection_code, 'UNKNOWN') AS rejection_code FROM ("
                "SELECT file_name, landed_at, unnest(rejected_claims) AS e, unnest(range(len(rejected_claims))) AS pos "
                "FROM {src} WHERE rejected_claims IS NOT NULL AND len(rejected_claims) > 0)").replace("{d}", _FOLDER_DATE)
_FIRST = "(SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at) = 1)"
CONFIRMATIONS_READ_SQL = _CONF_ENTRIES.format(src="settlement_files")
REJECTIONS_READ_SQL = _REJ_ENTRIES.format(src="rejection_files")
_LAST = ("SELECT * FROM ({e}) WHERE claim_id IS NOT NULL AND batch_date = DATE '2025-11-27' "
         "QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY landed_at DESC, file_name DESC, position DESC) = 1")
_LAST_CONF = _LAST.format(e=_CONF_ENTRIES.format(src=_FIRST.format(t="settlement_files")))
_LAST_REJ = _LAST.format(e=_REJ_ENTRIES.format(src=_FIRST.format(t="rejection_files")))
_B = "'ACH_20251127_schedule'"
APPLY_SETTLEMENTS_SQL = (
    "SELECT p.claim_id, p.member_id, p.provider_npi, p.final_payment_amount_usd, p.adjudication_decision, "
    "p.payment_batch_date, p.ach_batch_id, CASE WHEN c.claim_id IS NOT NULL THEN 'SETTLED' ELSE p.payment_status END "
    "AS payment_status, CASE WHEN c.claim_id IS NOT NULL THEN c.settlement_date ELSE p.settlement_date END "
    f"AS settlement_date, p.rejection_reason FROM payments p LEFT JOIN ({_LAST_CONF}) c "
    f"ON p.claim_id = c.claim_id AND p.ach_batch_id = {_B}")
APPLY_REJECTIONS_SQL = (
    "SELECT p.claim_id, p.member_id, p.provider_npi, p.final_payment_amount_usd, p.adjudication_decision, "
    "p.payment_batch_date, p.ach_batch_id, CASE WHEN r.claim_id IS NOT NULL THEN 'REJECTED' ELSE p.payment_status END "
    "AS payment_status, p.settlement_date, CASE WHEN r.claim_id IS NOT NULL THEN r.rejection_code "
    f"ELSE p.rejection_reason END AS rejection_reason FROM ({APPLY_SETTLEMENTS_SQL}) p LEFT JOIN ({_LAST_REJ}) r "
    f"ON p.claim_id = r.claim_id AND p.ach_batch_id = {_B}")
PROCESSOR_RESPONSE_APPLY_SQL = APPLY_REJECTIONS_SQL
MANUAL_REVIEW_REJECTIONS_SQL = f"SELECT * FROM ({REJECTIONS_READ_SQL}) WHERE rejection_code IN ('REJ-77', 'REJ-82')"
UNMATCHED_RESPONSES_SQL = (
    "SELECT e.kind, e.file_name, e.position, e.claim_id, p.ach_batch_id AS paid_batch_id FROM ("
    f"SELECT 'SETTLEMENT' AS kind, file_name, position, claim_id, batch_date FROM "
    f"({_CONF_ENTRIES.format(src=_FIRST.format(t='settlement_files'))}) UNION ALL "
    f"SELECT 'REJECTION', file_name, position, claim_id, batch_date FROM "
    f"({_REJ_ENTRIES.format(src=_FIRST.format(t='rejection_files'))})) e "
    "LEFT JOIN payments p ON e.claim_id = p.claim_id WHERE e.batch_date = DATE '2025-11-27' "
    f"AND (p.ach_batch_id IS NULL OR p.ach_batch_id <> {_B})")
REJECTION_CODE_SUMMARY_SQL = (
    "SELECT payment_batch_date, rejection_reason, count(*) AS rejected_count, "
    "CAST(sum(final_payment_amount_usd) AS DECIMAL(28,2)) AS total_amount_usd, "
    "coalesce(rejection_reason IN ('REJ-77', 'REJ-82'), false) AS manual_review FROM payments "
    "WHERE payment_status = 'REJECTED' GROUP BY payment_batch_date, rejection_reason")
SETTLEMENT_SLA_BREACHES_SQL = (
    "SELECT claim_id, provider_npi, payment_batch_date, payment_status, settlement_date, elapsed_business_days "
    "FROM (SELECT *, CAST((SELECT count(*) FROM range(payment_batch_date + 1, e + 1, INTERVAL 1 DAY) t(x) "
    "WHERE isodow(x) <= 5) AS INTEGER) AS elapsed_business_days FROM (SELECT *, CASE WHEN payment_status = 'SETTLED' "
    "AND settlement_date IS NOT NULL THEN settlement_date WHEN payment_status = 'SUBMITTED' THEN DATE '2025-11-28' "
    "END AS e FROM payments) WHERE e IS NOT NULL) WHERE elapsed_business_days > 2")
# All landed files at once: each date's entries apply to the batch of its earliest successful run.
_RUN_BATCH = ("SELECT batch_date AS d, 'ACH_' || strftime(batch_date, '%Y%m%d') || '_' || "
              "substr(arg_min(run_id, started_at), 1, 8) AS b FROM batch_runs WHERE state = 'success' GROUP BY batch_date")
_LAST_ALL = ("SELECT x.*, rb.b FROM ({e}) x JOIN ({rb}) rb ON x.batch_date = rb.d WHERE x.claim_id IS NOT NULL "
             "QUALIFY row_number() OVER (PARTITION BY x.claim_id, rb.b ORDER BY x.landed_at DESC, x.file_name DESC, "
             "x.position DESC) = 1")
_STREAM_SETTLED = (
    "SELECT p.claim_id, p.member_id, p.provider_npi, p.final_payment_amount_usd, p.adjudication_decision, "
    "p.payment_batch_date, p.ach_batch_id, CASE WHEN c.claim_id IS NOT NULL THEN 'SETTLED' ELSE p.payment_status END "
    "AS payment_status, CASE WHEN c.claim_id IS NOT NULL THEN c.settlement_date ELSE p.settlement_date END "
    "AS settlement_date, p.rejection_reason FROM payments p LEFT JOIN ("
    + _LAST_ALL.format(e=_CONF_ENTRIES.format(src=_FIRST.format(t="settlement_files")), rb=_RUN_BATCH)
    + ") c ON p.claim_id = c.claim_id AND p.ach_batch_id = c.b")
RESPONSES_STREAM_SQL = (
    "SELECT p.claim_id, p.member_id, p.provider_npi, p.final_payment_amount_usd, p.adjudication_decision, "
    "p.payment_batch_date, p.ach_batch_id, CASE WHEN r.claim_id IS NOT NULL THEN 'REJECTED' ELSE p.payment_status END "
    "AS payment_status, p.settlement_date, CASE WHEN r.claim_id IS NOT NULL THEN r.rejection_code "
    f"ELSE p.rejection_reason END AS rejection_reason FROM ({_STREAM_SETTLED}) p LEFT JOIN ("
    + _LAST_ALL.format(e=_REJ_ENTRIES.format(src=_FIRST.format(t="rejection_files")), rb=_RUN_BATCH)
    + ") r ON p.claim_id = r.claim_id AND p.ach_batch_id = r.b")


def confirmations_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per settled-claim entry of every delivery."""
    return src.confirmation_entries(Tables(spark, tables_dir).settlement_files)


def rejections_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rejected-claim entry of every delivery, missing codes as UNKNOWN."""
    return src.rejection_entries(Tables(spark, tables_dir).rejection_files)


def first_delivery_entries(t: Tables, d: dt.date | None = None):
    """Entries of first deliveries only: (confirmations, rejections), of batch date ``d`` when given.

    The date is the file name's folder, so files of other dates are dropped before any array is
    exploded or any delivery deduplicated.
    """
    settled, rejected = t.settlement_files, t.rejection_files
    if d is not None:
        of_date = src.folder_date(F.col("file_name")) == F.lit(d)
        settled, rejected = settled.filter(of_date), rejected.filter(of_date)
    return (src.confirmation_entries(ops.first_deliveries(settled)),
            src.rejection_entries(ops.first_deliveries(rejected)))


def apply_settlements(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                      batch_id: str | None = None) -> DataFrame:
    """Every payments row after the confirmations of ``d`` marked batch ``batch_id`` settled."""
    t = Tables(spark, tables_dir)
    conf, _ = first_delivery_entries(t, d)
    return ops.apply_settlements(t.payments, conf, d, batch_id or names.scheduled_batch_id(d))


def apply_rejections(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                     batch_id: str | None = None) -> DataFrame:
    """Every payments row after settlements and then rejections of ``d``."""
    t = Tables(spark, tables_dir)
    conf, rej = first_delivery_entries(t, d)
    return ops.apply_responses(t.payments, conf, rej, d, batch_id or names.scheduled_batch_id(d))


def manual_review_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection entries coded REJ-77 or REJ-82, over all batch dates and deliveries."""
    return ops.manual_review(rejections_read(spark, tables_dir))


def unmatched_responses(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                        batch_id: str | None = None) -> DataFrame:
    """Response entries of ``d`` that update no payment of the batch."""
    t = Tables(spark, tables_dir)
    conf, rej = first_delivery_entries(t, d)
    return ops.unmatched_responses(conf, rej, t.payments, d, batch_id or names.scheduled_batch_id(d))


def rejection_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payments per batch date and code, marking codes that need manual processing."""
    return monitoring.rejection_code_summary(Tables(spark, tables_dir).payments)


def settlement_sla_breaches(spark: SparkSession, tables_dir: str, as_of: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Payments not settled within two business days of their batch date."""
    return monitoring.settlement_sla_breaches(Tables(spark, tables_dir).payments, as_of)


LATE_RESPONSE_FILES_SQL = (
    "SELECT kind, file_name, batch_date, first_landed_at, deliveries, business_days_after_batch, "
    "business_days_after_batch > 2 AS late FROM (SELECT *, CAST((SELECT count(*) FROM range(batch_date + 1, "
    "CAST(first_landed_at AS DATE) + 1, INTERVAL 1 DAY) t(x) WHERE isodow(x) <= 5) AS INTEGER) "
    "AS business_days_after_batch FROM (SELECT kind, file_name, " + _FOLDER_DATE + " AS batch_date, "
    "min(landed_at) AS first_landed_at, count(DISTINCT landed_at) AS deliveries FROM ("
    "SELECT 'SETTLEMENT' AS kind, file_name, landed_at FROM settlement_files UNION ALL "
    "SELECT 'REJECTION', file_name, landed_at FROM rejection_files) GROUP BY kind, file_name))")


def late_response_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response files by first landing against the two-business-day settlement target.

    One row per landed file (settlement or rejection): its batch date, first landing, number of
    deliveries, and business days from the batch date to the first landing; late above two.
    """
    t = Tables(spark, tables_dir)
    return monitoring.response_file_timeliness(t.settlement_files, t.rejection_files)


def apply_to_store(spark: SparkSession, payments_path: str, confirmations: DataFrame, rejections: DataFrame,
                   d: dt.date, batch_id: str) -> DataFrame:
    """Apply one batch date's entries to the stored payments, rewriting only touched partitions.

    Only payments of ``batch_id`` can change, so only the batch-date partitions holding them are
    recomputed and swapped.
    """
    payments = read_payments(spark, payments_path)
    of_batch = payments.filter(F.col("ach_batch_id") == F.lit(batch_id))
    touched_dates = of_batch.select(PAYMENTS_PARTITION).distinct()
    in_touched = payments.join(F.broadcast(touched_dates), PAYMENTS_PARTITION, "left_semi")
    swap_partitions(ops.apply_responses(in_touched, confirmations, rejections, d, batch_id),
                    payments_path, [PAYMENTS_PARTITION], schemas.PAYMENTS)
    return read_payments(spark, payments_path)


def processor_response_apply(spark: SparkSession, tables_dir: str, d: dt.date = ANSWERED_BATCH_DATE,
                             batch_id: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Apply the settlement and rejection files of ``d`` to payments; returns the updated table.

    The manual-review list of the date is written next to the payments as ``manual_review``.
    """
    t = Tables(spark, tables_dir)
    store = store_dir or new_run_dir(spark, "payment-store")
    path = payments_store(spark, store, t.payments)
    run_dir = new_run_dir(spark, f"responses-{d:%Y%m%d}")
    conf, rej = first_delivery_entries(t, d)
    conf = stage(conf, f"{run_dir}/confirmations")
    rej = stage(rej, f"{run_dir}/rejections")
    overwrite_partitions(ops.manual_review(rej), f"{store}/manual_review", ["batch_date"])
    updated = apply_to_store(spark, path, conf, rej, d, batch_id or names.scheduled_batch_id(d))
    discard(spark, run_dir)
    return updated
