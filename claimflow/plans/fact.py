"""The claim payment fact and the data-quality checks that explain its row counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.keys import payment_id as payment_key
from claimflow.operators import fact as ops
from claimflow.operators import monitoring
from claimflow.session import new_run_dir
from claimflow.sinks.tables import create_table, discard, exists, finish_swaps, partition_values, stage, swap_partitions, write_table
from claimflow.sources.tables import Tables, read_table

FACT_PARTITION = "payment_batch_date"

_BASE = ("SELECT a.claim_id, a.member_id, a.provider_npi, a.final_payment_amount_usd, a.adjudication_decision, "
         "p.payment_batch_date, p.ach_batch_id, p.payment_status, p.settlement_date, p.rejection_reason "
         "FROM adjudications a JOIN payments p ON a.claim_id = p.claim_id")
FACT_PAYMENT_JOIN_SQL = _BASE
FACT_WITH_GL_STATUS_SQL = ("SELECT b.*, r.gl_reconciliation_status, r.gl_posting_date, r.variance_amount_usd "
                           f"FROM ({_BASE}) b LEFT JOIN gl_reconciliation r "
                           "ON b.ach_batch_id = r.ach_batch_id AND b.claim_id = r.claim_id")
PAYMENT_ID_SQL = ("SELECT claim_id, payment_batch_date, "
                  "md5(claim_id || '-' || strftime(payment_batch_date, '%Y-%m-%d')) AS payment_id FROM payments")
PAYMENT_FACT_ROWS_SQL = ("SELECT md5(claim_id || '-' || strftime(payment_batch_date, '%Y-%m-%d')) AS payment_id, * "
                         f"FROM ({FACT_WITH_GL_STATUS_SQL})")
PAYMENT_FACT_LATEST_ROWS_SQL = PAYMENT_FACT_ROWS_SQL.replace(
    "FROM adjudications a JOIN payments p",
    "FROM (SELECT * FROM adjudications QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY adjudicated_at "
    "DESC NULLS LAST, provider_npi ASC NULLS FIRST, final_payment_amount_usd ASC NULLS FIRST, "
    "adjudication_decision ASC NULLS FIRST, network_status ASC NULLS FIRST, member_id ASC NULLS FIRST) = 1) a "
    "JOIN payments p")
GL_STATUS_CONFLICTS_SQL = ("SELECT ach_batch_id, claim_id, count(*) AS row_count, "
                           "count(DISTINCT gl_reconciliation_status) AS status_count FROM gl_reconciliation "
                           "GROUP BY ach_batch_id, claim_id HAVING count(*) >= 2")
ORPHAN_PAYMENTS_SQL = "SELECT * FROM payments WHERE claim_id NOT IN (SELECT claim_id FROM adjudications)"
REJECTED_UNRETRIED_CLAIMS_SQL = (
    "SELECT p.claim_id, p.provider_npi, p.payment_batch_date, p.rejection_reason, p.final_payment_amount_usd, "
    "a.payable_rows FROM payments p JOIN (SELECT claim_id, count(*) AS payable_rows FROM adjudications "
    "WHERE adjudication_decision IN ('APPROVED', 'PARTIAL') GROUP BY claim_id) a ON p.claim_id = a.claim_id "
    "WHERE p.payment_status = 'REJECTED'")
PAID_THEN_DENIED_CLAIMS_SQL = (
    "SELECT p.claim_id, p.provider_npi, p.payment_status, p.payment_batch_date, p.final_payment_amount_usd, "
    "l.adjudicated_at AS denied_at FROM payments p JOIN (SELECT * FROM (SELECT *, row_number() OVER ("
    "PARTITION BY claim_id ORDER BY adjudicated_at DESC, provider_npi ASC NULLS FIRST, "
    "final_payment_amount_usd ASC NULLS FIRST, adjudication_decision ASC NULLS FIRST, "
    "network_status ASC NULLS FIRST, member_id ASC NULLS FIRST) AS rn FROM adjudications "
    "WHERE adjudicated_at IS NOT NULL) WHERE rn = 1) l ON p.claim_id = l.claim_id "
    "WHERE p.payment_status IN ('SUBMITTED', 'SETTLED') AND l.adjudication_decision = 'DENIED'")


GL_STATUS_SUMMARY_SQL = (
    "SELECT p.ach_batch_id, min(p.payment_batch_date) AS payment_batch_date, count(*) AS payment_count, "
    "count(*) FILTER (WHERE g.m > 0) AS matched_count, count(*) FILTER (WHERE g.u > 0) AS unmatched_count, "
    "count(*) FILTER (WHERE g.pe > 0) AS pending_count, count(*) FILTER (WHERE g.claim_id IS NULL) AS missing_count, "
    "CAST(coalesce(sum(g.v), 0) AS DECIMAL(28,2)) AS variance_usd FROM payments p LEFT JOIN ("
    "SELECT ach_batch_id, claim_id, count(*) FILTER (WHERE gl_reconciliation_status = 'MATCHED') AS m, "
    "count(*) FILTER (WHERE gl_reconciliation_status = 'UNMATCHED') AS u, "
    "count(*) FILTER (WHERE gl_reconciliation_status = 'PENDING') AS pe, sum(variance_amount_usd) AS v "
    "FROM gl_reconciliation GROUP BY ach_batch_id, claim_id) g "
    "ON p.ach_batch_id = g.ach_batch_id AND p.claim_id = g.claim_id GROUP BY p.ach_batch_id")


def _t(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.adjudications, t.payments, t.gl_reconciliation


def fact_payment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision of each claim with the claim's payment record."""
    adjudications, payments, _ = _t(spark, tables_dir)
    return ops.fact_base(adjudications, payments)


def fact_with_gl_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision-payment pairs with claim-level ledger status where a status row exists."""
    adjudications, payments, gl = _t(spark, tables_dir)
    return ops.with_gl_status(ops.fact_base(adjudications, payments), gl)


def payment_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surrogate payment key of every payment record."""
    payments = Tables(spark, tables_dir).payments
    return payments.select("claim_id", "payment_batch_date",
                           payment_key(F.col("claim_id"), F.col("payment_batch_date")).alias("payment_id"))


def build_fact(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None,
               latest_only: bool = False) -> DataFrame:
    """The full 15-column fact over the tables, keyed and stamped, without writing it."""
    adjudications, payments, gl = _t(spark, tables_dir)
    return ops.payment_fact(adjudications, payments, gl, loaded_at or dt.datetime.now(dt.timezone.utc), latest_only)


def payment_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim payment fact as a query: every decision of each paid claim with payment and ledger status."""
    return build_fact(spark, tables_dir)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PAYMENT_FACT)


def payment_fact_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the fact in full, write it partitioned by batch date, and return it read back."""
    store = store_dir or new_run_dir(spark, "fact-store")
    path = f"{store}/payment_fact"
    write_table(build_fact(spark, tables_dir), path, [FACT_PARTITION])
    return read_fact(spark, path)


def payment_fact_latest_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with only the newest decision of each claim."""
    return build_fact(spark, tables_dir, latest_only=True)


def high_water_mark(spark: SparkSession, target_path: str) -> dt.date | None:
    """Latest batch date of the stored fact; None when the target is missing or empty.

    The fact is partitioned by batch date and Spark writes no folder for an empty partition, so the
    mark is the largest partition folder name: a listing, not a scan of the fact.
    """
    values = partition_values(spark, target_path, FACT_PARTITION)
    return dt.date.fromisoformat(values[-1]) if values else None


def open_fact(spark: SparkSession, target_path: str) -> bool:
    """Finish the swaps that a stopped load left in the stored fact; False if nothing is stored yet."""
    if not exists(spark, target_path):
        return False
    finish_swaps(spark, target_path, [FACT_PARTITION], schemas.PAYMENT_FACT)
    return True


def upsert_store(spark: SparkSession, target_path: str, new_rows: DataFrame) -> DataFrame:
    """Replace target rows by ``payment_id`` with ``new_rows``, rewriting only touched partitions.

    A payment id contains its batch date, so the touched partitions are the batch dates of the new rows.
    Their new contents are kept whole beside the table until they are in place; the next load finishes
    what a stopped one left. Returns the target.
    """
    if not open_fact(spark, target_path):
        create_table(new_rows, target_path, [FACT_PARTITION])
        return read_fact(spark, target_path)
    run_dir = new_run_dir(spark, "fact-upsert")
    new_rows = stage(new_rows, run_dir, schemas.PAYMENT_FACT)
    # One row per batch date: bounded by the calendar, not by the data volume.
    dates = [r[0] for r in new_rows.select(FACT_PARTITION).distinct().collect()]
    if dates:
        target = read_fact(spark, target_path).filter(F.col(FACT_PARTITION).isin(dates))
        swap_partitions(ops.upsert(target, new_rows), target_path, [FACT_PARTITION], schemas.PAYMENT_FACT)
    discard(spark, run_dir)
    return read_fact(spark, target_path)


def refresh_fact(spark: SparkSession, rows: DataFrame, target_path: str) -> DataFrame:
    """Bring the stored fact to ``rows``, the full fact as it is now, rewriting only dates that changed.

    Responses change payments of dates that are long loaded, which an incremental load never visits
    again. All target rows of a ``payment_id`` that differs are replaced by its new rows with their
    ``_loaded_at``; every other row keeps its own, so a second run changes nothing. A date whose rows
    have all gone fails the job before anything is written: a source table is then incomplete.
    Returns the target.
    """
    if not open_fact(spark, target_path):
        create_table(rows, target_path, [FACT_PARTITION])
        return read_fact(spark, target_path)
    run_dir = new_run_dir(spark, "fact-refresh")
    target = read_fact(spark, target_path)
    changed = stage(ops.changed_payments(target, rows), run_dir)
    # Two numbers per batch date: bounded by the calendar.
    dates = changed.groupBy(FACT_PARTITION).agg(F.sum("rows_after").alias("rows_after")).collect()
    if dates:
        of_dates = F.col(FACT_PARTITION).isin([r[0] for r in dates])
        ids = changed.select("payment_id")
        kept = target.filter(of_dates).join(ids, "payment_id", "left_anti")
        emptied = {r[0] for r in dates if not r["rows_after"]}
        if emptied - {r[0] for r in kept.filter(F.col(FACT_PARTITION).isin(list(emptied))).select(FACT_PARTITION).distinct().collect()}:
            raise RuntimeError(f"no rows are left for {sorted(map(str, emptied))}; load the fact in full if that is right")
        new_rows = rows.filter(of_dates).join(ids, "payment_id", "left_semi")
        swap_partitions(kept.unionByName(new_rows), target_path, [FACT_PARTITION], schemas.PAYMENT_FACT)
    discard(spark, run_dir)
    return read_fact(spark, target_path)


def load_increment(spark: SparkSession, rows: DataFrame, target_path: str, lookback_days: int = 0) -> DataFrame:
    """Incremental load of fact ``rows`` into the stored fact at ``target_path``.

    Reads the high-water mark from the target, keeps rows dated strictly after it (all rows for a
    missing or empty target) and upserts them by ``payment_id``. What a stopped load left is put in
    place before the mark is read. A run with no newer dates changes nothing. Returns the target after
    the run.
    """
    open_fact(spark, target_path)
    mark = high_water_mark(spark, target_path)
    return upsert_store(spark, target_path, ops.increment(rows, mark, lookback_days))


def gl_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch and claim pairs with several ledger status rows."""
    return monitoring.gl_status_conflicts(Tables(spark, tables_dir).gl_reconciliation)


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records whose claim has no decision row."""
    t = Tables(spark, tables_dir)
    return monitoring.orphan_payments(t.payments, t.adjudications)


def paid_then_denied_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid claims whose newest decision is now a denial."""
    t = Tables(spark, tables_dir)
    return monitoring.paid_then_denied(t.payments, t.adjudications)


def rejected_unretried_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payments whose claim still has a payable decision."""
    t = Tables(spark, tables_dir)
    return monitoring.rejected_unretried(t.payments, t.adjudications)


def gl_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment batch: payments and their claim-level ledger statuses, missing rows and variance."""
    t = Tables(spark, tables_dir)
    return monitoring.gl_status_summary(t.payments, t.gl_reconciliation)
