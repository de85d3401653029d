"""The daily payment batch: provider totals, the disbursement file, and recording the payments.

Order of work in ``run_daily_batch`` (recording comes before the file is written, so a failure
between the two can never pay a batch twice):

1. refuse a submission at or after 17:00 US Eastern;
2. select payable claims for ``d`` and hold back providers whose entry cannot be rendered;
3. stage the batch (with bank details) in the run folder, cutting its lineage: the selection
   anti-joins the payments table that step 5 appends to;
4. stop if a claim id occurs twice in the batch;
5. append the batch to payments (existing claim rows win, so a rerun adds nothing);
6. write the file from all payments recorded for ``d`` and check it by reading it back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import ach, names
from claimflow.operators import claims as claim_ops
from claimflow.operators import disbursement as ops
from claimflow.operators import monitoring
from claimflow.operators.common import global_row_number
from claimflow.plans import NEW_BATCH_DATE
from claimflow.plans import claims as claim_sql
from claimflow.plans.files import write_recorded_files
from claimflow.session import new_run_dir
from claimflow.sinks.tables import append_rows, create_table, exists, finish_swaps, insert_new, overwrite_partitions, stage
from claimflow.sinks.text import write_single_text_file
from claimflow.sources.tables import Source, Tables, read_table

PAYMENTS_PARTITION = "payment_batch_date"

# Expected-result SQL of the queries below (DuckDB dialect, views named after the tables).
_PAYABLE = claim_sql.PAYABLE_CLAIMS_SQL
PROVIDER_DISBURSEMENTS_SQL = (
    "SELECT provider_npi, arg_min({'r': provider_routing_number, 'a': provider_account_number}, claim_id).r "
    "AS routing_number, arg_min({'r': provider_routing_number, 'a': provider_account_number}, claim_id).a "
    "AS account_number, CAST(sum(final_payment_amount_usd) AS DECIMAL(28,2)) AS total_amount, "
    "list(claim_id ORDER BY claim_id) AS claim_ids, min(claim_id) AS first_claim_id "
    f"FROM ({_PAYABLE}) GROUP BY provider_npi")
_CENTS = "CAST(trunc(total_amount * 100) AS BIGINT)"
ACH_ENTRY_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT provider_npi, '{name}' AS problem, total_amount FROM ({PROVIDER_DISBURSEMENTS_SQL}) WHERE {cond}"
    for name, cond in [("ROUTING_NULL", "routing_number IS NULL"),
                       ("ROUTING_SHORT", "length(routing_number) < 9"),
                       ("ACCOUNT_NULL", "account_number IS NULL"),
                       ("ACCOUNT_LONG", "length(account_number) > 17"),
                       ("AMOUNT_WIDTH", f"length(CAST({_CENTS} AS VARCHAR)) > 10")])
_FILE_BATCH = (f"SELECT * FROM ({PROVIDER_DISBURSEMENTS_SQL}) WHERE provider_npi NOT IN "
               f"(SELECT provider_npi FROM ({ACH_ENTRY_VALIDATION_SQL}))")
_SEQUENCED = f"SELECT *, row_number() OVER (ORDER BY first_claim_id) AS entry_seq FROM ({_FILE_BATCH})"
ACH_ENTRY_SEQUENCE_SQL = f"SELECT provider_npi, first_claim_id, entry_seq FROM ({_SEQUENCED})"
AMOUNT_CENTS_SQL = f"SELECT provider_npi, total_amount, {_CENTS} AS amount_cents FROM ({PROVIDER_DISBURSEMENTS_SQL})"
_TOTALS = (f"SELECT DATE '2025-11-28' AS batch_date, count(*) AS entry_count, "
           f"CAST(coalesce(sum({_CENTS}), 0) AS BIGINT) AS total_cents, "
           f"CAST(coalesce(sum(len(claim_ids)), 0) AS BIGINT) AS claim_count FROM ({_FILE_BATCH})")
ACH_CONTROL_TOTALS_SQL = _TOTALS
BATCH_NAMES_SQL = (
    "SELECT run_id, batch_date, 'ACH_' || strftime(batch_date, '%Y%m%d') || '_' || substr(run_id, 1, 8) "
    "AS ach_batch_id, 'ach/' || strftime(batch_date, '%Y-%m-%d') || '/INSURER_ACH_' || strftime(batch_date, '%Y%m%d') "
    "|| '.ach' AS outbound_path, 'confirmations/' || strftime(batch_date, '%Y-%m-%d') || '/ACH_' || "
    "strftime(batch_date, '%Y%m%d') || '_CONFIRM.json' AS confirmation_path, 'rejections/' || "
    "strftime(batch_date, '%Y-%m-%d') || '/ACH_' || strftime(batch_date, '%Y%m%d') || '_REJECT.json' "
    "AS rejection_path FROM batch_runs")
_FILE_HEADER = ("printf('%-94s', '101 ' || printf('%-10s', '1234567890') || printf('%-23s', 'INSURER HEALTH PLAN') "
                "|| strftime(batch_date, '%y%m%d') || '00094101')")
_BATCH_HEADER = ("printf('%-94s', '5220' || printf('%-16s', 'INSURER HEALTH PLAN') || printf('%-10s', '1234567890') "
                 "|| 'CLMPAY' || strftime(batch_date, '%y%m%d') || '   1' || printf('%-8s', '1234567890') || '0000001')")
ACH_HEADER_RECORDS_SQL = (f"SELECT batch_date, 'FILE_HEADER' AS record_type, {_FILE_HEADER} AS line "
                          "FROM (SELECT DISTINCT batch_date FROM batch_runs) UNION ALL "
                          f"SELECT batch_date, 'BATCH_HEADER', {_BATCH_HEADER} FROM (SELECT DISTINCT batch_date FROM batch_runs)")
_ENTRY_LINE = (f"'622' || substr(routing_number, 1, 9) || printf('%-17s', account_number) || printf('%010d', {_CENTS}) "
               "|| printf('%-15s', 'CLAIM PAYMENT') || 'INSURER' || '0' || '12345678' || printf('%07d', entry_seq)")
ACH_ENTRY_RECORDS_SQL = (f"SELECT provider_npi, entry_seq, 'ENTRY' AS record_type, {_ENTRY_LINE} AS line "
                         f"FROM ({_SEQUENCED})")
_BATCH_CONTROL = ("'820000000' || printf('%06d', entry_count) || printf('%012d', total_cents) || repeat('0', 12) "
                  "|| printf('%-10s', '1234567890') || repeat(' ', 39) || '0000001'")
_FILE_CONTROL = ("printf('%-94s', '9000001000001' || repeat(' ', 6) || printf('%08d', entry_count) || "
                 "printf('%012d', total_cents) || repeat('0', 12) || repeat(' ', 39))")
ACH_CONTROL_RECORDS_SQL = (f"SELECT batch_date, 'BATCH_CONTROL' AS record_type, {_BATCH_CONTROL} AS line "
                           f"FROM ({_TOTALS}) WHERE entry_count > 0 UNION ALL "
                           f"SELECT batch_date, 'FILE_CONTROL', {_FILE_CONTROL} FROM ({_TOTALS}) WHERE entry_count > 0")
ACH_FILE_LINES_SQL = (
    f"SELECT CAST(1 AS BIGINT) AS line_no, 'FILE_HEADER' AS record_type, {_FILE_HEADER} AS line "
    f"FROM ({_TOTALS}) WHERE entry_count > 0 UNION ALL "
    f"SELECT 2, 'BATCH_HEADER', {_BATCH_HEADER} FROM ({_TOTALS}) WHERE entry_count > 0 UNION ALL "
    f"SELECT entry_seq + 2, 'ENTRY', {_ENTRY_LINE} FROM ({_SEQUENCED}) UNION ALL "
    f"SELECT entry_count + 3, 'BATCH_CONTROL', {_BATCH_CONTROL} FROM ({_TOTALS}) WHERE entry_count > 0 UNION ALL "
    f"SELECT entry_count + 4, 'FILE_CONTROL', {_FILE_CONTROL} FROM ({_TOTALS}) WHERE entry_count > 0")
ACH_FILE_WRITE_SQL = f"SELECT line_no, line FROM ({ACH_FILE_LINES_SQL})"
_SUBMISSIONS = ("SELECT claim_id, member_id, provider_npi, final_payment_amount_usd, adjudication_decision, "
                "DATE '2025-11-28' AS payment_batch_date, 'ACH_20251128_schedule' AS ach_batch_id, "
                "'SUBMITTED' AS payment_status, CAST(NULL AS DATE) AS settlement_date, "
                "CAST(NULL AS VARCHAR) AS rejection_reason FROM ({src})")
SUBMISSION_RECORDS_SQL = _SUBMISSIONS.format(src=_PAYABLE)
PAYMENTS_INSERT_NEW_SQL = (f"SELECT * FROM payments UNION ALL SELECT * FROM ({SUBMISSION_RECORDS_SQL}) "
                           "WHERE claim_id NOT IN (SELECT claim_id FROM payments)")
DAILY_PAYMENT_BATCH_SQL = _SUBMISSIONS.format(
    src=f"SELECT * FROM ({_PAYABLE}) WHERE provider_npi NOT IN (SELECT provider_npi FROM ({ACH_ENTRY_VALIDATION_SQL}))")
_LOCAL = "timezone('America/New_York', file_submitted_at)"
CUTOFF_CHECK_SQL = (f"SELECT run_id, batch_date, file_submitted_at, {_LOCAL} AS local_submitted_at, "
                    f"hour({_LOCAL}) >= 17 AS late FROM batch_runs WHERE file_submitted_at IS NOT NULL")
PROCESSING_DATE_ROLLOVER_SQL = (
    "SELECT run_id, batch_date, file_submitted_at, CASE WHEN h < 17 AND isodow(l) <= 5 THEN l "
    "WHEN isodow(l) = 5 THEN l + 3 WHEN isodow(l) = 6 THEN l + 2 ELSE l + 1 END AS processing_date "
    f"FROM (SELECT *, CAST({_LOCAL} AS DATE) AS l, hour({_LOCAL}) AS h FROM batch_runs "
    "WHERE file_submitted_at IS NOT NULL)")


def submission_records(claims: DataFrame, d: dt.date, batch_id: str) -> DataFrame:
    """Payable claims shaped as payment records: batch date, batch id, SUBMITTED, no outcome yet."""
    return claims.select("claim_id", "member_id", "provider_npi", "final_payment_amount_usd",
                         "adjudication_decision", F.lit(d).alias("payment_batch_date"),
                         F.lit(batch_id).alias("ach_batch_id"), F.lit("SUBMITTED").alias("payment_status"),
                         F.lit(None).cast("date").alias("settlement_date"),
                         F.lit(None).cast("string").alias("rejection_reason"))


def _totals(t: Tables, d: dt.date, checkpoint: bool = False, claim_ids: bool = True):
    """(provider totals, entry problems, file batch) of ``d``.

    With ``checkpoint`` the provider totals (one row per provider) are checkpointed to the shared
    checkpoint folder first, so the numbering passes of the file do not recompute the claim
    selection. Without ``claim_ids`` the totals carry a claim count instead of the id list, which
    is all the file needs.
    """
    claims = claim_ops.payable_claims(t.adjudications, t.provider_bank, t.payments, d)
    totals = ops.provider_totals(claims) if claim_ids else ops.entry_totals(claims)
    if checkpoint:
        totals = totals.checkpoint(eager=True)
    problems = ops.entry_problems(totals)
    return totals, problems, ops.file_batch(totals, problems)


def provider_disbursements(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Per provider of the batch: total of rounded amounts, claim ids, first claim's bank details."""
    return _totals(Tables(spark, tables_dir), d)[0]


def ach_entry_validation(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Batch providers whose bank details or amount cannot be rendered; they are held out."""
    return _totals(Tables(spark, tables_dir), d)[1]


def ach_entry_sequence(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Entry sequence numbers of the file batch, by smallest claim id."""
    batch = _totals(Tables(spark, tables_dir), d, checkpoint=True, claim_ids=False)[2]
    return ops.sequence_entries(batch).select("provider_npi", "first_claim_id", "entry_seq")


def amount_cents(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Each provider's total in whole cents, fraction dropped toward zero."""
    return ops.with_cents(_totals(Tables(spark, tables_dir), d)[0])


def ach_control_totals(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Entry count, total cents and claim count of the file batch of ``d``."""
    return ops.control_totals(_totals(Tables(spark, tables_dir), d, claim_ids=False)[2], d)


def batch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's batch id and file paths."""
    return monitoring.batch_names(Tables(spark, tables_dir).batch_runs)


def ach_header_records(spark: SparkSession, tables_dir: str, company_id: str = ach.COMPANY_ID,
                       company_name: str = ach.COMPANY_NAME) -> DataFrame:
    """File and batch header lines for every batch date of the runs."""
    dates = Tables(spark, tables_dir).batch_runs.select("batch_date").distinct()
    return ops.header_records(dates, company_id, company_name)


def ach_entry_records(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                      company_id: str = ach.COMPANY_ID) -> DataFrame:
    """One entry line per provider of the file batch."""
    batch = _totals(Tables(spark, tables_dir), d, checkpoint=True, claim_ids=False)[2]
    return ops.entry_records(ops.sequence_entries(batch), company_id)


def ach_control_records(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                        company_id: str = ach.COMPANY_ID) -> DataFrame:
    """Batch control and file control lines of the file batch."""
    return ops.control_records(ops.control_totals(_totals(Tables(spark, tables_dir), d, claim_ids=False)[2], d),
                               company_id)


def ach_file_lines(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                   company_id: str = ach.COMPANY_ID, company_name: str = ach.COMPANY_NAME) -> DataFrame:
    """The whole disbursement file of ``d`` as numbered lines."""
    batch = _totals(Tables(spark, tables_dir), d, checkpoint=True, claim_ids=False)[2]
    return ops.file_lines(ops.sequence_entries(batch), d, company_id, company_name)


def write_ach_file(lines: DataFrame, outbound_root: str, d: dt.date) -> str | None:
    """Write the file of ``d`` under ``outbound_root``; None (and no file) for an empty batch."""
    target = f"{outbound_root.rstrip('/')}/{names.outbound_relative_path(d)}"
    return target if write_single_text_file(lines, target) else None


def read_ach_file(spark: SparkSession, path: str) -> DataFrame:
    """A written file back as (line_no, line), numbered in file order."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    return global_row_number(raw, ["_pos"], "line_no").select("line_no", "line")


def ach_file_write(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                   outbound_root: str | None = None) -> DataFrame:
    """Write the file of ``d`` into the outbound folder and return it read back."""
    root = outbound_root or new_run_dir(spark, "outbound")
    path = write_ach_file(ach_file_lines(spark, tables_dir, d), root, d)
    if path is None:
        return spark.createDataFrame([], "line_no bigint, line string")
    return read_ach_file(spark, path)


def submission_records_query(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                             batch_id: str | None = None) -> DataFrame:
    """Payable claims of ``d`` as SUBMITTED payment records of batch ``batch_id``."""
    t = Tables(spark, tables_dir)
    claims = claim_ops.payable_claims(t.adjudications, t.provider_bank, t.payments, d)
    return submission_records(claims, d, batch_id or names.scheduled_batch_id(d))


def cutoff_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File submissions flagged late at or after 17:00 US Eastern."""
    return monitoring.cutoff_check(Tables(spark, tables_dir).batch_runs)


def processing_date_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day each submitted file is processed by the payment processor."""
    return monitoring.processing_date_rollover(Tables(spark, tables_dir).batch_runs)


# ---------------------------------------------------------------------------------------------
# Payments store and the daily job


def payments_store(spark: SparkSession, store_dir: str, landed: DataFrame) -> str:
    """The writable payments table of a store folder, created from the ``landed`` payments on first use.
    Swaps that a stopped job left are finished first."""
    path = f"{store_dir.rstrip('/')}/payments"
    if exists(spark, path):
        finish_swaps(spark, path, [PAYMENTS_PARTITION], schemas.PAYMENTS)
    else:
        create_table(landed, path, [PAYMENTS_PARTITION])
    return path


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PAYMENTS)


def record_payments(spark: SparkSession, payments_path: str, submissions: DataFrame, run_dir: str) -> DataFrame:
    """Append submissions whose claim is not yet in payments; returns the rows appended."""
    new_rows = stage(insert_new(read_payments(spark, payments_path), submissions, "claim_id"),
                     f"{run_dir}/appended", schemas.PAYMENTS)
    if not new_rows.isEmpty():
        append_rows(new_rows, payments_path, [PAYMENTS_PARTITION])
    return new_rows


def payments_insert_new(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                        store_dir: str | None = None) -> DataFrame:
    """Append the submissions of ``d`` to payments; existing claim rows win. Returns the new table."""
    store = store_dir or new_run_dir(spark, "payments-store")
    t = Tables(spark, tables_dir)
    path = payments_store(spark, store, t.payments)
    claims = claim_ops.payable_claims(t.adjudications, t.provider_bank, read_payments(spark, path), d)
    run_dir = new_run_dir(spark, "insert")
    submissions = stage(submission_records(claims, d, names.scheduled_batch_id(d)), f"{run_dir}/submissions")
    record_payments(spark, path, submissions, run_dir)
    return read_payments(spark, path)


def is_after_cutoff(at: dt.datetime, hour: int = monitoring.CUTOFF_HOUR) -> bool:
    """True when ``at`` is at or after ``hour``:00 US Eastern wall-clock time."""
    return at.astimezone(ZoneInfo("America/New_York")).hour >= hour


@dataclass
class BatchRun:
    """Outcome of one daily run."""

    batch_id: str
    batch: DataFrame          # recorded rows, payments layout
    held_back: DataFrame      # providers whose entries could not be rendered (also under held_back/)
    payments_path: str
    file_path: str | None


def run_submission(batch_runs: DataFrame, d: dt.date, run_id: str | None) -> tuple[str, dt.datetime]:
    """The id of run ``run_id``, else of the scheduled run of ``d``, and the instant its file was sent.

    A run that hasn't sent its file yet is judged by its start, and one that the table doesn't have by the
    planned time, 14:00 UTC.
    """
    wanted = F.col("run_id") == run_id if run_id else F.col("run_type") == "scheduled"
    rows = (batch_runs.filter((F.col("batch_date") == F.lit(d)) & wanted).orderBy("started_at")
            .select("run_id", F.unix_micros(F.coalesce("file_submitted_at", "started_at")).alias("micros")).take(1))
    if rows and rows[0]["micros"] is not None:
        return rows[0]["run_id"], dt.datetime.fromtimestamp(rows[0]["micros"] / 1e6, dt.timezone.utc)
    planned = dt.datetime(d.year, d.month, d.day, 14, tzinfo=dt.timezone.utc)
    return run_id or f"scheduled__{d:%Y-%m-%d}T14:00:00+00:00", planned


def write_recorded_file(spark: SparkSession, tables_dir: str | Source, store_dir: str, d: dt.date = NEW_BATCH_DATE,
                        company_id: str = ach.COMPANY_ID, company_name: str = ach.COMPANY_NAME) -> str | None:
    """Write the disbursement file of ``d`` from every payment recorded for that date, and check it.

    It replaces an earlier file of the date, so it can be called again, or alone, whenever the file is
    missing or payments were added. None if nobody can be paid for the date.
    """
    t = Tables(spark, tables_dir)
    recorded, root = read_payments(spark, payments_store(spark, store_dir, t.payments)), f"{store_dir.rstrip('/')}/outbound"
    lines = write_recorded_files(spark, recorded, t.provider_bank, root, d, d, company_id, company_name)
    return None if lines.isEmpty() else f"{root}/{names.outbound_relative_path(d)}"


def run_daily_batch(spark: SparkSession, tables_dir: str, store_dir: str, d: dt.date = NEW_BATCH_DATE,
                    run_id: str | None = None, submitted_at: dt.datetime | None = None,
                    company_id: str = ach.COMPANY_ID, company_name: str = ach.COMPANY_NAME) -> BatchRun:
    """Select, record and render the payment batch of ``d``; see the module docstring for the order."""
    t = Tables(spark, tables_dir)
    run_id, sent_at = run_submission(t.batch_runs, d, run_id)
    submit_at = submitted_at or sent_at
    if submit_at.tzinfo is None:
        submit_at = submit_at.replace(tzinfo=dt.timezone.utc)
    batch_id = f"ACH_{d:%Y%m%d}_{run_id[:8]}"
    if is_after_cutoff(submit_at):
        raise RuntimeError(f"batch {batch_id}: submission at {submit_at.isoformat()} is at or after the cutoff")
    run_dir = new_run_dir(spark, f"batch-{d:%Y%m%d}")
    payments_path = payments_store(spark, store_dir, t.payments)

    # Selected once: the held-back check and the batch both read this copy, not the decision history.
    claims = stage(claim_ops.payable_claims(t.adjudications, t.provider_bank, read_payments(spark, payments_path), d),
                   f"{run_dir}/payable")
    problems = ops.entry_problems(ops.entry_totals(claims))
    held_back = stage(problems, f"{run_dir}/held_back")
    overwrite_partitions(held_back.withColumn("batch_date", F.lit(d)), f"{store_dir.rstrip('/')}/held_back",
                         ["batch_date"])
    staged = stage(claims.join(held_back.select("provider_npi").distinct(), "provider_npi", "left_anti"),
                   f"{run_dir}/batch")

    if not claim_ops.duplicate_claims(staged).isEmpty():
        raise RuntimeError(f"batch {batch_id}: a claim id occurs twice; nothing recorded")
    earlier = read_payments(spark, payments_path).filter(F.col(PAYMENTS_PARTITION) == F.lit(d))
    if staged.isEmpty() and earlier.isEmpty():
        return BatchRun(batch_id, spark.createDataFrame([], schemas.PAYMENTS), held_back, payments_path, None)

    recorded = record_payments(spark, payments_path, submission_records(staged, d, batch_id), run_dir)
    file_path = write_recorded_file(spark, tables_dir, store_dir, d, company_id, company_name)
    return BatchRun(batch_id, recorded, held_back, payments_path, file_path)


def daily_payment_batch(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                        run_id: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Run the daily batch of ``d`` in a store folder and return the recorded payment rows."""
    store = store_dir or new_run_dir(spark, "payment-store")
    return run_daily_batch(spark, tables_dir, store, d, run_id).batch
