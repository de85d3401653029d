"""Disbursement files of many dates, or several files of one date, written and checked as one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions import ach, names
from claimflow.operators import claims as claim_ops
from claimflow.operators import disbursement as entry_ops
from claimflow.operators import files as ops
from claimflow.plans import NEW_BATCH_DATE
from claimflow.session import new_run_dir
from claimflow.sinks.tables import discard, overwrite_partitions, stage
from claimflow.sinks.text import read_text_files, write_text_files
from claimflow.sources.tables import Source, Tables

EPOCH = dt.date(1970, 1, 1)

# Expected lines (DuckDB dialect, views named after the tables) of the files of every recorded batch date.
RECORDED_FILE_LINES_SQL = """
WITH totals AS (
  SELECT payment_batch_date AS d, provider_npi, sum(final_payment_amount_usd) AS total, min(claim_id) AS first_claim
  FROM payments GROUP BY ALL),
bank AS (
  SELECT * FROM provider_bank QUALIFY row_number() OVER (PARTITION BY provider_npi
    ORDER BY routing_number NULLS FIRST, account_number NULLS FIRST) = 1),
entries AS (
  SELECT d, routing_number, account_number, CAST(total * 100 AS BIGINT) AS cents,
    row_number() OVER (PARTITION BY d ORDER BY first_claim) AS seq
  FROM totals JOIN bank USING (provider_npi)
  WHERE length(routing_number) >= 9 AND length(account_number) <= 17 AND length(CAST(CAST(total * 100 AS BIGINT) AS VARCHAR)) <= 10),
files AS (SELECT d, count(*) AS n, CAST(sum(cents) AS BIGINT) AS cents FROM entries GROUP BY d)
SELECT d AS batch_date, seq + 2 AS line_no, '622' || routing_number[1:9] || rpad(account_number, 17, ' ')
  || printf('%010d', cents) || 'CLAIM PAYMENT  INSURER012345678' || printf('%07d', seq) AS line FROM entries
UNION ALL SELECT d, 1, rpad('101 1234567890INSURER HEALTH PLAN    ' || strftime(d, '%y%m%d') || '00094101', 94, ' ') FROM files
UNION ALL SELECT d, 2, rpad('5220INSURER HEALTH PLAN1234567890CLMPAY' || strftime(d, '%y%m%d') || '   112345678900000001', 94, ' ') FROM files
UNION ALL SELECT d, n + 3, '820000000' || printf('%06d', n) || printf('%012d', cents) || '0000000000001234567890'
  || repeat(' ', 39) || '0000001' FROM files
UNION ALL SELECT d, n + 4, rpad('9000001000001      ' || printf('%08d', n) || printf('%012d', cents) || '000000000000', 94, ' ') FROM files
"""


def write_checked(spark: SparkSession, lines: DataFrame, path_of) -> DataFrame:
    """Write the files of ``lines`` and return them read back as (file_name, line_no, line).

    A file whose lines have a wrong width or order, or whose control records don't agree with its
    entries, fails the job.
    """
    written = read_text_files(spark, write_text_files(lines, path_of))
    faults = ops.file_faults(written).take(5)
    if faults:
        raise RuntimeError(f"files read back with faults: {[f.asDict() for f in faults]}")
    return written


def write_recorded_files(spark: SparkSession, payments: DataFrame, provider_bank: DataFrame, root: str,
                         start: dt.date | None = None, end: dt.date | None = None,
                         company_id: str = ach.COMPANY_ID, company_name: str = ach.COMPANY_NAME) -> DataFrame:
    """Write the file of every batch date from ``start`` to ``end`` from all payments recorded for it.

    By default all recorded dates are written. A file replaces that of its date, so a range can be
    written again whenever files are missing or bank details were mended; a date that has nobody to pay
    gets no file. Every provider and amount of a date, with the reason if it's left out of the file, is in
    the table ``<root>/ach_entries``. Returns the lines read back: batch_date, line_no, line.
    """
    day = F.col("payment_batch_date")
    recorded = payments.filter((day >= F.lit(start)) if start else F.lit(True)).filter((day <= F.lit(end)) if end else F.lit(True))
    run_dir = new_run_dir(spark, "ach-entries")
    entries = stage(ops.recorded_entries(recorded, provider_bank), run_dir)
    overwrite_partitions(entries, f"{root.rstrip('/')}/ach_entries", ["batch_date"])
    in_file = entries.filter("left_out IS NULL").withColumn("file_no", F.unix_date("batch_date").cast("long"))
    lines = ops.lines_of_files(in_file, company_id, company_name)
    written = write_checked(spark, lines, lambda n: f"{root.rstrip('/')}/{names.outbound_relative_path(EPOCH + dt.timedelta(n))}")
    discard(spark, run_dir)
    date = F.to_date(F.regexp_extract("file_name", r"(\d{8})\.ach$", 1), "yyyyMMdd")
    return written.select(date.alias("batch_date"), "line_no", "line")


def ach_file_write_landed(spark: SparkSession, tables_dir: str | Source, start: dt.date | None = None,
                          end: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Write, or write again, the disbursement files of all recorded dates in a range, and read them back."""
    t = Tables(spark, tables_dir)
    return write_recorded_files(spark, t.payments, t.provider_bank, root or new_run_dir(spark, "outbound"), start, end)


def write_split_files(spark: SparkSession, claims: DataFrame, d: dt.date, root: str,
                      limits: ops.Limits = ops.Limits()) -> DataFrame:
    """Divide payable ``claims`` of date ``d`` over as many files as the format's widths need, and write them.

    Returns each claim with its ``file_no``, also written to ``<root>/ach_files``; a null one marks a
    claim that is too large for any file. No claims, no file.
    """
    run_dir = new_run_dir(spark, "ach-split")
    batch = stage(claims, f"{run_dir}/claims")
    numbers = stage(batch.join(ops.divide(batch, limits), "claim_id"), f"{run_dir}/numbered")
    overwrite_partitions(numbers.withColumn("batch_date", F.lit(d)).select("claim_id", "provider_npi", "final_payment_amount_usd", "file_no", "batch_date"),
                         f"{root.rstrip('/')}/ach_files", ["batch_date"])
    first = batch.groupBy("provider_npi").agg(F.min("claim_id").alias("first_claim_id"))
    entries = (numbers.filter("file_no IS NOT NULL").groupBy("file_no", "provider_npi")
               .agg(F.sum("final_payment_amount_usd").alias("total_amount"), F.first("provider_routing_number").alias("routing_number"),
                    F.first("provider_account_number").alias("account_number"))
               .join(first, "provider_npi").withColumn("batch_date", F.lit(d)))
    # The format holds a file to 999,999 entries.
    numbered = entries.withColumn("entry_seq", F.row_number().over(Window.partitionBy("file_no").orderBy("first_claim_id")))
    write_checked(spark, ops.lines_of_files(numbered), lambda n: f"{root.rstrip('/')}/{names.split_relative_path(d, n)}")
    return numbers.select("claim_id", "provider_npi", "final_payment_amount_usd", "file_no")


def ach_file_split(spark: SparkSession, tables_dir: str | Source, d: dt.date = NEW_BATCH_DATE,
                   max_entries: int = ach.MAX_ENTRIES, entry_width: int = ach.AMOUNT_WIDTH,
                   total_width: int = ach.TOTAL_WIDTH, root: str | None = None) -> DataFrame:
    """The claims payable on ``d`` over as many files as needed, instead of holding large providers back.

    Providers whose bank details can't be rendered are left out, as in the daily batch.
    """
    t = Tables(spark, tables_dir)
    claims = claim_ops.payable_claims(t.adjudications, t.provider_bank, t.payments, d)
    unfit = entry_ops.failed_checks(F.col("provider_routing_number"), F.col("provider_account_number"), F.lit(0).cast("decimal(28,2)"))
    return write_split_files(spark, claims.filter(F.size(unfit) == 0), d, root or new_run_dir(spark, "outbound"),
                             ops.Limits(max_entries, entry_width, total_width))
