"""The variance report kept current while ledger pages and processor responses land.

Ledger pages and both kinds of response files are read as one stream. Each micro-batch

1. adds up the claim-payment lines of its new pages per date and provider and keeps the sums under its own
   number, so pages are read once and a replayed micro-batch replaces its sums;
2. applies new response files to the stored payments, which rewrites only the dates they answer;
3. writes the report of the dates that either touched again, from the kept sums and those dates' payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.money import zero_if_null
from claimflow.operators import monitoring
from claimflow.operators import reconciliation as ops
from claimflow.plans.disbursement import PAYMENTS_PARTITION, payments_store, read_payments
from claimflow.plans.reconciliation import RECONCILIATION_ALL_DATES_SQL
from claimflow.plans.responses import RESPONSES_STREAM_SQL
from claimflow.session import new_run_dir
from claimflow.sinks.tables import exists, finish_swaps, overwrite_partitions, stage
from claimflow.sources.ledger import ledger_lines
from claimflow.sources.tables import Source, Tables, read_stream, read_table
from claimflow.streaming.responses import ResponseApplier, response_file_stream

# Expected report at the end of all streams (DuckDB dialect, views named after the tables).
RECONCILIATION_STREAM_SQL = RECONCILIATION_ALL_DATES_SQL.replace("FROM payments ", f"FROM ({RESPONSES_STREAM_SQL}) ")

SUMS_SCHEMA = "provider_npi string, ledger decimal(28,6), payment_date date, micro_batch long"
REPORT_SCHEMA = ("provider_npi string, payments_amount_usd decimal(28,6), ledger_amount_usd decimal(28,6), "
                 "variance_usd decimal(28,6), status string, payment_date date")
EMPTY = "EMPTY"  # status of the row that keeps a date's partition when no provider is left on it


class ReportKeeper:
    """``foreachBatch`` function that brings the stored report up to date with each micro-batch."""

    def __init__(self, store_dir: str, payments_path: str, batch_ids: DataFrame, statuses: Sequence[str]):
        self.sums_path, self.report_path = f"{store_dir}/ledger_sums", f"{store_dir}/current_report"
        self.payments_path, self.statuses = payments_path, statuses
        self.apply = ResponseApplier(payments_path, f"{store_dir}/received", batch_ids)

    def __call__(self, rows: DataFrame, micro_batch: int) -> None:
        spark, rows = rows.sparkSession, rows.persist()  # read by several steps
        first = not exists(spark, self.report_path)
        lines = ledger_lines(rows.filter("kind = 'LEDGER'").select(*schemas.LEDGER_PAGES.fieldNames()))
        claim_lines = lines.filter(ops.is_claim_payment(F.col("description")) & F.col("accountingDate").isNotNull())
        sums = claim_lines.groupBy(F.col("reference3").alias("provider_npi"), F.col("accountingDate").alias("payment_date")).agg(
            F.sum(zero_if_null(F.col("enteredDebit"), "decimal(18,6)")).cast(ops.WIDE).alias("ledger"))
        own = sums.select("provider_npi", "ledger", "payment_date", F.lit(micro_batch).cast("long").alias("micro_batch"))
        overwrite_partitions(own, self.sums_path, ["payment_date", "micro_batch"])
        kept = spark.read.schema(SUMS_SCHEMA).parquet(self.sums_path) if exists(spark, self.sums_path) else own.limit(0)
        touched = {r[0] for r in kept.filter(F.col("micro_batch") == micro_batch).select("payment_date").distinct().collect()}
        touched |= set(self.apply(rows.filter("kind != 'LEDGER'"), micro_batch))
        rows.unpersist()
        payments = read_payments(spark, self.payments_path)
        if first:  # dates that have payments only
            touched |= {r[0] for r in payments.select(PAYMENTS_PARTITION).distinct().collect()}
        if touched:
            dates = sorted(touched)
            self.write(payments.filter(F.col(PAYMENTS_PARTITION).isin(dates)), kept.filter(F.col("payment_date").isin(dates)), dates)

    def write(self, payments: DataFrame, sums: DataFrame, dates: list) -> None:
        """Replace the report of ``dates``."""
        paid = (payments.filter(F.col("payment_status").isin(*self.statuses))
                .groupBy(F.col(PAYMENTS_PARTITION).alias("payment_date"), "provider_npi").agg(F.sum("final_payment_amount_usd").alias("paid")))
        report = ops.reconcile_sums(paid, sums.groupBy("payment_date", "provider_npi").agg(F.sum("ledger").alias("ledger")))
        marks = payments.sparkSession.createDataFrame([(d,) for d in dates], "payment_date date").withColumn("status", F.lit(EMPTY))
        overwrite_partitions(report.unionByName(marks, allowMissingColumns=True), self.report_path, ["payment_date"])


def current_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The report as the last micro-batch left it."""
    schema = spark.createDataFrame([], REPORT_SCHEMA).schema
    return read_table(spark, f"{store_dir}/current_report", schema).filter(F.col("status") != EMPTY)


def run_reconciliation_stream(spark: SparkSession, pages_path: str, settlement_path: str, rejection_path: str, batch_runs: DataFrame,
                              payments_path: str, store_dir: str, statuses: Sequence[str] = ops.DEFAULT_STATUSES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every page and response file available now, then stop; returns the report.

    A page that is delivered again is known by its ``page_id`` and doesn't count. The checkpoint and all
    kept sums are below ``store_dir``, and the next run with it goes on from there.
    """
    finish_swaps(spark, payments_path, [PAYMENTS_PARTITION], schemas.PAYMENTS)
    pages = read_stream(spark, pages_path, schemas.LEDGER_PAGES, max_files_per_trigger).dropDuplicates(["page_id"])
    rows = response_file_stream(spark, settlement_path, rejection_path, max_files_per_trigger).unionByName(
        pages.withColumn("kind", F.lit("LEDGER")), allowMissingColumns=True)
    ids = stage(monitoring.first_successful_runs(batch_runs), new_run_dir(spark, "batch-ids"))
    query = (rows.writeStream.foreachBatch(ReportKeeper(store_dir, payments_path, ids, statuses))
             .option("checkpointLocation", f"{store_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_report(spark, store_dir)


def reconciliation_stream(spark: SparkSession, tables_dir: str | Source, statuses: Sequence[str] = ops.DEFAULT_STATUSES,
                          store_dir: str | None = None) -> DataFrame:
    """The reconciliation of every date after all landed ledger pages and responses were streamed in."""
    t, store = Tables(spark, tables_dir), (store_dir or new_run_dir(spark, "report-stream")).rstrip("/")
    return run_reconciliation_stream(spark, t.path("ledger_pages"), t.path("settlement_files"), t.path("rejection_files"),
                                     t.batch_runs, payments_store(spark, store, t.payments), f"{store}/reconciliation-stream", statuses)
