"""Checks around the payment runs: data-quality findings and operational reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import names
from claimflow.functions.calendar import (business_days_after, eastern_wall_clock, is_business_day,
                                          next_business_day, utc_date)
from claimflow.operators.claims import is_payable, newest_decision_per_claim
from claimflow.operators.responses import MANUAL_REVIEW_CODES
from claimflow.sources.responses import folder_date

CUTOFF_HOUR = 17
SETTLEMENT_TARGET_DAYS = 2


def gl_status_conflicts(gl_reconciliation: DataFrame) -> DataFrame:
    """(batch, claim) pairs with two or more ledger status rows."""
    return (gl_reconciliation.groupBy("ach_batch_id", "claim_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("gl_reconciliation_status").alias("status_count"))
            .filter(F.col("row_count") >= 2))


def orphan_payments(payments: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Payment records whose claim has no decision row."""
    return payments.join(adjudications.select("claim_id"), "claim_id", "left_anti")


def rejection_code_summary(payments: DataFrame, codes=MANUAL_REVIEW_CODES) -> DataFrame:
    """Rejected payments per batch date and reason, flagging reasons that need manual work."""
    return (payments.filter(F.col("payment_status") == "REJECTED")
            .groupBy("payment_batch_date", "rejection_reason")
            .agg(F.count(F.lit(1)).alias("rejected_count"),
                 F.sum("final_payment_amount_usd").cast("decimal(28,2)").alias("total_amount_usd"))
            .withColumn("manual_review", F.coalesce(F.col("rejection_reason").isin(*codes), F.lit(False))))


def settlement_sla_breaches(payments: DataFrame, as_of: dt.date,
                            target_days: int = SETTLEMENT_TARGET_DAYS) -> DataFrame:
    """Payments not settled within ``target_days`` business days after their batch date."""
    status = F.col("payment_status")
    end = (F.when((status == "SETTLED") & F.col("settlement_date").isNotNull(), F.col("settlement_date"))
           .when(status == "SUBMITTED", F.lit(as_of)))
    return (payments.withColumn("_end", end).filter(F.col("_end").isNotNull())
            .withColumn("elapsed_business_days", business_days_after(F.col("payment_batch_date"), F.col("_end")))
            .filter(F.col("elapsed_business_days") > target_days)
            .select("claim_id", "provider_npi", "payment_batch_date", "payment_status", "settlement_date",
                    "elapsed_business_days"))


def paid_then_denied(payments: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Paid claims whose newest timed decision is exactly DENIED."""
    newest = newest_decision_per_claim(adjudications.filter(F.col("adjudicated_at").isNotNull()))
    denied = newest.filter(F.col("adjudication_decision") == "DENIED").select(
        "claim_id", F.col("adjudicated_at").alias("denied_at"))
    return (payments.filter(F.col("payment_status").isin("SUBMITTED", "SETTLED"))
            .join(denied, "claim_id", "inner")
            .select("claim_id", "provider_npi", "payment_status", "payment_batch_date",
                    "final_payment_amount_usd", "denied_at"))


def rejected_unretried(payments: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Rejected payments whose claim still has a payable decision, with how many such rows."""
    payable = (adjudications.filter(is_payable(F.col("adjudication_decision")))
               .groupBy("claim_id").agg(F.count(F.lit(1)).alias("payable_rows")))
    return (payments.filter(F.col("payment_status") == "REJECTED").join(payable, "claim_id", "inner")
            .select("claim_id", "provider_npi", "payment_batch_date", "rejection_reason",
                    "final_payment_amount_usd", "payable_rows"))


def ledger_page_completeness(pages: DataFrame, page_size: int = 500) -> DataFrame:
    """Per paging run: pages, lines, and whether the run is complete.

    Complete means offsets 0, 500, 1000, ... without gap or repeat, the last page saying no more,
    and every other page full and saying more. Checked with counts alone: n distinct multiples of
    the page size from 0 up to (n-1) pages are exactly the expected offsets.
    """
    items = F.coalesce(F.size("items"), F.lit(0))
    full_more = F.col("hasMore") & (items == page_size)
    agg = pages.groupBy("fetch_id").agg(
        F.min("query_date").alias("query_date"),
        F.count(F.lit(1)).alias("page_count"),
        F.sum(items).cast("long").alias("line_count"),
        F.count_distinct("page_offset").alias("_distinct"),
        F.min("page_offset").alias("_min"), F.max("page_offset").alias("_max"),
        F.count_if(F.col("page_offset") % page_size != 0).alias("_off_grid"),
        F.max_by(F.col("hasMore"), F.col("page_offset")).alias("_last_more"),
        F.count_if(full_more).alias("_full_more"))
    n = F.col("page_count")
    complete = ((F.col("_distinct") == n) & (F.col("_min") == 0) & (F.col("_off_grid") == 0)
                & (F.col("_max") == (n - 1) * page_size) & (~F.col("_last_more"))
                & (F.col("_full_more") == n - 1))
    return agg.select("fetch_id", "query_date", "page_count", "line_count",
                      F.coalesce(complete, F.lit(False)).alias("complete"))


def batch_names(batch_runs: DataFrame) -> DataFrame:
    """Each run's batch id and its outbound, confirmation and rejection paths."""
    d = F.col("batch_date")
    return batch_runs.select("run_id", "batch_date", names.batch_id(d, F.col("run_id")).alias("ach_batch_id"),
                             names.outbound_path(d).alias("outbound_path"),
                             names.confirmation_path(d).alias("confirmation_path"),
                             names.rejection_path(d).alias("rejection_path"))


def cutoff_check(batch_runs: DataFrame, hour: int = CUTOFF_HOUR) -> DataFrame:
    """Each file submission with its US Eastern wall-clock time; late at or after ``hour``:00."""
    local = eastern_wall_clock(F.col("file_submitted_at"))
    return (batch_runs.filter(F.col("file_submitted_at").isNotNull())
            .select("run_id", "batch_date", "file_submitted_at", local.alias("local_submitted_at"))
            .withColumn("late", F.hour("local_submitted_at") >= hour))


def processing_date_rollover(batch_runs: DataFrame, hour: int = CUTOFF_HOUR) -> DataFrame:
    """The day a submitted file is processed: its local day before the cutoff, else the next business day."""
    local = eastern_wall_clock(F.col("file_submitted_at"))
    local_day = F.to_date(local)
    same_day = (F.hour(local) < hour) & is_business_day(local_day)
    return (batch_runs.filter(F.col("file_submitted_at").isNotNull())
            .select("run_id", "batch_date", "file_submitted_at",
                    F.when(same_day, local_day).otherwise(next_business_day(local_day)).alias("processing_date")))


def first_successful_runs(batch_runs: DataFrame) -> DataFrame:
    """Per batch date, the batch id of the earliest-started successful run."""
    ok = batch_runs.filter(F.col("state") == "success")
    first = ok.groupBy("batch_date").agg(F.min_by("run_id", "started_at").alias("run_id"))
    return first.select("batch_date", names.batch_id(F.col("batch_date"), F.col("run_id")).alias("ach_batch_id"))


def response_file_timeliness(settlement_files: DataFrame, rejection_files: DataFrame,
                             target_days: int = SETTLEMENT_TARGET_DAYS) -> DataFrame:
    """Per landed response file: first landing, deliveries and business days after its batch date."""
    files = (settlement_files.select(F.lit("SETTLEMENT").alias("kind"), "file_name", "landed_at")
             .unionByName(rejection_files.select(F.lit("REJECTION").alias("kind"), "file_name", "landed_at")))
    per_file = files.groupBy("kind", "file_name").agg(F.min("landed_at").alias("first_landed_at"),
                                                      F.count_distinct("landed_at").alias("deliveries"))
    days = business_days_after(folder_date(F.col("file_name")), utc_date(F.col("first_landed_at")))
    return (per_file.select("kind", "file_name", folder_date(F.col("file_name")).alias("batch_date"),
                            "first_landed_at", "deliveries", days.alias("business_days_after_batch"))
            .withColumn("late", F.col("business_days_after_batch") > target_days))


def gl_status_summary(payments: DataFrame, gl_reconciliation: DataFrame) -> DataFrame:
    """Per payment batch: payments and how the claim-level ledger status rows describe them.

    Ledger rows are reduced per (batch, claim) before they meet the payments, so a claim with
    several status rows counts once under each status it has.
    """
    gl = gl_reconciliation.groupBy("ach_batch_id", "claim_id").agg(
        F.count_if(F.col("gl_reconciliation_status") == "MATCHED").alias("_matched"),
        F.count_if(F.col("gl_reconciliation_status") == "UNMATCHED").alias("_unmatched"),
        F.count_if(F.col("gl_reconciliation_status") == "PENDING").alias("_pending"),
        F.sum("variance_amount_usd").alias("_variance"),
        F.lit(True).alias("_has_gl"))
    joined = payments.select("ach_batch_id", "claim_id", "payment_batch_date").join(
        gl, ["ach_batch_id", "claim_id"], "left")
    return joined.groupBy("ach_batch_id").agg(
        F.min("payment_batch_date").alias("payment_batch_date"),
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.col("_matched") > 0).alias("matched_count"),
        F.count_if(F.col("_unmatched") > 0).alias("unmatched_count"),
        F.count_if(F.col("_pending") > 0).alias("pending_count"),
        F.count_if(F.col("_has_gl").isNull()).alias("missing_count"),
        F.coalesce(F.sum("_variance"), F.lit(0)).cast("decimal(28,2)").alias("variance_usd"))


def provider_variance_history(report: DataFrame) -> DataFrame:
    """Per provider over every reconciled date: how often and how far it was off the ledger."""
    status = F.col("status")
    return report.groupBy("provider_npi").agg(
        F.count(F.lit(1)).alias("dates_reconciled"),
        F.count_if(status == "REVIEW").alias("review_days"),
        F.count_if(status == "ALERT").alias("alert_days"),
        F.sum("variance_usd").cast("decimal(38,6)").alias("total_variance_usd"),
        F.max("variance_usd").alias("max_variance_usd"),
        F.max(F.when(status == "ALERT", F.col("payment_date"))).alias("last_alert_date"))
