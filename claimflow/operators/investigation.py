"""Worklists for operations: claims left unpaid, payments to correct, and evidence for variances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.calendar import utc_midnight
from claimflow.functions.money import round_payment
from claimflow.operators import claims
from claimflow.operators.disbursement import entry_problems, entry_totals

PAID = ("SUBMITTED", "SETTLED")


def unpaid_claim_reasons(adjudications: DataFrame, provider_bank: DataFrame, payments: DataFrame, d: dt.date) -> DataFrame:
    """Why the batch of ``d`` leaves an approved, unpaid claim out: (claim_id, reason), the first that holds.

    UNREADABLE: approved only if case and outer white space are ignored, or without a time. NO_BANK: no
    provider of its payable decisions has bank details. NO_AMOUNT: the chosen decision has no amount.
    HELD: the provider's file entry cannot be rendered. Payable claims have no row.
    """
    at, decision = F.col("adjudicated_at"), F.col("adjudication_decision")
    in_time = at < F.lit(utc_midnight(d + dt.timedelta(days=1)))
    approved = F.upper(F.trim(decision, F.lit(" \t\r\n"))).isin(*claims.PAYABLE_DECISIONS)
    considered = claims.unpaid(adjudications.filter(approved & (at.isNull() | in_time)), payments).groupBy("claim_id").agg(
        F.max(F.coalesce(claims.is_payable(decision) & in_time, F.lit(False))).alias("readable"))
    amount = F.col("final_payment_amount_usd")
    latest = claims.latest_decision(adjudications, provider_bank, payments, d)
    rounded = latest.filter(amount.isNotNull()).withColumn("final_payment_amount_usd", round_payment(amount).cast("decimal(18,2)"))
    held = entry_problems(entry_totals(rounded)).select("provider_npi", F.lit(True).alias("held")).distinct()
    judged = latest.join(held, "provider_npi", "left").select(
        F.col("claim_id").alias("chosen"), F.lit(True).alias("banked"), amount.isNull().alias("no_amount"), "held")
    reason = (F.when(~F.col("readable"), "UNREADABLE").when(F.col("banked").isNull(), "NO_BANK")
              .when(F.col("no_amount"), "NO_AMOUNT").when(F.col("held"), "HELD"))
    return (considered.join(judged, F.col("claim_id").eqNullSafe(F.col("chosen")), "left")
            .select("claim_id", reason.alias("reason")).filter(F.col("reason").isNotNull()))


def payment_corrections(payments: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Paid claims whose newest timed decision calls for another amount, with what is owed (positive) or
    recoverable (negative). A denial owes 0.00; any other decision, or one without an amount, decides nothing."""
    newest = claims.newest_decision_per_claim(adjudications.filter(F.col("adjudicated_at").isNotNull()))
    decision = F.col("adjudication_decision")
    owed = F.when(claims.is_payable(decision), round_payment(F.col("final_payment_amount_usd"))).when(decision == "DENIED", F.lit(0))
    decided = newest.select("claim_id", "adjudication_decision", F.col("adjudicated_at").alias("decided_at"),
                            owed.cast("decimal(18,2)").alias("owed_amount_usd"))
    paid = payments.filter(F.col("payment_status").isin(*PAID)).select(
        "claim_id", "provider_npi", "payment_batch_date", F.col("final_payment_amount_usd").alias("paid_amount_usd"))
    return paid.join(decided, "claim_id").filter(F.col("owed_amount_usd") != F.col("paid_amount_usd")).select(
        "claim_id", "provider_npi", "payment_batch_date", "adjudication_decision", "decided_at", "paid_amount_usd", "owed_amount_usd",
        (F.col("owed_amount_usd") - F.col("paid_amount_usd")).cast("decimal(28,2)").alias("difference_usd"))


def variance_evidence(report: DataFrame, payments: DataFrame, late: DataFrame, rejections: DataFrame,
                      half_cents: DataFrame, d: dt.date) -> DataFrame:
    """The providers of ``report`` that are off the ledger on ``d``, with what may explain it.

    ``late`` holds late decisions, ``rejections`` the rejection entries and ``half_cents`` the decisions whose
    cents depend on the rounding rule. Evidence is summed per provider before it meets the report.
    """
    dated = payments.filter(F.col("payment_batch_date") == F.lit(d)).select("claim_id", "provider_npi", "final_payment_amount_usd")
    none, nothing = F.lit(0).cast("long"), F.lit(0).cast("decimal(18,2)")
    rejected = dated.join(rejections.filter(F.col("batch_date") == F.lit(d)).select("claim_id"), "claim_id", "left_semi")
    halves = dated.join(half_cents.select("claim_id"), "claim_id", "left_semi")
    pieces = (late.select("provider_npi", "claim_id").distinct().select("provider_npi", F.lit(1).cast("long").alias("late"), nothing.alias("rejected"), none.alias("half"))
              .unionByName(rejected.select("provider_npi", none.alias("late"), F.col("final_payment_amount_usd").alias("rejected"), none.alias("half")))
              .unionByName(halves.select("provider_npi", none.alias("late"), nothing.alias("rejected"), F.lit(1).cast("long").alias("half"))))
    evidence = pieces.groupBy(F.col("provider_npi").alias("of")).agg(*[F.sum(c).alias(c) for c in ("late", "rejected", "half")])
    off = report.filter(F.col("status") != "MATCHED")
    return off.join(evidence, F.col("provider_npi").eqNullSafe(F.col("of")), "left").select(
        "provider_npi", "payments_amount_usd", "ledger_amount_usd", "variance_usd", "status",
        F.coalesce("late", F.lit(0)).cast("long").alias("late_claim_count"),
        F.coalesce("rejected", F.lit(0)).cast("decimal(28,2)").alias("rejected_amount_usd"),
        F.coalesce("half", F.lit(0)).cast("long").alias("half_cent_claim_count"))
