"""Checks of recorded payments against what should have happened: payment runs and provider numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.calendar import utc_date
from claimflow.functions.money import round_payment, zero_if_null
from claimflow.operators.claims import decision_order, is_payable
from claimflow.operators.common import newest_per_key
from claimflow.operators.intake import OUTER_SPACE
from claimflow.operators.reconciliation import WIDE, is_claim_payment


def run_intervals(batch_runs: DataFrame) -> DataFrame:
    """For every UTC day, which decision times a successful run was the first to see.

    A run sees decisions made by its start and by the end of its batch date. One that sees nothing that an
    earlier run didn't see has no interval. Rows are (day, after, until, run_no, due_date): one for each
    run and each day between runs, so the table is bounded by the calendar.
    """
    day_end = F.expr("CAST(date_add(batch_date, 1) AS TIMESTAMP) - INTERVAL 1 MICROSECOND")
    # Runs are a few a day: one task orders them.
    order = Window.orderBy("started_at", "run_id")
    runs = batch_runs.filter("state = 'success'").select("batch_date", F.least("started_at", day_end).alias("until"), "started_at", "run_id")
    runs = runs.withColumn("run_no", F.row_number().over(order)).withColumn(
        "after", F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    seen = runs.filter("after IS NULL OR until > after")
    return seen.select(F.explode(F.sequence(utc_date(F.coalesce("after", "until")), utc_date(F.col("until")))).alias("day"),
                       "after", "until", "run_no", F.col("batch_date").alias("due_date"))


def due_payments(adjudications: DataFrame, provider_bank: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """(claim_id, due_date, due_amount_usd): each claim in the first run that sees a payable decision of it.

    Its amount is that of the newest decision that run sees. Decisions meet runs in an equal join on their
    day, with the exact interval as a further condition.
    """
    runs = run_intervals(batch_runs).checkpoint()
    first_day = runs.agg(F.min("day")).first()[0]
    time = F.col("adjudicated_at")
    decisions = (adjudications.filter(is_payable(F.col("adjudication_decision")) & time.isNotNull())
                 .join(provider_bank.select("provider_npi"), "provider_npi", "left_semi")
                 .withColumn("day", F.greatest(utc_date(time), F.lit(first_day).cast("date"))))
    seen = decisions.join(F.broadcast(runs), "day").filter((time <= F.col("until")) & (F.col("after").isNull() | (time > F.col("after"))))
    first = newest_per_key(seen, "claim_id", [F.col("run_no"), *decision_order()])
    return first.select("claim_id", "due_date", round_payment(F.col("final_payment_amount_usd")).cast("decimal(18,2)").alias("due_amount_usd"))


def payment_findings(due: DataFrame, payments: DataFrame) -> DataFrame:
    """Claims whose payment isn't what was due: MISSED, NOT_DUE, LATE, EARLY or AMOUNT, the first that applies."""
    paid = payments.select("claim_id", F.col("payment_batch_date").alias("paid_date"), F.col("final_payment_amount_usd").alias("paid_amount_usd"))
    due_date, paid_date = F.col("due_date"), F.col("paid_date")
    finding = (F.when(paid_date.isNull(), "MISSED").when(due_date.isNull(), "NOT_DUE").when(paid_date > due_date, "LATE")
               .when(paid_date < due_date, "EARLY").when(~F.col("due_amount_usd").eqNullSafe(F.col("paid_amount_usd")), "AMOUNT"))
    return (due.join(paid, "claim_id", "full_outer").withColumn("finding", finding).filter("finding IS NOT NULL")
            .select("claim_id", "finding", "due_date", "due_amount_usd", "paid_date", "paid_amount_usd"))


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if replacing, adding or removing one character or swapping two neighbours makes ``a`` into ``b``."""
    places = F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: F.substr(a, i, F.lit(1)) != F.substr(b, i, F.lit(1)))
    at = places[0]
    swapped = ((F.size(places) == 2) & (places[1] == at + 1) & (F.substr(a, at, F.lit(1)) == F.substr(b, at + 1, F.lit(1)))
               & (F.substr(b, at, F.lit(1)) == F.substr(a, at + 1, F.lit(1))))
    return F.when(F.length(a) != F.length(b), F.levenshtein(a, b) == 1).when(a == b, False).otherwise((F.size(places) == 1) | swapped)


def without_one(text: Column) -> Column:
    """``text`` and every text that it becomes by losing one character; texts one edit apart share one."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(text), F.transform(
        places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))))


def misposted_numbers(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Provider numbers with ledger lines only beside a like one with payments only, on the same date.

    Numbers are alike if they differ in outer white space or by one edit. They meet by what is left of
    them without one character, never each with each other.
    """
    paid = payments.groupBy(F.col("payment_batch_date").alias("payment_date"), "provider_npi").agg(
        F.sum("final_payment_amount_usd").cast(WIDE).alias("amount"))
    booked = (lines.filter(is_claim_payment(F.col("description")) & F.col("accountingDate").isNotNull())
              .groupBy(F.col("accountingDate").alias("payment_date"), F.col("reference3").alias("provider_npi"))
              .agg(F.sum(zero_if_null(F.col("enteredDebit"), "decimal(18,6)")).cast(WIDE).alias("amount")))

    def only(own: DataFrame, other: DataFrame, side: str) -> DataFrame:
        alone = own.filter("provider_npi IS NOT NULL").join(other, ["payment_date", "provider_npi"], "left_anti")
        core = F.btrim(F.col("provider_npi"), F.lit(OUTER_SPACE))
        return alone.select("payment_date", F.col("provider_npi").alias(f"{side}_npi"), F.col("amount").alias(f"{side}_amount_usd"),
                            core.alias(f"{side}_core"), F.explode(without_one(core)).alias("part"))

    pairs = only(booked, paid, "ledger").join(only(paid, booked, "payments"), ["payment_date", "part"])
    a, b = F.col("ledger_core"), F.col("payments_core")
    edits = F.when(a == b, 0).when(one_edit_apart(a, b), 1)
    return (pairs.withColumn("edits", edits).filter("edits IS NOT NULL")
            .select("payment_date", "ledger_npi", "payments_npi", "edits", "ledger_amount_usd", "payments_amount_usd").distinct())
