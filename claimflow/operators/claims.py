"""Selection of payable claims.

A decision is payable in the batch of date ``d`` when it is exactly APPROVED or PARTIAL and was
made before the UTC midnight that starts the day after ``d``. A claim is payable when it has no
payment row of any status (a rejected claim is never retried) and its provider has bank details.
Of the candidate rows of a claim, the newest wins, with a total tie-break so that the winner does
not depend on partitioning. Filtering comes before the choice, so a later denial does not cancel
an earlier approval.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.calendar import day_window, utc_midnight
from claimflow.functions.money import round_half_up, round_payment
from claimflow.operators.common import newest_per_key

PAYABLE_DECISIONS = ("APPROVED", "PARTIAL")
DECISION_COLUMNS = ["claim_id", "member_id", "provider_npi", "final_payment_amount_usd",
                    "adjudication_decision", "network_status", "adjudicated_at"]
BANKED_COLUMNS = DECISION_COLUMNS + ["provider_routing_number", "provider_account_number"]
PAYABLE_CLAIM_COLUMNS = ["claim_id", "member_id", "provider_npi", "final_payment_amount_usd",
                         "adjudication_decision", "network_status", "provider_routing_number",
                         "provider_account_number"]


def is_payable(decision: Column) -> Column:
    """Exact text match: 'approved' or 'APPROVED ' are not payable."""
    return decision.isin(*PAYABLE_DECISIONS)


def decision_order(with_bank: bool = False, nulls_last_time: bool = False) -> list[Column]:
    """Newest first; ties to the smallest NPI, amount, decision, network, member (, routing, account)."""
    time = F.col("adjudicated_at").desc_nulls_last() if nulls_last_time else F.col("adjudicated_at").desc()
    cols = ["provider_npi", "final_payment_amount_usd", "adjudication_decision", "network_status",
            "member_id"] + (["provider_routing_number", "provider_account_number"] if with_bank else [])
    return [time] + [F.col(c).asc_nulls_first() for c in cols]


def payable_decisions(adjudications: DataFrame, d: dt.date) -> DataFrame:
    """APPROVED or PARTIAL decisions dated on or before ``d`` (UTC); null times are dropped.

    The date test is a range on the raw timestamp, so it reaches the Parquet scan.
    """
    return adjudications.filter(is_payable(F.col("adjudication_decision"))
                                & (F.col("adjudicated_at") < F.lit(utc_midnight(d + dt.timedelta(days=1)))))


def bank_columns(provider_bank: DataFrame) -> DataFrame:
    return provider_bank.select("provider_npi",
                                F.col("routing_number").alias("provider_routing_number"),
                                F.col("account_number").alias("provider_account_number"))


def with_bank(claims: DataFrame, provider_bank: DataFrame) -> DataFrame:
    """Attach every bank row of the claim's provider; claims of providers without one are dropped.

    A provider with two bank rows doubles its claims. The join strategy is left to adaptive
    execution: the bank side is broadcast only when its measured size is under the threshold.
    """
    return claims.join(bank_columns(provider_bank), "provider_npi", "inner").select(*BANKED_COLUMNS)


def first_bank_row(provider_bank: DataFrame) -> DataFrame:
    """One bank row per provider: the smallest routing number, then account, nulls first."""
    best = (provider_bank.groupBy("provider_npi")
            .agg(F.min(F.struct(F.col("routing_number").alias("r"), F.col("account_number").alias("a")))
                 .alias("bank")))
    return best.select("provider_npi", F.col("bank.r").alias("provider_routing_number"),
                       F.col("bank.a").alias("provider_account_number"))


def unpaid(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows whose claim has no payment row, whatever its status."""
    return claims.join(payments.select("claim_id"), "claim_id", "left_anti")


def staged_candidates(adjudications: DataFrame, provider_bank: DataFrame, payments: DataFrame,
                      d: dt.date) -> DataFrame:
    """Payable, banked, unpaid rows before one row per claim is kept (duplicates included)."""
    return unpaid(with_bank(payable_decisions(adjudications, d), provider_bank), payments)


def latest_decision(adjudications: DataFrame, provider_bank: DataFrame, payments: DataFrame,
                    d: dt.date) -> DataFrame:
    """The newest candidate row per claim, with bank details, amounts unrounded.

    Because routing and account come last in the tie-break, the winner is the newest decision
    paired with its provider's first bank row; joining one bank row per provider therefore gives
    the same rows without multiplying decisions. Paid claims, most of the history, are dropped before
    the join with bank details, which may move rows by provider.
    """
    candidates = unpaid(payable_decisions(adjudications, d), payments).join(first_bank_row(provider_bank), "provider_npi", "inner")
    return newest_per_key(candidates, "claim_id", decision_order(with_bank=True)).select(*BANKED_COLUMNS)


def payable_claims(adjudications: DataFrame, provider_bank: DataFrame, payments: DataFrame,
                   d: dt.date, ordered: bool = False) -> DataFrame:
    """Each unpaid claim payable on ``d``: newest decision, amount rounded half to even, bank details.

    A null amount on a chosen row fails the job rather than paying an unknown sum.
    """
    latest = latest_decision(adjudications, provider_bank, payments, d)
    amount = F.col("final_payment_amount_usd")
    out = latest.select(
        "claim_id", "member_id", "provider_npi",
        F.when(amount.isNull(), F.raise_error(F.concat(F.lit("null payment amount for claim "),
                                                         F.col("claim_id"))))
        .otherwise(round_payment(amount)).cast("decimal(18,2)").alias("final_payment_amount_usd"),
        "adjudication_decision", "network_status", "provider_routing_number", "provider_account_number")
    return out.orderBy("claim_id") if ordered else out


def duplicate_claims(staged: DataFrame) -> DataFrame:
    """Claim ids occurring more than once among rows; any hit blocks a submission."""
    return (staged.groupBy("claim_id").agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def decisions_on(adjudications: DataFrame, d: dt.date) -> DataFrame:
    """Payable decisions whose time falls on UTC date ``d``."""
    start, end = day_window(d)
    ts = F.col("adjudicated_at")
    return adjudications.filter(is_payable(F.col("adjudication_decision"))
                                & (ts >= F.lit(start)) & (ts < F.lit(end)))


def late_adjudications(adjudications: DataFrame, payments: DataFrame, d: dt.date,
                       cut_at: dt.datetime) -> DataFrame:
    """Unpaid payable decisions made on ``d`` strictly after the batch was cut; no bank check."""
    late = decisions_on(adjudications, d).filter(F.col("adjudicated_at") > F.lit(cut_at))
    return unpaid(late, payments).select(*DECISION_COLUMNS)


def pending_count(adjudications: DataFrame, payments: DataFrame, d: dt.date) -> DataFrame:
    """Rows (not claims) that make a run for ``d`` worthwhile: payable, dated exactly ``d``, unpaid."""
    rows = unpaid(decisions_on(adjudications, d), payments)
    return rows.agg(F.count(F.lit(1)).alias("pending_count")).select(
        F.lit(d).alias("batch_date"), "pending_count")


def unbanked_provider_claims(adjudications: DataFrame, provider_bank: DataFrame, payments: DataFrame,
                             d: dt.date) -> DataFrame:
    """Per provider without bank details: the unpaid payable claims and rows that runs skip."""
    rows = unpaid(payable_decisions(adjudications, d), payments)
    unbanked = rows.join(provider_bank.select("provider_npi"), "provider_npi", "left_anti")
    return unbanked.groupBy("provider_npi").agg(F.count_distinct("claim_id").alias("claim_count"),
                                                F.count(F.lit(1)).alias("decision_count"))


def rounding_mode_differences(adjudications: DataFrame) -> DataFrame:
    """Distinct amounts whose cents differ between half-to-even and half-up rounding."""
    amount = F.col("final_payment_amount_usd")
    rounded = (adjudications.filter(amount.isNotNull())
               .select("claim_id", "adjudicated_at", "final_payment_amount_usd",
                       round_payment(amount).alias("half_even_usd"), round_half_up(amount).alias("half_up_usd"))
               .filter(F.col("half_even_usd") != F.col("half_up_usd")))
    return rounded.dropDuplicates(["claim_id", "adjudicated_at", "final_payment_amount_usd"])


def round_payments(adjudications: DataFrame) -> DataFrame:
    """Every decision with its amount rounded to cents, halves to even; a null stays null."""
    return adjudications.select("claim_id", "adjudicated_at", "final_payment_amount_usd",
                                round_payment(F.col("final_payment_amount_usd")).alias("payment_usd"))


def upstream_duplicate_decisions(adjudications: DataFrame) -> DataFrame:
    """Decision rows delivered two or more times, all seven columns equal (nulls equal nulls)."""
    return (adjudications.groupBy(*DECISION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def bank_detail_conflicts(provider_bank: DataFrame) -> DataFrame:
    """Providers with two or more bank rows; detail_count counts distinct (routing, account) pairs.

    Grouping twice (pairs, then providers) keeps every step a partial aggregation and treats a null
    as a value of its own.
    """
    pairs = provider_bank.groupBy("provider_npi", "routing_number", "account_number").agg(
        F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("provider_npi")
            .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("detail_count"))
            .filter(F.col("row_count") >= 2))


def newest_decision_per_claim(adjudications: DataFrame) -> DataFrame:
    """The newest decision of every claim; null times lose unless all are null."""
    return newest_per_key(adjudications, "claim_id", decision_order(nulls_last_time=True))

