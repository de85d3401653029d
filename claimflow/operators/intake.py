"""The raw decision feed made fit for payment: repeated deliveries dropped, faulty approvals set apart."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.claims import DECISION_COLUMNS, PAYABLE_DECISIONS, is_payable

OUTER_SPACE = " \t\n\r"


def means_payable(decision: Column) -> Column:
    """An approval by its meaning: any case of A to Z, with any white space around it."""
    plain = F.translate(decision, string.ascii_lowercase, string.ascii_uppercase)
    return F.btrim(plain, F.lit(OUTER_SPACE)).isin(*PAYABLE_DECISIONS)


def examined(adjudications: DataFrame) -> DataFrame:
    """Every distinct decision with its number of ``copies`` and the ``problem`` that keeps it from payment.

    Only approvals can have a problem: TEXT (not written exactly so), NO_TIME, NO_PROVIDER, NO_AMOUNT, or
    SUPERSEDED by an approval of the same claim that is as new and has no amount, which would otherwise
    be paid with an older one. Approvals without an amount are rare, so they are added up per claim and
    joined, instead of gathering every claim's decisions.
    """
    rows = adjudications.groupBy(*DECISION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    decision = F.col("adjudication_decision")
    own = (F.when(~means_payable(decision), None).when(~is_payable(decision), "TEXT")
           .when(F.col("adjudicated_at").isNull(), "NO_TIME").when(F.col("provider_npi").isNull(), "NO_PROVIDER")
           .when(F.col("final_payment_amount_usd").isNull(), "NO_AMOUNT"))
    unpriced = (adjudications.filter(own == "NO_AMOUNT").groupBy("claim_id")
                .agg(F.max("adjudicated_at").alias("_unpriced_at")))
    superseded = is_payable(decision) & (F.col("adjudicated_at") <= F.col("_unpriced_at"))
    return rows.join(unpriced, "claim_id", "left").select(
        *DECISION_COLUMNS, "copies", F.coalesce(own, F.when(superseded, "SUPERSEDED")).alias("problem"))
