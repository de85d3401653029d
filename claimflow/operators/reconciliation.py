"""Reconciling recorded payments with claim-payment debits in the general ledger.

Per provider and date, the paid total (payments of the date whose status is in the reconciled
set, by default only SUBMITTED) is compared with the sum of ledger debits on lines whose
description starts with exactly ``CLAIM PAYMENT``; ``reference3`` holds the provider NPI. NPIs
compare as exact text and a null NPI pairs with the other side's null. A missing side counts 0.
The absolute difference is classified ALERT above 10,000.00, REVIEW above 1.00, else MATCHED.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null

DEFAULT_STATUSES = ("SUBMITTED",)
WITH_SETTLED = ("SUBMITTED", "SETTLED")
REVIEW_ABOVE = "1.00"
ALERT_ABOVE = "10000.00"
CLAIM_PAYMENT_PREFIX = "CLAIM PAYMENT"
WIDE = "decimal(28,6)"


def batch_payments(payments: DataFrame, d: dt.date, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Payments of batch date ``d`` whose status is in ``statuses`` (exact text)."""
    return payments.filter((F.col("payment_batch_date") == F.lit(d)) & F.col("payment_status").isin(*statuses))


def paid_totals(batch: DataFrame) -> DataFrame:
    """Per provider (null is a group): sum of amounts and number of payments."""
    return batch.groupBy("provider_npi").agg(F.sum("final_payment_amount_usd").alias("total_paid_usd"),
                                             F.count(F.lit(1)).alias("claim_count"))


def is_claim_payment(description: Column) -> Column:
    """Exact prefix: case, spaces and look-alike characters matter."""
    return description.startswith(CLAIM_PAYMENT_PREFIX)


def claim_entries(lines: DataFrame, d: dt.date) -> DataFrame:
    """Claim-payment lines accounted on ``d`` (whatever the page's query date)."""
    return (lines.filter((F.col("accountingDate") == F.lit(d)) & is_claim_payment(F.col("description")))
            .select("page_id", "position", F.col("reference3").alias("provider_npi"), "description",
                    zero_if_null(F.col("enteredDebit"), "decimal(18,6)").alias("debit_usd")))


def ledger_totals(entries: DataFrame) -> DataFrame:
    """Per NPI as exact text (null is a group): sum of debits; credits are not read."""
    return entries.groupBy("provider_npi").agg(F.sum("debit_usd").cast(WIDE).alias("total_debit_usd"))


def all_providers(paid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every provider of either side, once."""
    return paid.select("provider_npi").unionByName(ledger.select("provider_npi")).distinct()


def _pair(paid: DataFrame, ledger: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Full outer join on ``keys`` with null-safe equality, a missing side counting 0.

    ``extra`` names further paid-side amounts carried through like ``paid``.
    """
    p = paid.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("paid").cast(WIDE).alias("paid"),
                    *[F.col(c).cast(WIDE).alias(c) for c in extra], F.lit(True).alias("_p_side"))
    g = ledger.select(*[F.col(k).alias(f"_l_{k}") for k in keys], F.col("ledger").cast(WIDE).alias("ledger"))
    cond = None
    for k in keys:
        c = F.col(f"_p_{k}").eqNullSafe(F.col(f"_l_{k}"))
        cond = c if cond is None else cond & c
    joined = p.join(g, cond, "full_outer")
    return joined.select(
        *[F.when(F.col("_p_side").isNotNull(), F.col(f"_p_{k}"))
          .otherwise(F.col(f"_l_{k}")).alias(k) for k in keys],
        zero_if_null(F.col("paid"), WIDE).alias("payments_amount_usd"),
        zero_if_null(F.col("ledger"), WIDE).alias("ledger_amount_usd"),
        *[zero_if_null(F.col(c), WIDE).alias(c) for c in extra])


def match_totals(paid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pair provider totals of both sides: provider_npi, payments_amount_usd, ledger_amount_usd."""
    return _pair(paid.select("provider_npi", F.col("total_paid_usd").alias("paid")),
                 ledger.select("provider_npi", F.col("total_debit_usd").alias("ledger")), ["provider_npi"])


def variance(paid: Column, ledger: Column) -> Column:
    """Absolute difference of the two sides."""
    return F.abs(paid - ledger).cast(WIDE)


def band(variance_usd: Column, review_above: str = REVIEW_ABOVE, alert_above: str = ALERT_ABOVE) -> Column:
    """ALERT, REVIEW or MATCHED; both bounds are strict."""
    return (F.when(variance_usd > F.lit(alert_above).cast("decimal(18,2)"), F.lit("ALERT"))
            .when(variance_usd > F.lit(review_above).cast("decimal(18,2)"), F.lit("REVIEW"))
            .otherwise(F.lit("MATCHED")))


def classify(df: DataFrame, review_above: str = REVIEW_ABOVE, alert_above: str = ALERT_ABOVE) -> DataFrame:
    """Absolute variance and its band."""
    out = df.withColumn("variance_usd", variance(F.col("payments_amount_usd"), F.col("ledger_amount_usd")))
    return out.withColumn("status", band(F.col("variance_usd"), review_above, alert_above))


def variance_report(classified: DataFrame, d: dt.date, verbose: bool = False) -> DataFrame:
    """Report rows for ``d``; MATCHED providers are left out unless ``verbose``."""
    rows = classified if verbose else classified.filter(F.col("status") != "MATCHED")
    return rows.select("provider_npi", "payments_amount_usd", "ledger_amount_usd", "variance_usd", "status",
                       F.lit(d).alias("payment_date"))


def reconcile(payments: DataFrame, lines: DataFrame, d: dt.date,
              statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """All providers of date ``d`` with both totals, variance and status (MATCHED included)."""
    paid = paid_totals(batch_payments(payments, d, statuses))
    ledger = ledger_totals(claim_entries(lines, d))
    return variance_report(classify(match_totals(paid, ledger)), d, verbose=True)


def reconcile_all_dates(payments: DataFrame, lines: DataFrame,
                        statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Every date at once: one aggregation per side keyed by (date, provider) and one outer join.

    Equal to running ``reconcile`` for each date of either side, without a loop over dates.
    """
    paid = (payments.filter(F.col("payment_status").isin(*statuses))
            .groupBy(F.col("payment_batch_date").alias("payment_date"), "provider_npi")
            .agg(F.sum("final_payment_amount_usd").alias("paid")))
    ledger = (lines.filter(is_claim_payment(F.col("description")) & F.col("accountingDate").isNotNull())
              .groupBy(F.col("accountingDate").alias("payment_date"), F.col("reference3").alias("provider_npi"))
              .agg(F.sum(zero_if_null(F.col("enteredDebit"), "decimal(18,6)")).alias("ledger")))
    return reconcile_sums(paid, ledger)


def reconcile_sums(paid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report rows from sums per (payment_date, provider_npi): ``paid`` on one side and ``ledger`` on the other."""
    paired = _pair(paid, ledger, ["payment_date", "provider_npi"])
    return classify(paired).select("provider_npi", "payments_amount_usd", "ledger_amount_usd", "variance_usd",
                                   "status", "payment_date")


def reconcile_with_settled(payments: DataFrame, lines: DataFrame, d: dt.date | None = None) -> DataFrame:
    """Every date (or only ``d``) reconciled twice: with SUBMITTED payments only, and with SUBMITTED
    and SETTLED ones.

    Applying processor responses turns SUBMITTED payments into SETTLED ones, so a reconciliation of
    SUBMITTED rows run after the responses reports settled money as a variance. Side by side, the
    two views tell such variances (``settled_explains``: off the ledger with SUBMITTED rows only,
    matched once settled rows count) from real ones. Both paid totals come from one aggregation
    keyed by (date, provider) with a conditional sum, and meet the ledger totals in one outer join,
    as in ``reconcile_all_dates``; every (date, provider) with a SUBMITTED or SETTLED payment or a
    claim-payment debit has a row.
    """
    batch = payments.filter(F.col("payment_status").isin(*WITH_SETTLED))
    entries = lines.filter(is_claim_payment(F.col("description")) & F.col("accountingDate").isNotNull())
    if d is not None:
        batch = batch.filter(F.col("payment_batch_date") == F.lit(d))
        entries = entries.filter(F.col("accountingDate") == F.lit(d))
    submitted = F.when(F.col("payment_status") == F.lit("SUBMITTED"), F.col("final_payment_amount_usd"))
    paid = (batch.groupBy(F.col("payment_batch_date").alias("payment_date"), "provider_npi")
            .agg(F.sum(submitted).alias("submitted"), F.sum("final_payment_amount_usd").alias("paid")))
    ledger = (entries.groupBy(F.col("accountingDate").alias("payment_date"), F.col("reference3").alias("provider_npi"))
              .agg(F.sum(zero_if_null(F.col("enteredDebit"), "decimal(18,6)")).alias("ledger")))
    both = _pair(paid, ledger, ["payment_date", "provider_npi"], extra=["submitted"])
    ledger_amount = F.col("ledger_amount_usd")
    out = both.select(
        "provider_npi", "payment_date", ledger_amount,
        F.col("submitted").alias("submitted_amount_usd"),
        variance(F.col("submitted"), ledger_amount).alias("submitted_variance_usd"),
        F.col("payments_amount_usd").alias("with_settled_amount_usd"),
        variance(F.col("payments_amount_usd"), ledger_amount).alias("with_settled_variance_usd"))
    out = (out.withColumn("submitted_status", band(F.col("submitted_variance_usd")))
           .withColumn("with_settled_status", band(F.col("with_settled_variance_usd"))))
    return out.withColumn("settled_explains", (F.col("submitted_status") != F.lit("MATCHED"))
                          & (F.col("with_settled_status") == F.lit("MATCHED")))
