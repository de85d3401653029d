"""Matching single payments with single ledger lines, to tell which payments of an off total are booked.

Payments and claim-payment lines of one date and provider form a group (exact text; null is one
provider). A group whose sums agree up to 1.00 is settled whole. In any other, a line settles one
payment of exactly its amount, so of equal amounts as many payments as there are lines are matched.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null
from claimflow.operators.common import number_within
from claimflow.operators.reconciliation import REVIEW_ABOVE, is_claim_payment

GROUP = ["day", "provider_npi"]
KEYS = [*GROUP, "amount"]
AMOUNT = "decimal(18,6)"


def keyed_payments(payments: DataFrame) -> DataFrame:
    return payments.select(F.col("payment_batch_date").alias("day"), "provider_npi",
                           F.col("final_payment_amount_usd").cast(AMOUNT).alias("amount"), "ach_batch_id", "claim_id")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Claim-payment lines with an accounting date, in the layout of the groups."""
    claim_lines = lines.filter(is_claim_payment(F.col("description")) & F.col("accountingDate").isNotNull())
    return claim_lines.select(F.col("accountingDate").alias("day"), F.col("reference3").alias("provider_npi"),
                              zero_if_null(F.col("enteredDebit"), AMOUNT).alias("amount"), "page_id", "position",
                              "journalLineId", "description")


def amount_pairs(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per group and amount: how many payments and lines there are and how many of them pair up.

    ``group_lines`` counts the group's lines. Rows of both sides are counted before any of them moves.
    """
    both = payments.select(*KEYS, F.lit(1).alias("p"), F.lit(0).alias("g")).unionByName(
        lines.select(*KEYS, F.lit(0).alias("p"), F.lit(1).alias("g")))
    amounts = both.groupBy(*KEYS).agg(F.sum("p").alias("payments"), F.sum("g").alias("lines"))
    apart = F.sum(F.col("amount") * (F.col("payments") - F.col("lines")).cast("decimal(18,0)"))
    groups = amounts.groupBy(*GROUP).agg(F.sum("lines").alias("group_lines"), F.abs(apart).alias("apart")).select(
        *[F.col(k).alias(f"_{k}") for k in GROUP], "group_lines", "apart")
    joined = amounts.join(groups, _same(GROUP)).drop(*[f"_{k}" for k in GROUP])
    whole = (F.col("group_lines") > 0) & (F.col("apart") <= F.lit(REVIEW_ABOVE).cast(AMOUNT))
    common = F.least("payments", "lines")
    return joined.select(*KEYS, "group_lines", "payments", "lines",
                         F.when(whole, F.col("payments")).otherwise(common).alias("matched_payments"),
                         F.when(whole, F.col("lines")).otherwise(common).alias("matched_lines"))


def _same(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def marked(rows: DataFrame, pairs: DataFrame, side: str, order: Sequence[str]) -> DataFrame:
    """``rows`` of one ``side`` (payments or lines) with ``group_lines`` and whether each is ``matched``.

    Only where some but not all equal amounts pair up does it matter which come first by ``order``, so
    only those rows are numbered.
    """
    quota = pairs.select(*[F.col(k).alias(f"_{k}") for k in KEYS], "group_lines", F.col(side).alias("_all"), F.col(f"matched_{side}").alias("_quota"))
    some = (F.col("_quota") > 0) & (F.col("_quota") < F.col("_all"))
    contested = rows.join(quota.filter(some), _same(KEYS)).select(*KEYS, *order, "_quota")
    first = number_within(contested, KEYS, order, "_place").filter("_place <= _quota").select(*order, F.lit(True).alias("_first"))
    own = [F.col(c) for c in rows.columns]
    return (rows.join(quota, _same(KEYS)).join(first, list(order), "left")
            .select(*own, "group_lines", F.when(some, F.coalesce("_first", F.lit(False))).otherwise(F.col("_quota") > 0).alias("matched")))


def claim_statuses(marked_payments: DataFrame) -> DataFrame:
    """Marked payments as claim-level ledger status rows; groups without any line are still pending."""
    posted, matched = F.col("group_lines") > 0, F.col("matched")
    return marked_payments.select(
        "ach_batch_id", "claim_id",
        F.when(~posted, "PENDING").when(matched, "MATCHED").otherwise("UNMATCHED").alias("gl_reconciliation_status"),
        F.when(posted, F.col("day")).alias("gl_posting_date"),
        F.when(posted, F.when(matched, F.lit(0)).otherwise(F.col("amount"))).cast("decimal(18,2)").alias("variance_amount_usd"))
