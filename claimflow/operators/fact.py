"""The claim payment fact: every decision of each paid claim with its payment and ledger status.

Nothing is deduplicated: every decision of a claim pairs with the claim's payment record, and
repeated ledger status rows multiply rows, so ``payment_id`` (claim id and batch date) can repeat.
An incremental load takes rows dated strictly after the target's latest batch date and replaces
target rows by ``payment_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.keys import payment_id
from claimflow.functions.stamps import stamp
from claimflow.operators.claims import newest_decision_per_claim
from claimflow.schemas import PAYMENT_FACT_COLUMNS

BASE_COLUMNS = ["claim_id", "member_id", "provider_npi", "final_payment_amount_usd", "adjudication_decision",
                "payment_batch_date", "ach_batch_id", "payment_status", "settlement_date", "rejection_reason"]
GL_COLUMNS = ["gl_reconciliation_status", "gl_posting_date", "variance_amount_usd"]


def fact_base(adjudications: DataFrame, payments: DataFrame, latest_only: bool = False) -> DataFrame:
    """Decisions joined to their claim's payment record (inner join on claim_id), with its ledger status if it has one."""
    decisions = newest_decision_per_claim(adjudications) if latest_only else adjudications
    ledger = [c for c in GL_COLUMNS if c in payments.columns]
    records = payments.select("claim_id", "payment_batch_date", "ach_batch_id", "payment_status",
                              "settlement_date", "rejection_reason", *ledger)
    return (decisions.select("claim_id", "member_id", "provider_npi", "final_payment_amount_usd",
                             "adjudication_decision")
            .join(records, "claim_id", "inner").select(*BASE_COLUMNS, *ledger))


def with_gl_status(base: DataFrame, gl_reconciliation: DataFrame) -> DataFrame:
    """Add ledger status, posting date and variance to payments, or to their decisions; rows without a status row
    keep three nulls."""
    gl = gl_reconciliation.select("ach_batch_id", "claim_id", *GL_COLUMNS)
    return base.join(gl, ["ach_batch_id", "claim_id"], "left").select(*base.columns, *GL_COLUMNS)


def payment_fact(adjudications: DataFrame, payments: DataFrame, gl_reconciliation: DataFrame,
                 loaded_at: dt.datetime | None = None, latest_only: bool = False) -> DataFrame:
    """The 15-column fact, stamped with one load time (the query time when ``loaded_at`` is None).

    Payments get their ledger status before their decisions, which are more and wider rows to move.
    """
    rows = fact_base(adjudications, with_gl_status(payments, gl_reconciliation), latest_only)
    keyed = rows.select(payment_id(F.col("claim_id"), F.col("payment_batch_date")).alias("payment_id"),
                        *BASE_COLUMNS, *GL_COLUMNS)
    return stamp(keyed, "_loaded_at", loaded_at).select(*PAYMENT_FACT_COLUMNS)


def increment(rows: DataFrame, high_water: dt.date | None, lookback_days: int = 0) -> DataFrame:
    """Rows dated strictly after the high-water mark (less ``lookback_days``); all rows when None.

    The mark is a literal, so the filter prunes partitions of a date-partitioned source.
    """
    if high_water is None:
        return rows
    bound = high_water - dt.timedelta(days=lookback_days)
    return rows.filter(F.col("payment_batch_date") > F.lit(bound))


def upsert(target: DataFrame, new_rows: DataFrame, key: str = "payment_id") -> DataFrame:
    """Target rows whose key is absent from ``new_rows``, plus all of ``new_rows``."""
    return target.join(new_rows.select(key).distinct(), key, "left_anti").unionByName(new_rows)


def changed_payments(before: DataFrame, after: DataFrame) -> DataFrame:
    """(payment_id, payment_batch_date, rows_after) of the payments whose rows differ between two facts.

    Nulls equal nulls, repeated rows count and ``_loaded_at`` is not compared. Only a hash of each row is moved,
    once, to the other rows of its payment.
    """
    compared = [c for c in PAYMENT_FACT_COLUMNS if c not in ("_loaded_at", "payment_id", "payment_batch_date")]
    # A hash passes over nulls, so which columns are null counts too.
    row = F.xxhash64(*compared, *[F.col(c).isNull() for c in compared]).alias("_row")
    both = (before.select("payment_id", "payment_batch_date", row, F.lit(0).alias("_after"))
            .unionByName(after.select("payment_id", "payment_batch_date", row, F.lit(1).alias("_after"))))
    per_row = (both.repartition("payment_id").groupBy("payment_id", "payment_batch_date", "_row")
               .agg(F.sum(2 * F.col("_after") - 1).alias("_more"), F.sum("_after").alias("_after")))
    return (per_row.groupBy("payment_id", "payment_batch_date")
            .agg(F.max(F.abs("_more")).alias("_differs"), F.sum("_after").alias("rows_after"))
            .filter("_differs > 0").select("payment_id", "payment_batch_date", "rows_after"))
