"""Applying processor responses to payment records.

A file delivered more than once counts once, at its first landing. Entries are ordered by that
landing time, then file name, then position, and the last entry per claim wins. Settlements are
applied first and rejections after them, so a claim in both ends REJECTED and keeps its
settlement date. The current status is not consulted; entries that match no payment of the batch
are ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.schemas import PAYMENT_COLUMNS

MANUAL_REVIEW_CODES = ("REJ-77", "REJ-82")


def first_deliveries(files: DataFrame) -> DataFrame:
    """One row per file name: its first landing (copies of one delivery are equal rows).

    The first landing time per name is a small aggregate over names and times only; the file rows
    are then kept by a semi join and copies collapse in a partial aggregation, so a file delivered
    many times is never gathered into one task with all its arrays.
    """
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return (files.join(first, ["file_name", "landed_at"], "left_semi")
            .dropDuplicates(["file_name", "landed_at"]))


def _entry_order() -> F.Column:
    return F.struct(F.col("landed_at"), F.col("file_name"), F.col("position"))


def last_entries(entries: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = ("claim_id",)) -> DataFrame:
    """The last entry per key (by landing, file name, position) with its values.

    ``max_by`` over a struct is a partial aggregation, so no claim's entries are ever gathered
    into one list.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols]), _entry_order()).alias("_last")
    return (entries.filter(F.col("claim_id").isNotNull()).groupBy(*keys).agg(last)
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols]))


def _touch(payments: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join per-(claim, batch) latest entries onto payments, with a match flag."""
    marked = (latest.withColumnRenamed("claim_id", "_e_claim").withColumnRenamed("ach_batch_id", "_e_batch")
              .withColumn("_matched", F.lit(True)))
    joined = payments.join(marked, (payments["claim_id"] == F.col("_e_claim"))
                           & (payments["ach_batch_id"] == F.col("_e_batch")), "left")
    return joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def _for_batch(entries: DataFrame, batch_date: dt.date, batch_id: str) -> DataFrame:
    return (entries.filter(F.col("batch_date") == F.lit(batch_date))
            .withColumn("ach_batch_id", F.lit(batch_id)))


def settle(payments: DataFrame, keyed_confirmations: DataFrame) -> DataFrame:
    """Apply confirmation entries that carry the ``ach_batch_id`` they answer.

    A payment whose claim and batch match becomes SETTLED with the settlement date of its last
    entry, even when null; the reason is unchanged.
    """
    latest = last_entries(keyed_confirmations, ["settlement_date"], ["claim_id", "ach_batch_id"])
    t = _touch(payments, latest.withColumnRenamed("settlement_date", "_new_date"))
    m = F.col("_matched")
    return t.select(*[
        F.when(m, F.lit("SETTLED")).otherwise(F.col(c)).alias(c) if c == "payment_status"
        else F.when(m, F.col("_new_date")).otherwise(F.col(c)).alias(c) if c == "settlement_date"
        else F.col(c)
        for c in PAYMENT_COLUMNS])


def reject(payments: DataFrame, keyed_rejections: DataFrame) -> DataFrame:
    """Apply rejection entries that carry the ``ach_batch_id`` they answer.

    A matching payment becomes REJECTED with the code of its last entry; the settlement date stays.
    """
    latest = last_entries(keyed_rejections, ["rejection_code"], ["claim_id", "ach_batch_id"])
    t = _touch(payments, latest)
    m = F.col("_matched")
    return t.select(*[
        F.when(m, F.lit("REJECTED")).otherwise(F.col(c)).alias(c) if c == "payment_status"
        else F.when(m, F.col("rejection_code")).otherwise(F.col(c)).alias(c) if c == "rejection_reason"
        else F.col(c)
        for c in PAYMENT_COLUMNS])


def apply_settlements(payments: DataFrame, confirmations: DataFrame, batch_date: dt.date,
                      batch_id: str) -> DataFrame:
    """Payments of ``batch_id`` named in the confirmations of ``batch_date`` become SETTLED."""
    return settle(payments, _for_batch(confirmations, batch_date, batch_id))


def apply_rejections(payments: DataFrame, rejections: DataFrame, batch_date: dt.date,
                     batch_id: str) -> DataFrame:
    """Payments of ``batch_id`` named in the rejections of ``batch_date`` become REJECTED."""
    return reject(payments, _for_batch(rejections, batch_date, batch_id))


def apply_responses(payments: DataFrame, confirmations: DataFrame, rejections: DataFrame,
                    batch_date: dt.date, batch_id: str) -> DataFrame:
    """Settlements then rejections of one batch date, from first deliveries only.

    ``confirmations``/``rejections`` are entry tables of first deliveries. Applying the same
    entries again gives the same table.
    """
    settled = apply_settlements(payments, confirmations, batch_date, batch_id)
    return apply_rejections(settled, rejections, batch_date, batch_id)


def apply_keyed_responses(payments: DataFrame, keyed_confirmations: DataFrame,
                          keyed_rejections: DataFrame) -> DataFrame:
    """Settlements then rejections of many batch dates at once; entries carry their batch id."""
    return reject(settle(payments, keyed_confirmations), keyed_rejections)


def manual_review(rejection_entries: DataFrame, codes: Sequence[str] = MANUAL_REVIEW_CODES) -> DataFrame:
    """Rejection entries whose code needs manual processing."""
    return rejection_entries.filter(F.col("rejection_code").isin(*codes))


def unmatched_responses(confirmations: DataFrame, rejections: DataFrame, payments: DataFrame,
                        batch_date: dt.date, batch_id: str) -> DataFrame:
    """Entries of ``batch_date`` that update no payment of ``batch_id``.

    paid_batch_id is the batch of the payment with that claim id, if any (claim ids are unique in
    payments).
    """
    def kind(entries: DataFrame, name: str) -> DataFrame:
        return (entries.filter(F.col("batch_date") == F.lit(batch_date))
                .select(F.lit(name).alias("kind"), "file_name", "position", "claim_id"))

    entries = kind(confirmations, "SETTLEMENT").unionByName(kind(rejections, "REJECTION"))
    paid = payments.select("claim_id", F.col("ach_batch_id").alias("paid_batch_id"))
    joined = entries.join(paid, "claim_id", "left")
    return (joined.filter(F.col("paid_batch_id").isNull() | (F.col("paid_batch_id") != F.lit(batch_id)))
            .select("kind", "file_name", "position", "claim_id", "paid_batch_id"))
