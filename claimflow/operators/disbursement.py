"""Provider disbursements and the fixed-width ACH file.

One entry per provider carries the sum of its claims' already rounded amounts. Providers are
numbered in order of their smallest claim id (claims arrive sorted by claim id), not by NPI.
Providers whose bank details or total cannot be rendered are held out of the file batch; their
claims stay unpaid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import ach
from claimflow.functions.money import to_cents
from claimflow.operators.common import global_row_number

DISBURSEMENT_COLUMNS = ["provider_npi", "routing_number", "account_number", "total_amount", "claim_ids",
                        "first_claim_id"]


def provider_totals(claims: DataFrame) -> DataFrame:
    """Per provider: total of rounded amounts, sorted claim ids, first claim and its bank details.

    One hash aggregation with map-side partial aggregation. ``claim_ids`` is the only per-provider
    list; it is part of the result and is built from partial lists.
    """
    first = F.min_by(F.struct(F.col("provider_routing_number").alias("r"),
                              F.col("provider_account_number").alias("a")), F.col("claim_id"))
    agg = claims.groupBy("provider_npi").agg(
        F.sum("final_payment_amount_usd").alias("total_amount"),
        F.sort_array(F.collect_list("claim_id")).alias("claim_ids"),
        F.min("claim_id").alias("first_claim_id"),
        first.alias("bank"))
    return agg.select("provider_npi", F.col("bank.r").alias("routing_number"),
                      F.col("bank.a").alias("account_number"), "total_amount", "claim_ids", "first_claim_id")


def entry_totals(claims: DataFrame) -> DataFrame:
    """Per provider, what the file needs: total, claim count, first claim and its bank details.

    Unlike ``provider_totals`` it keeps no list of claim ids, so every column is a fixed-size
    partial aggregate even for a provider holding a large share of the batch.
    """
    first = F.min_by(F.struct(F.col("provider_routing_number").alias("r"),
                              F.col("provider_account_number").alias("a")), F.col("claim_id"))
    agg = claims.groupBy("provider_npi").agg(
        F.sum("final_payment_amount_usd").alias("total_amount"),
        F.count(F.lit(1)).alias("claim_count"),
        F.min("claim_id").alias("first_claim_id"),
        first.alias("bank"))
    return agg.select("provider_npi", F.col("bank.r").alias("routing_number"),
                      F.col("bank.a").alias("account_number"), "total_amount", "claim_count", "first_claim_id")


VALIDATION_PROBLEMS = ("ROUTING_NULL", "ROUTING_SHORT", "ACCOUNT_NULL", "ACCOUNT_LONG", "AMOUNT_WIDTH")


def failed_checks(routing: Column, account: Column, total_amount: Column) -> Column:
    """The rendering checks that an entry fails; zero and negative totals pass when they fit."""
    cents_text = to_cents(total_amount).cast("string")
    checks = F.array(
        F.when(routing.isNull(), F.lit("ROUTING_NULL")),
        F.when(F.length(routing) < ach.ROUTING_WIDTH, F.lit("ROUTING_SHORT")),
        F.when(account.isNull(), F.lit("ACCOUNT_NULL")),
        F.when(F.length(account) > ach.ACCOUNT_WIDTH, F.lit("ACCOUNT_LONG")),
        F.when(F.length(cents_text) > ach.AMOUNT_WIDTH, F.lit("AMOUNT_WIDTH")),
    )
    return F.filter(checks, lambda p: p.isNotNull())


def entry_problems(totals: DataFrame) -> DataFrame:
    """One row per provider and failed rendering check."""
    problems = failed_checks(F.col("routing_number"), F.col("account_number"), F.col("total_amount"))
    return (totals.select("provider_npi", "total_amount", F.explode(problems).alias("problem"))
            .select("provider_npi", "problem", "total_amount"))


def file_batch(totals: DataFrame, problems: DataFrame) -> DataFrame:
    """Providers that can be rendered."""
    return totals.join(problems.select("provider_npi").distinct(), "provider_npi", "left_anti")


def sequence_entries(batch: DataFrame) -> DataFrame:
    """entry_seq 1..n by smallest claim id (binary text order), numbered without a single-task sort."""
    return global_row_number(batch, ["first_claim_id"], "entry_seq")


def with_cents(totals: DataFrame) -> DataFrame:
    return totals.select("provider_npi", "total_amount", to_cents(F.col("total_amount")).alias("amount_cents"))


def control_totals(batch: DataFrame, d: dt.date) -> DataFrame:
    """One row for ``d``: entries (providers), total cents and claims; zeros for an empty batch.

    ``batch`` is per provider, from ``entry_totals`` or ``provider_totals``.
    """
    claims = F.col("claim_count") if "claim_count" in batch.columns else F.size("claim_ids")
    agg = batch.agg(F.count(F.lit(1)).alias("entry_count"),
                    F.sum(to_cents(F.col("total_amount"))).alias("total_cents"),
                    F.sum(claims).cast("long").alias("claim_count"))
    return agg.select(F.lit(d).alias("batch_date"), "entry_count",
                      F.coalesce("total_cents", F.lit(0)).cast("long").alias("total_cents"),
                      F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"))


def header_records(batch_dates: DataFrame, company_id: str = ach.COMPANY_ID,
                   company_name: str = ach.COMPANY_NAME) -> DataFrame:
    """FILE_HEADER and BATCH_HEADER lines for every batch date."""
    d = F.col("batch_date")
    return batch_dates.select(
        "batch_date",
        F.explode(F.array(
            F.struct(F.lit("FILE_HEADER").alias("record_type"),
                     ach.file_header(d, company_id, company_name).alias("line")),
            F.struct(F.lit("BATCH_HEADER").alias("record_type"),
                     ach.batch_header(d, company_id, company_name).alias("line")))).alias("r")
    ).select("batch_date", "r.record_type", "r.line")


def entry_records(sequenced: DataFrame, company_id: str = ach.COMPANY_ID) -> DataFrame:
    """One 77-character ENTRY line per provider; carries neither NPI nor claim ids."""
    line = ach.entry_line(F.col("routing_number"), F.col("account_number"),
                          to_cents(F.col("total_amount")), F.col("entry_seq"), company_id)
    return sequenced.select("provider_npi", "entry_seq", F.lit("ENTRY").alias("record_type"), line.alias("line"))


def _controls(totals: DataFrame, company_id: str) -> DataFrame:
    """(batch_date, record_type, line, line_no) of both control lines, straight from the totals row."""
    e, t = F.col("entry_count"), F.col("total_cents")
    return (totals.filter(F.col("entry_count") > 0)
            .select("batch_date", F.explode(F.array(
                F.struct(F.lit("BATCH_CONTROL").alias("record_type"), ach.batch_control(e, t, company_id).alias("line"),
                         (F.col("entry_count") + 3).cast("long").alias("line_no")),
                F.struct(F.lit("FILE_CONTROL").alias("record_type"), ach.file_control(e, t).alias("line"),
                         (F.col("entry_count") + 4).cast("long").alias("line_no"))
            )).alias("r"))
            .select("batch_date", "r.record_type", "r.line", "r.line_no"))


def control_records(totals: DataFrame, company_id: str = ach.COMPANY_ID) -> DataFrame:
    """BATCH_CONTROL and FILE_CONTROL lines; none for an empty batch; too many entries fail the job."""
    return _controls(totals, company_id).select("batch_date", "record_type", "line")


def file_lines(sequenced: DataFrame, d: dt.date, company_id: str = ach.COMPANY_ID,
               company_name: str = ach.COMPANY_NAME) -> DataFrame:
    """The whole file as (line_no, record_type, line): headers, entries by entry_seq, controls.

    Headers and controls are derived from the one-row totals, which an empty batch filters out,
    so it yields no lines at all.
    """
    totals = control_totals(sequenced, d).filter(F.col("entry_count") > 0)
    headers = (header_records(totals.select("batch_date"), company_id, company_name)
               .select(F.when(F.col("record_type") == "FILE_HEADER", 1).otherwise(2).cast("long").alias("line_no"),
                       "record_type", "line"))
    entries = entry_records(sequenced, company_id).select(
        (F.col("entry_seq") + 2).cast("long").alias("line_no"), "record_type", "line")
    controls = _controls(totals, company_id).select("line_no", "record_type", "line")
    return headers.unionByName(entries).unionByName(controls)
