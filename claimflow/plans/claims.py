"""Queries of the claim selection: which claims are due, for how much, to which account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import claims as ops
from claimflow.plans import NEW_BATCH_DATE
from claimflow.sources.tables import Tables

# Shared fragments of the expected-result SQL below (DuckDB dialect, views named after tables).
_PAYABLE_WHERE = ("adjudication_decision IN ('APPROVED', 'PARTIAL') "
                  "AND adjudicated_at < TIMESTAMPTZ '2025-11-29 00:00:00+00'")
_DECISION_COLS = ("claim_id, member_id, provider_npi, final_payment_amount_usd, adjudication_decision, "
                  "network_status, adjudicated_at")
_BANKED = (f"SELECT a.{_DECISION_COLS.replace(', ', ', a.')}, b.routing_number AS provider_routing_number, "
           "b.account_number AS provider_account_number FROM adjudications a "
           "JOIN provider_bank b ON a.provider_npi = b.provider_npi "
           f"WHERE a.{_PAYABLE_WHERE.replace('AND ', 'AND a.')}")
_UNPAID = "claim_id NOT IN (SELECT claim_id FROM payments)"
_TIE_BREAK = ("adjudicated_at DESC, provider_npi ASC NULLS FIRST, final_payment_amount_usd ASC NULLS FIRST, "
              "adjudication_decision ASC NULLS FIRST, network_status ASC NULLS FIRST, member_id ASC NULLS FIRST")
_LATEST = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY {_TIE_BREAK}, "
           "provider_routing_number ASC NULLS FIRST, provider_account_number ASC NULLS FIRST) AS rn "
           f"FROM ({_BANKED}) c WHERE {_UNPAID}) WHERE rn = 1")

PAYABLE_DECISIONS_SQL = f"SELECT {_DECISION_COLS} FROM adjudications WHERE {_PAYABLE_WHERE}"
CLAIMS_WITH_BANK_SQL = _BANKED
UNPAID_CLAIMS_SQL = f"SELECT {_DECISION_COLS} FROM adjudications WHERE {_PAYABLE_WHERE} AND {_UNPAID}"
LATEST_DECISION_SQL = (f"SELECT {_DECISION_COLS}, provider_routing_number, provider_account_number "
                       f"FROM ({_LATEST})")
ROUNDED_PAYMENTS_SQL = ("SELECT claim_id, adjudicated_at, final_payment_amount_usd, "
                        "CAST(round_even(final_payment_amount_usd, 2) AS DECIMAL(18,2)) AS payment_usd "
                        "FROM adjudications")
PAYABLE_CLAIMS_SQL = ("SELECT claim_id, member_id, provider_npi, "
                      "CAST(round_even(final_payment_amount_usd, 2) AS DECIMAL(18,2)) AS final_payment_amount_usd, "
                      "adjudication_decision, network_status, provider_routing_number, provider_account_number "
                      f"FROM ({_LATEST})")
DUPLICATE_CLAIMS_SQL = (f"SELECT claim_id, count(*) AS row_count FROM ({_BANKED}) c WHERE {_UNPAID} "
                        "GROUP BY claim_id HAVING count(*) > 1")
LATE_ADJUDICATIONS_SQL = (f"SELECT {_DECISION_COLS} FROM adjudications "
                          "WHERE adjudication_decision IN ('APPROVED', 'PARTIAL') "
                          "AND adjudicated_at > TIMESTAMPTZ '2025-11-28 14:00:00+00' "
                          "AND adjudicated_at < TIMESTAMPTZ '2025-11-29 00:00:00+00' "
                          f"AND {_UNPAID}")
UNBANKED_PROVIDER_CLAIMS_SQL = ("SELECT provider_npi, count(DISTINCT claim_id) AS claim_count, "
                                "count(*) AS decision_count FROM adjudications "
                                f"WHERE {_PAYABLE_WHERE} AND {_UNPAID} AND (provider_npi IS NULL OR "
                                "provider_npi NOT IN (SELECT provider_npi FROM provider_bank)) "
                                "GROUP BY provider_npi")
ROUNDING_MODE_DIFFERENCES_SQL = (
    "SELECT DISTINCT claim_id, adjudicated_at, final_payment_amount_usd, "
    "CAST(round_even(final_payment_amount_usd, 2) AS DECIMAL(18,2)) AS half_even_usd, "
    "CAST(round(final_payment_amount_usd, 2) AS DECIMAL(18,2)) AS half_up_usd FROM adjudications "
    "WHERE final_payment_amount_usd IS NOT NULL "
    "AND round_even(final_payment_amount_usd, 2) <> round(final_payment_amount_usd, 2)")
CLAIMS_READINESS_CHECK_SQL = (
    "SELECT DATE '2025-11-28' AS batch_date, count(*) AS pending_count FROM adjudications "
    "WHERE adjudication_decision IN ('APPROVED', 'PARTIAL') "
    "AND adjudicated_at >= TIMESTAMPTZ '2025-11-28 00:00:00+00' "
    f"AND adjudicated_at < TIMESTAMPTZ '2025-11-29 00:00:00+00' AND {_UNPAID}")
UPSTREAM_DUPLICATE_DECISIONS_SQL = (f"SELECT {_DECISION_COLS}, count(*) AS copies FROM adjudications "
                                    f"GROUP BY ALL HAVING count(*) >= 2")
BANK_DETAIL_CONFLICTS_SQL = ("SELECT provider_npi, count(*) AS row_count, "
                             "count(DISTINCT (routing_number, account_number)) AS detail_count "
                             "FROM provider_bank GROUP BY provider_npi HAVING count(*) >= 2")


def payable_decisions(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Decisions that may be paid in the batch of ``d``: exactly APPROVED or PARTIAL, dated on or before d."""
    return ops.payable_decisions(Tables(spark, tables_dir).adjudications, d)


def claims_with_bank(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Payable decisions with every bank row of their provider; unbanked providers drop out."""
    t = Tables(spark, tables_dir)
    return ops.with_bank(ops.payable_decisions(t.adjudications, d), t.provider_bank)


def unpaid_claims(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Payable decisions of claims with no payment row of any status."""
    t = Tables(spark, tables_dir)
    return ops.unpaid(ops.payable_decisions(t.adjudications, d), t.payments).select(*ops.DECISION_COLUMNS)


def latest_decision(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """The newest payable, banked, unpaid decision per claim, amounts unrounded."""
    t = Tables(spark, tables_dir)
    return ops.latest_decision(t.adjudications, t.provider_bank, t.payments, d)


def round_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision amount rounded to cents, halves to even."""
    return ops.round_payments(Tables(spark, tables_dir).adjudications)


def payable_claims(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                   ordered: bool = False) -> DataFrame:
    """The payable list of batch ``d``: one row per claim with rounded amount and bank details."""
    t = Tables(spark, tables_dir)
    return ops.payable_claims(t.adjudications, t.provider_bank, t.payments, d, ordered)


def duplicate_claims(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Claim ids occurring more than once among the staged candidate rows of ``d``."""
    t = Tables(spark, tables_dir)
    return ops.duplicate_claims(ops.staged_candidates(t.adjudications, t.provider_bank, t.payments, d))


def late_adjudications(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE,
                       cut_at: dt.datetime | None = None) -> DataFrame:
    """Unpaid payable decisions made on ``d`` after the cut (default 14:00 UTC); they ride the next batch."""
    t = Tables(spark, tables_dir)
    cut = cut_at or dt.datetime(d.year, d.month, d.day, 14, tzinfo=dt.timezone.utc)
    return ops.late_adjudications(t.adjudications, t.payments, d, cut)


def unbanked_provider_claims(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Per provider without bank details, the unpaid payable claims that payment runs skip."""
    t = Tables(spark, tables_dir)
    return ops.unbanked_provider_claims(t.adjudications, t.provider_bank, t.payments, d)


def rounding_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision amounts whose cents differ between half-to-even and half-up rounding."""
    return ops.rounding_mode_differences(Tables(spark, tables_dir).adjudications)


def claims_readiness_check(spark: SparkSession, tables_dir: str, d: dt.date = NEW_BATCH_DATE) -> DataFrame:
    """Rows that make a payment run for ``d`` worthwhile (payable, dated exactly d, unpaid)."""
    t = Tables(spark, tables_dir)
    return ops.pending_count(t.adjudications, t.payments, d)


def upstream_duplicate_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision rows the adjudication feed delivered more than once."""
    return ops.upstream_duplicate_decisions(Tables(spark, tables_dir).adjudications)


def bank_detail_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers with more than one bank row."""
    return ops.bank_detail_conflicts(Tables(spark, tables_dir).provider_bank)
