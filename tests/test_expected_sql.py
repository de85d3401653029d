"""Every query with expected-result SQL returns exactly the rows of that SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from claimflow.plans import claims, disbursement, fact, history, reconciliation, responses
from claimflow.streaming import readiness
from claimflow.streaming import responses as response_stream
from tests.conftest import assert_same_rows

PAIRS = [
    (claims.payable_decisions, claims.PAYABLE_DECISIONS_SQL),
    (claims.claims_with_bank, claims.CLAIMS_WITH_BANK_SQL),
    (claims.unpaid_claims, claims.UNPAID_CLAIMS_SQL),
    (claims.latest_decision, claims.LATEST_DECISION_SQL),
    (claims.round_payment, claims.ROUNDED_PAYMENTS_SQL),
    (claims.payable_claims, claims.PAYABLE_CLAIMS_SQL),
    (claims.duplicate_claims, claims.DUPLICATE_CLAIMS_SQL),
    (claims.late_adjudications, claims.LATE_ADJUDICATIONS_SQL),
    (claims.unbanked_provider_claims, claims.UNBANKED_PROVIDER_CLAIMS_SQL),
    (claims.rounding_mode_differences, claims.ROUNDING_MODE_DIFFERENCES_SQL),
    (claims.claims_readiness_check, claims.CLAIMS_READINESS_CHECK_SQL),
    (claims.upstream_duplicate_decisions, claims.UPSTREAM_DUPLICATE_DECISIONS_SQL),
    (claims.bank_detail_conflicts, claims.BANK_DETAIL_CONFLICTS_SQL),
    (disbursement.provider_disbursements, disbursement.PROVIDER_DISBURSEMENTS_SQL),
    (disbursement.ach_entry_validation, disbursement.ACH_ENTRY_VALIDATION_SQL),
    (disbursement.ach_entry_sequence, disbursement.ACH_ENTRY_SEQUENCE_SQL),
    (disbursement.amount_cents, disbursement.AMOUNT_CENTS_SQL),
    (disbursement.ach_control_totals, disbursement.ACH_CONTROL_TOTALS_SQL),
    (disbursement.batch_names, disbursement.BATCH_NAMES_SQL),
    (disbursement.ach_header_records, disbursement.ACH_HEADER_RECORDS_SQL),
    (disbursement.ach_entry_records, disbursement.ACH_ENTRY_RECORDS_SQL),
    (disbursement.ach_control_records, disbursement.ACH_CONTROL_RECORDS_SQL),
    (disbursement.ach_file_lines, disbursement.ACH_FILE_LINES_SQL),
    (disbursement.ach_file_write, disbursement.ACH_FILE_WRITE_SQL),
    (disbursement.submission_records_query, disbursement.SUBMISSION_RECORDS_SQL),
    (disbursement.payments_insert_new, disbursement.PAYMENTS_INSERT_NEW_SQL),
    (disbursement.daily_payment_batch, disbursement.DAILY_PAYMENT_BATCH_SQL),
    (disbursement.cutoff_check, disbursement.CUTOFF_CHECK_SQL),
    (disbursement.processing_date_rollover, disbursement.PROCESSING_DATE_ROLLOVER_SQL),
    (responses.confirmations_read, responses.CONFIRMATIONS_READ_SQL),
    (responses.rejections_read, responses.REJECTIONS_READ_SQL),
    (responses.apply_settlements, responses.APPLY_SETTLEMENTS_SQL),
    (responses.apply_rejections, responses.APPLY_REJECTIONS_SQL),
    (responses.processor_response_apply, responses.PROCESSOR_RESPONSE_APPLY_SQL),
    (responses.manual_review_rejections, responses.MANUAL_REVIEW_REJECTIONS_SQL),
    (responses.unmatched_responses, responses.UNMATCHED_RESPONSES_SQL),
    (responses.rejection_code_summary, responses.REJECTION_CODE_SUMMARY_SQL),
    (responses.settlement_sla_breaches, responses.SETTLEMENT_SLA_BREACHES_SQL),
    (response_stream.responses_stream, responses.RESPONSES_STREAM_SQL),
    (reconciliation.batch_payments, reconciliation.BATCH_PAYMENTS_SQL),
    (reconciliation.provider_paid_totals, reconciliation.PROVIDER_PAID_TOTALS_SQL),
    (reconciliation.ledger_pages_read, reconciliation.LEDGER_LINES_SQL),
    (reconciliation.ledger_claim_entries, reconciliation.LEDGER_CLAIM_ENTRIES_SQL),
    (reconciliation.provider_ledger_totals, reconciliation.PROVIDER_LEDGER_TOTALS_SQL),
    (reconciliation.reconciled_providers, reconciliation.RECONCILED_PROVIDERS_SQL),
    (reconciliation.ledger_match, reconciliation.LEDGER_MATCH_SQL),
    (reconciliation.variance_status, reconciliation.VARIANCE_STATUS_SQL),
    (reconciliation.variance_report, reconciliation.VARIANCE_REPORT_SQL),
    (reconciliation.reconciliation_all_dates, reconciliation.RECONCILIATION_ALL_DATES_SQL),
    (reconciliation.ledger_page_completeness, reconciliation.LEDGER_PAGE_COMPLETENESS_SQL),
    (reconciliation.finance_batch_summary, reconciliation.FINANCE_BATCH_SUMMARY_SQL),
    (fact.fact_payment_join, fact.FACT_PAYMENT_JOIN_SQL),
    (fact.fact_with_gl_status, fact.FACT_WITH_GL_STATUS_SQL),
    (fact.payment_id, fact.PAYMENT_ID_SQL),
    (fact.gl_status_conflicts, fact.GL_STATUS_CONFLICTS_SQL),
    (fact.orphan_payments, fact.ORPHAN_PAYMENTS_SQL),
    (fact.paid_then_denied_claims, fact.PAID_THEN_DENIED_CLAIMS_SQL),
    (fact.rejected_unretried_claims, fact.REJECTED_UNRETRIED_CLAIMS_SQL),
    (history.payment_history_replay, history.PAYMENT_HISTORY_REPLAY_SQL),
    (readiness.readiness_stream, readiness.READINESS_STREAM_SQL),
    (responses.late_response_files, responses.LATE_RESPONSE_FILES_SQL),
    (fact.gl_status_summary, fact.GL_STATUS_SUMMARY_SQL),
    (reconciliation.provider_variance_history, reconciliation.PROVIDER_VARIANCE_HISTORY_SQL),
    (reconciliation.settled_reconciliation, reconciliation.SETTLED_RECONCILIATION_SQL),
]

# Queries that do not depend on a chosen payable row, so they also run on the odd tables (where a
# chosen decision has a null amount and the batch queries fail by design).
BATCH_CHAIN = {claims.payable_claims, disbursement.provider_disbursements, disbursement.ach_entry_validation,
               disbursement.ach_entry_sequence, disbursement.amount_cents, disbursement.ach_control_totals,
               disbursement.ach_entry_records, disbursement.ach_control_records, disbursement.ach_file_lines,
               disbursement.ach_file_write, disbursement.submission_records_query,
               disbursement.payments_insert_new, disbursement.daily_payment_batch, history.payment_history_replay}


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_expected_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


ODD_PAIRS = [(q, s) for q, s in PAIRS if q not in BATCH_CHAIN]


def _odd(data_dir):
    for candidate in (f"{data_dir}/odd", f"{data_dir}/../odd"):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip("no odd tables next to the test data")


@pytest.mark.parametrize("query,sql", ODD_PAIRS, ids=[q.__name__ for q, _ in ODD_PAIRS])
def test_matches_expected_sql_on_odd_tables(spark, data_dir, query, sql):
    odd = _odd(data_dir)
    assert_same_rows(query(spark, odd), sql, odd)


def test_chosen_null_amount_fails_the_batch(spark, data_dir):
    odd = _odd(data_dir)
    with pytest.raises(Exception, match="null payment amount"):
        claims.payable_claims(spark, odd).collect()


STAMPED = [
    (fact.payment_fact_load, fact.PAYMENT_FACT_ROWS_SQL, "_loaded_at"),
    (fact.payment_fact_latest_decision, fact.PAYMENT_FACT_LATEST_ROWS_SQL, "_loaded_at"),
    (reconciliation.ledger_reconciliation, reconciliation.LEDGER_RECONCILIATION_ROWS_SQL, "reconciled_at"),
]


@pytest.mark.parametrize("query,sql,stamp", STAMPED, ids=[q.__name__ for q, _, _ in STAMPED])
def test_stamped_rows_match_expected_sql(spark, sf001, query, sql, stamp):
    df = query(spark, sf001)
    assert df.select(stamp).distinct().count() == 1
    assert_same_rows(df.drop(stamp), sql, sf001)
