"""Checks between feed, payments and ledger: expected SQL on the tables, and cases small enough to see through."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from claimflow.operators import audit as ops
from claimflow.operators import line_matching
from claimflow.operators.common import number_within
from claimflow.plans import audit, claims, fact
from claimflow.sources.tables import Source
from tests.builders import bank, batch_runs, decisions, payments, ts
from tests.conftest import assert_same_rows

PAIRS = [(audit.decision_intake, audit.DECISION_INTAKE_SQL), (audit.payments_audit, audit.PAYMENTS_AUDIT_SQL),
         (audit.claim_ledger_status, audit.CLAIM_LEDGER_STATUS_SQL),
         (audit.misposted_provider_numbers, audit.MISPOSTED_PROVIDER_NUMBERS_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_expected_sql(spark, data_dir, query, sql, tables):
    folder = f"{data_dir}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {tables}")
    assert_same_rows(query(spark, folder), sql, folder)


def test_accepted_decisions_never_have_a_chosen_null_amount(spark, data_dir, scratch):
    folder = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    audit.decision_intake(spark, folder, scratch)
    accepted = Source(folder, paths=audit.accepted_decisions(scratch))
    assert claims.payable_claims(spark, accepted).count() > 0


def test_due_runs_of_made_up_decisions(spark):
    day = dt.date(2025, 11, 3)
    runs = batch_runs(spark, [("scheduled__a", day, "scheduled", ts(2025, 11, 3, 14), None, "success"),
                              ("scheduled__b", day + dt.timedelta(1), "scheduled", ts(2025, 11, 4, 14), None, "failed"),
                              ("manual__a", day, "manual", ts(2025, 11, 4, 15), None, "success"),  # an older date again
                              ("scheduled__c", day + dt.timedelta(2), "scheduled", ts(2025, 11, 5, 14), None, "success")])
    rows = [("EXACT", "P", 1, "APPROVED", ts(2025, 11, 3, 14)),       # made at the very start of a run: seen by it
            ("AFTER", "P", 2, "APPROVED", ts(2025, 11, 3, 14, 0, 1)),  # seen by the second run of that date
            ("NEXT", "P", 3, "APPROVED", ts(2025, 11, 4, 1)),          # too new for the older date
            ("TWICE", "P", 4, "APPROVED", ts(2020, 1, 1)), ("TWICE", "P", 5, "PARTIAL", ts(2025, 11, 3, 13)),
            ("TWICE", "P", 6, "APPROVED", ts(2025, 11, 3, 20)), ("NEVER", "P", 7, "APPROVED", ts(2025, 11, 5, 14, 0, 1)),
            ("UNBANKED", "Q", 8, "APPROVED", ts(2025, 11, 3))]
    due = {r.claim_id: (r.due_date.day, int(r.due_amount_usd)) for r in
           ops.due_payments(decisions(spark, rows), bank(spark, [("P", "1", "A"), ("P", "2", "A")]), runs).collect()}
    assert due == {"EXACT": (3, 1), "AFTER": (3, 2), "NEXT": (5, 3), "TWICE": (3, 5)}


def test_no_successful_run_means_that_nothing_was_due(spark):
    none = batch_runs(spark, [("a", dt.date(2025, 11, 3), "manual", ts(2025, 11, 3), None, "failed")])
    assert ops.due_payments(decisions(spark, [("C", "P", 1, "APPROVED", ts(2025, 11, 3))]), bank(spark, [("P", "1", "A")]), none).count() == 0


def test_the_fact_accepts_the_written_statuses_and_leftover_lines_add_up(spark, sf0001, scratch):
    status = audit.claim_ledger_status(spark, sf0001, scratch)
    built = fact.build_fact(spark, Source(sf0001, paths={"gl_reconciliation": f"{scratch}/gl_reconciliation"}))
    assert built.filter("gl_reconciliation_status IS NULL").count() == 0 and status.filter("gl_reconciliation_status = 'MATCHED'").count() > 0
    recorded, lines = audit.reconciliation_inputs(spark, sf0001)
    pairs = line_matching.amount_pairs(line_matching.keyed_payments(recorded), line_matching.keyed_lines(lines))
    totals = pairs.agg(F.sum("lines") - F.sum("matched_lines")).first()[0]
    assert spark.read.parquet(f"{scratch}/unmatched_lines").count() == totals > 0


def test_numbers_within_keys_start_at_one_for_null_keys_too(spark):
    rows = spark.createDataFrame([(k, i) for k in ("a", None, "b") for i in range(5)], "k string, i int")
    got = sorted((str(r.k), r.i, r.n) for r in number_within(rows, ["k"], ["i"], "n").collect())
    assert got == sorted((str(k), i, i + 1) for k in ("a", None, "b") for i in range(5))


def _one_step(text, letters):
    """Every text that one edit makes of ``text``."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {text}


def test_numbers_one_edit_apart_are_found_by_what_they_share(spark):
    words = ["".join(w) for n in range(4) for w in itertools.product("ab1", repeat=n)]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words if a != b], "a string, b string")
    a, b = F.col("a"), F.col("b")
    alike = ops.one_edit_apart(a, b) & F.arrays_overlap(ops.without_one(a), ops.without_one(b))
    got = {(r.a, r.b) for r in pairs.filter(alike).collect()}
    assert got == {(x, y) for x in words for y in _one_step(x, "ab1") if y in set(words)}


def test_a_posting_under_a_swapped_number_names_its_provider(spark):
    day = dt.date(2025, 11, 3)
    paid = payments(spark, [("C1", "1234567890", 10, day, "B", "REJECTED"), ("C2", "5555555555", 1, day, "B", "SETTLED")])
    lines = spark.createDataFrame([(day, "CLAIM PAYMENT", " 1234567809\n", 10), (day, "CLAIM PAYMENT", "5555555555", 1), (day, "FEE", "1234567891", 3)],
                                  "accountingDate date, description string, reference3 string, enteredDebit int").withColumn("enteredDebit", F.col("enteredDebit").cast("decimal(18,6)"))
    assert [(r.ledger_npi, r.payments_npi, r.edits) for r in ops.misposted_numbers(paid, lines).collect()] == [(" 1234567809\n", "1234567890", 1)]
