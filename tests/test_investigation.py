"""Worklists for operations on small hand-written tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimflow.operators import investigation as ops
from claimflow.plans import investigation
from tests.builders import bank, decisions, payments, ts
from tests.conftest import assert_same_rows

D = dt.date(2025, 11, 28)


def test_each_unpaid_claim_has_the_first_reason_that_holds(spark):
    at = ts(2025, 11, 27, 9)
    made = [("OK", "P1", 5, "APPROVED", at), ("PAID", "P1", 5, "approved", at), ("TEXT", "P1", 5, " approved\n", at),
            ("TIME", "P1", 5, "PARTIAL", None), ("LATER", "P1", 5, "APPROVED", ts(2025, 11, 29)), ("DENIED", "P1", 5, "DENIED", at),
            ("BANK", "P9", None, "APPROVED", at), ("AMOUNT", "P2", None, "APPROVED", at), ("SHORT", "P2", 5, "PARTIAL", at),
            ("BOTH", "P9", 5, "APPROVED", at), ("BOTH", "P1", 5, "APPROVED", ts(2025, 11, 1)), (None, "P1", 5, "Approved", at)]
    found = ops.unpaid_claim_reasons(decisions(spark, made + made[:3]), bank(spark, [("P1", "123456789", "A1"), ("P2", "12", "A2")]),
                                     payments(spark, [("PAID", "P1", 5, D, "B", "REJECTED")]), D)
    assert {tuple(r) for r in found.collect()} == {("TEXT", "UNREADABLE"), ("TIME", "UNREADABLE"), (None, "UNREADABLE"), ("BANK", "NO_BANK"),
                                                   ("AMOUNT", "NO_AMOUNT"), ("SHORT", "HELD")}
    assert found.count() == 6


def test_corrections_follow_the_newest_decision(spark):
    old, new = ts(2025, 11, 1), ts(2025, 11, 20)
    made = [("MORE", "P1", 5, "APPROVED", old), ("MORE", "P1", "7.005", "PARTIAL", new), ("BACK", "P1", 5, "DENIED", new),
            ("SAME", "P1", "5.004", "APPROVED", new), ("TEXT", "P1", 9, "approved", new), ("NONE", "P1", None, "APPROVED", new),
            ("TIMELESS", "P1", 9, "APPROVED", None), ("REJECTED", "P1", 9, "APPROVED", new)]
    paid = [(c, "P1", 5, D, "B", "SETTLED") for c in ("MORE", "BACK", "SAME", "TEXT", "NONE", "TIMELESS", "UNDECIDED")]
    found = ops.payment_corrections(payments(spark, paid + [("REJECTED", "P1", 5, D, "B", "REJECTED")]), decisions(spark, made + made))
    assert sorted((r.claim_id, r.owed_amount_usd, r.difference_usd) for r in found.collect()) == [
        ("BACK", Decimal("0.00"), Decimal("-5.00")), ("MORE", Decimal("7.00"), Decimal("2.00"))]


def test_variance_evidence_counts_each_claim_once(spark):
    report = spark.sql("""SELECT * FROM VALUES ('P1', 10BD, 0BD, 10BD, 'REVIEW'), (NULL, 9BD, 0BD, 9BD, 'ALERT'), ('P2', 0BD, 0BD, 0BD, 'MATCHED'),
        ('P3', 5BD, 0BD, 5BD, 'REVIEW') t(provider_npi, payments_amount_usd, ledger_amount_usd, variance_usd, status)""")
    paid = payments(spark, [("C1", "P1", 5, D, "B", "REJECTED"), ("C2", "P1", 6, D, "B", "SETTLED"), ("C3", None, 7, D, "B", "SUBMITTED"),
                            ("C4", "P1", 8, dt.date(2025, 11, 1), "B", "SETTLED")])
    late = decisions(spark, [("L1", "P1", 1, "APPROVED", ts(2025, 11, 28, 15))] * 2)
    rejections = spark.createDataFrame([("C1", D), ("C1", D), ("C3", D), ("C2", dt.date(2025, 11, 1)), ("C4", D)], "claim_id string, batch_date date")
    halves = spark.createDataFrame([("C2",), ("C2",), ("C4",)], "claim_id string")
    found = {r[0]: tuple(r)[4:] for r in ops.variance_evidence(report, paid, late, rejections, halves, D).collect()}
    assert found == {"P1": ("REVIEW", 1, Decimal("5.00"), 1), None: ("ALERT", 0, Decimal("7.00"), 0), "P3": ("REVIEW", 0, Decimal("0.00"), 0)}


def test_stamped_rows_are_counted_per_table_and_date(spark, sf001):
    found = investigation.audit_stamps(spark, sf001)
    assert [r.t for r in found.selectExpr("unix_seconds(stamped_at) AS t").distinct().collect()] == [int(investigation.RUN_TIME.timestamp())]
    assert_same_rows(found.drop("stamped_at"), investigation.AUDIT_STAMP_ROWS_SQL, sf001)
