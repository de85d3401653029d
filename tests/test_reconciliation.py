"""Reconciliation on small rows: variance bands, exact NPI text, null NPIs pairing, missing sides."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimflow import schemas
from claimflow.operators import monitoring
from claimflow.operators import reconciliation as ops
from claimflow.sources.ledger import ledger_lines
from tests.builders import payments, ts

D = dt.date(2025, 11, 27)


def _page(page_id, items, fetch_id=1, offset=0, has_more=False):
    return (page_id, fetch_id, D, offset, ts(2025, 11, 28, 13), items, has_more)


def _item(npi, debit, description="CLAIM PAYMENT", day=D):
    return (day, description, npi, None if debit is None else Decimal(str(debit)), Decimal("0"), 1)


def test_variance_bands_are_strict(spark):
    rows = [(f"P{i}", Decimal("0"), Decimal(v)) for i, v in enumerate(["1.00", "1.01", "10000.00", "10000.01"])]
    df = spark.createDataFrame(rows, "provider_npi string, payments_amount_usd decimal(28,6), "
                                     "ledger_amount_usd decimal(28,6)")
    got = {r.provider_npi: r.status for r in ops.classify(df).collect()}
    assert got == {"P0": "MATCHED", "P1": "REVIEW", "P2": "REVIEW", "P3": "ALERT"}


def test_ledger_lines_default_debit_and_keep_null_npi_group(spark):
    pages = spark.createDataFrame([_page(1, [_item(None, None), _item(None, 5), _item("P1 ", 3),
                                             _item("P1", 2, " CLAIM PAYMENT"), _item("P1", 4, "CLAIM PAYMENT ADJ")]),
                                   _page(2, None), _page(3, [])], schemas.LEDGER_PAGES)
    lines = ledger_lines(pages)
    assert lines.count() == 5
    totals = {r.provider_npi: r.total_debit_usd for r in ops.ledger_totals(ops.claim_entries(lines, D)).collect()}
    assert totals == {None: Decimal("5"), "P1 ": Decimal("3"), "P1": Decimal("4")}


def test_missing_side_counts_zero_and_null_npis_pair(spark):
    paid = payments(spark, [("C1", "P1", 10, D, "B", "SUBMITTED"), ("C2", None, 7, D, "B", "SUBMITTED"),
                            ("C3", "P2", 99, D, "B", "SETTLED")])
    pages = spark.createDataFrame([_page(1, [_item(None, 7), _item("P3", 4)])], schemas.LEDGER_PAGES)
    got = {r.provider_npi: (r.payments_amount_usd, r.ledger_amount_usd, r.status)
           for r in ops.reconcile(paid, ledger_lines(pages), D).collect()}
    assert got == {"P1": (Decimal("10"), Decimal("0"), "REVIEW"), None: (Decimal("7"), Decimal("7"), "MATCHED"),
                   "P3": (Decimal("0"), Decimal("4"), "REVIEW")}
    settled_too = ops.reconcile(paid, ledger_lines(pages), D, ("SUBMITTED", "SETTLED"))
    assert {r.provider_npi for r in settled_too.collect()} == {"P1", "P2", "P3", None}


def test_all_dates_equal_one_date_at_a_time(spark):
    d2 = D + dt.timedelta(days=1)
    paid = payments(spark, [("C1", "P1", 10, D, "B", "SUBMITTED"), ("C2", "P1", 12, d2, "B", "SUBMITTED")])
    pages = spark.createDataFrame([_page(1, [_item("P1", 10), _item("P2", 1, day=d2)])], schemas.LEDGER_PAGES)
    lines = ledger_lines(pages)
    every = sorted(map(tuple, ops.reconcile_all_dates(paid, lines).collect()), key=repr)
    each = sorted([tuple(r) for d in (D, d2) for r in ops.reconcile(paid, lines, d).collect()], key=repr)
    assert every == each


def test_page_completeness(spark):
    full = [_item("P1", 1)] * 500
    rows = [_page(1, full, 1, 0, True), _page(2, [_item("P1", 1)], 1, 500, False),      # complete
            _page(3, full, 2, 0, True), _page(4, [_item("P1", 1)], 2, 1000, False),     # lost a page
            _page(5, [_item("P1", 1)], 3, 0, True),                                     # last says more
            _page(6, None, 4, 0, False)]                                                # empty, complete
    got = {r.fetch_id: (r.page_count, r.line_count, r.complete)
           for r in monitoring.ledger_page_completeness(spark.createDataFrame(rows, schemas.LEDGER_PAGES)).collect()}
    assert got == {1: (2, 501, True), 2: (2, 501, False), 3: (1, 1, False), 4: (1, 0, True)}


def test_settled_view_explains_settlement_variances_and_matches_both_single_views(spark):
    d2 = D + dt.timedelta(days=1)
    paid = payments(spark, [("C1", "P1", 10, D, "B", "SUBMITTED"), ("C2", "P1", 5, D, "B", "SETTLED"),
                            ("C3", "P2", 8, D, "B", "SETTLED"), ("C4", "P3", 3, D, "B", "REJECTED"),
                            ("C5", None, 2, d2, "B2", "SETTLED"), ("C6", "P4", None, D, "B", "SUBMITTED")])
    pages = spark.createDataFrame([_page(1, [_item("P1", 15), _item("P2", 20), _item("P3", 3), _item(None, 2, day=d2)])],
                                  schemas.LEDGER_PAGES)
    lines = ledger_lines(pages)
    got = {(r.payment_date, r.provider_npi): r for r in ops.reconcile_with_settled(paid, lines).collect()}
    p1 = got[(D, "P1")]
    assert (p1.submitted_amount_usd, p1.with_settled_amount_usd, p1.ledger_amount_usd) == (10, 15, 15)
    assert (p1.submitted_status, p1.with_settled_status, p1.settled_explains) == ("REVIEW", "MATCHED", True)
    assert (got[(D, "P2")].with_settled_status, got[(D, "P2")].settled_explains) == ("REVIEW", False)
    # A rejected payment counts in neither view; the null amount counts as nothing.
    assert got[(D, "P3")].with_settled_amount_usd == 0 and got[(D, "P4")].submitted_amount_usd == 0
    assert got[(d2, None)].settled_explains
    for statuses, amount, status in ((("SUBMITTED",), "submitted_amount_usd", "submitted_status"),
                                     (("SUBMITTED", "SETTLED"), "with_settled_amount_usd", "with_settled_status")):
        single = {(r.payment_date, r.provider_npi): (r.payments_amount_usd, r.status)
                  for r in ops.reconcile_all_dates(paid, lines, statuses).collect()}
        for key, (value, band) in single.items():
            assert (got[key][amount], got[key][status]) == (value, band)
    only_d = {(r.payment_date, r.provider_npi) for r in ops.reconcile_with_settled(paid, lines, D).collect()}
    assert only_d == {k for k in got if k[0] == D}
