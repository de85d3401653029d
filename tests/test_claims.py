"""Claim selection on small rows: date bounds, the newest decision, bank and payment filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimflow.operators import claims as ops
from tests.builders import bank, decisions, no_payments, payments, ts

D = dt.date(2025, 11, 28)
# Made-up bank details for the tests.
BANK = [("1000000001", "123456789", "ACC1"), ("1000000002", "987654321", "ACC2")]


def _payable(spark, rows, bank_rows=BANK, paid=None):
    pay = payments(spark, paid) if paid else no_payments(spark)
    return ops.payable_claims(decisions(spark, rows), bank(spark, bank_rows), pay, D).collect()


def test_date_bound_is_midnight_after_d_and_null_times_drop(spark):
    rows = [("C1", "1000000001", 10, "APPROVED", ts(2025, 11, 28, 23, 59, 59)),
            ("C2", "1000000001", 10, "APPROVED", ts(2025, 11, 29)),
            ("C3", "1000000001", 10, "APPROVED", None)]
    got = ops.payable_decisions(decisions(spark, rows), D).collect()
    assert [r.claim_id for r in got] == ["C1"]


def test_decision_text_must_match_exactly(spark):
    rows = [("C1", "1000000001", 10, "approved", ts(2025, 11, 1)),
            ("C2", "1000000001", 10, "APPROVED ", ts(2025, 11, 1)),
            ("C3", "1000000001", 10, "\tPARTIAL", ts(2025, 11, 1)),
            ("C4", "1000000001", 10, "PARTIAL", ts(2025, 11, 1))]
    assert [r.claim_id for r in ops.payable_decisions(decisions(spark, rows), D).collect()] == ["C4"]


def test_newest_payable_decision_wins(spark):
    rows = [("C1", "1000000001", 100, "APPROVED", ts(2025, 11, 1)),
            ("C1", "1000000001", 80, "PARTIAL", ts(2025, 11, 2))]
    got = _payable(spark, rows)
    assert [(r.claim_id, r.final_payment_amount_usd) for r in got] == [("C1", Decimal("80.00"))]


def test_later_denial_does_not_cancel_an_approval(spark):
    rows = [("C1", "1000000001", 100, "APPROVED", ts(2025, 11, 1)),
            ("C1", "1000000001", 0, "DENIED", ts(2025, 11, 2))]
    assert [r.final_payment_amount_usd for r in _payable(spark, rows)] == [Decimal("100.00")]


def test_ties_break_the_same_way_under_any_partitioning(spark):
    at = ts(2025, 11, 3, 9)
    rows = [("C1", "1000000002", 5, "APPROVED", at), ("C1", "1000000001", 7, "APPROVED", at),
            ("C1", "1000000001", 6, "PARTIAL", at)]
    adj = decisions(spark, rows)
    winners = set()
    for n in (1, 3, 7):
        got = ops.payable_claims(adj.repartition(n), bank(spark, BANK).repartition(n), no_payments(spark), D).collect()
        winners.add(tuple(got[0]))
    assert len(winners) == 1
    (winner,) = winners
    assert winner[2] == "1000000001" and winner[3] == Decimal("6.00")


def test_provider_without_bank_row_is_dropped_but_counted_as_pending(spark):
    rows = [("C1", "1000000009", 10, "APPROVED", ts(2025, 11, 28, 9))]
    assert _payable(spark, rows) == []
    count = ops.pending_count(decisions(spark, rows), no_payments(spark), D).first()
    assert count.pending_count == 1
    unbanked = ops.unbanked_provider_claims(decisions(spark, rows), bank(spark, BANK), no_payments(spark), D)
    assert [tuple(r) for r in unbanked.collect()] == [("1000000009", 1, 1)]


def test_rejected_payment_still_counts_as_paid(spark):
    rows = [("C1", "1000000001", 10, "APPROVED", ts(2025, 11, 1))]
    paid = [("C1", "1000000001", 10, dt.date(2025, 11, 3), "ACH_20251103_schedule", "REJECTED")]
    assert _payable(spark, rows, paid=paid) == []


def test_duplicate_bank_rows_double_candidates_and_smallest_account_wins(spark):
    rows = [("C1", "1000000001", 10, "APPROVED", ts(2025, 11, 1))]
    two = [("1000000001", "123456789", "ACC9"), ("1000000001", "123456789", "ACC1")]
    staged = ops.staged_candidates(decisions(spark, rows), bank(spark, two), no_payments(spark), D)
    assert [tuple(r) for r in ops.duplicate_claims(staged).collect()] == [("C1", 2)]
    assert [r.provider_account_number for r in _payable(spark, rows, bank_rows=two)] == ["ACC1"]


def test_null_bank_detail_sorts_first(spark):
    rows = [("C1", "1000000001", 10, "APPROVED", ts(2025, 11, 1))]
    two = [("1000000001", "123456789", "ACC1"), ("1000000001", "123456789", None)]
    assert [r.provider_account_number for r in _payable(spark, rows, bank_rows=two)] == [None]


def test_null_amount_on_the_chosen_row_fails(spark):
    rows = [("C1", "1000000001", None, "APPROVED", ts(2025, 11, 1))]
    with pytest.raises(Exception, match="null payment amount"):
        _payable(spark, rows)


def test_late_adjudications_are_after_the_cut_on_d(spark):
    cut = ts(2025, 11, 28, 14)
    rows = [("C1", "1000000001", 1, "APPROVED", ts(2025, 11, 28, 14)),
            ("C2", "1000000001", 1, "APPROVED", ts(2025, 11, 28, 14, 0, 1)),
            ("C2", "1000000001", 1, "APPROVED", ts(2025, 11, 28, 14, 0, 1)),
            ("C3", "1000000009", 1, "PARTIAL", ts(2025, 11, 28, 20))]
    got = ops.late_adjudications(decisions(spark, rows), no_payments(spark), D, cut).collect()
    assert sorted(r.claim_id for r in got) == ["C2", "C2", "C3"]


def test_rounding_mode_differences_are_distinct_even_halves(spark):
    rows = [("C1", "1000000001", "2.665", "APPROVED", ts(2025, 11, 1)),
            ("C1", "1000000001", "2.665", "APPROVED", ts(2025, 11, 1)),
            ("C2", "1000000001", "2.675", "APPROVED", ts(2025, 11, 1)),
            ("C3", "1000000001", None, "DENIED", ts(2025, 11, 1))]
    got = ops.rounding_mode_differences(decisions(spark, rows)).collect()
    assert [(r.claim_id, r.half_even_usd, r.half_up_usd) for r in got] == [("C1", Decimal("2.66"), Decimal("2.67"))]


def test_upstream_duplicates_treat_nulls_as_equal(spark):
    rows = [("C1", None, 1, "APPROVED", None), ("C1", None, 1, "APPROVED", None), ("C1", None, 1, "approved", None)]
    got = ops.upstream_duplicate_decisions(decisions(spark, rows)).collect()
    assert [(r.adjudication_decision, r.copies) for r in got] == [("APPROVED", 2)]


def test_bank_conflicts_count_pairs_with_nulls(spark):
    rows = [("P1", "1", "A"), ("P1", "1", "A"), ("P1", "1", None), ("P2", "2", "B")]
    got = ops.bank_detail_conflicts(bank(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("P1", 3, 2)]


def test_newest_per_claim_day_ranks_like_the_decision_order(spark):
    import itertools
    from pyspark.sql import functions as F
    from claimflow.operators.claims import decision_order
    from claimflow.operators.common import newest_per_key
    from claimflow.plans.history import newest_per_claim_day
    schema = ("claim_id string, _day date, adjudicated_at timestamp, provider_npi string, "
              "final_payment_amount_usd decimal(18,2), adjudication_decision string, network_status string, "
              "member_id string, provider_routing_number string, provider_account_number string")
    t1, t2 = dt.datetime(2025, 11, 27, 9), dt.datetime(2025, 11, 27, 10)
    rows = []
    # One hot claim with many rows on one day, ties on time broken by later columns, nulls among them.
    for i, (t, npi, amt, routing) in enumerate(itertools.product([t1, t2], ["P2", "P1", None], [None, "5.00", "1.00"],
                                                                   ["2", None, "1"])):
        rows.append(("HOT", dt.date(2025, 11, 27), t, npi, None if amt is None else Decimal(amt), "APPROVED",
                     "IN", f"M{i % 3}", routing, "A"))
    rows.append(("HOT", dt.date(2025, 11, 28), dt.datetime(2025, 11, 28, 1), "P9", Decimal("2.00"), "PARTIAL",
                 None, "M1", "9", None))
    rows.append(("C2", dt.date(2025, 11, 27), t1, "P1", Decimal("3.00"), "APPROVED", None, None, None, None))
    cand = spark.createDataFrame(rows, schema).repartition(3)
    got = sorted(tuple(r) for r in newest_per_claim_day(cand).collect())
    keyed = cand.withColumn("_k", F.concat_ws("|", "claim_id", F.col("_day").cast("string")))
    want = sorted(tuple(r) for r in newest_per_key(keyed, "_k", decision_order(with_bank=True)).drop("_k").collect())
    assert got == want and len(got) == 3
    hot = [r for r in got if r[0] == "HOT" and r[1] == dt.date(2025, 11, 27)][0]
    assert (hot[2], hot[3], hot[4], hot[7]) == (t2, None, None, "M0")
