"""Processor responses on small rows: first deliveries, last entry wins, rejection beats settlement."""

from __future__ import annotations

import datetime as dt

from claimflow.operators import responses as ops
from claimflow.sources import responses as src
from tests.builders import payments, rejection_files, settlement_files, ts

D = dt.date(2025, 11, 27)
B = "ACH_20251127_schedule"
CONF = "confirmations/2025-11-27/ACH_20251127_CONFIRM_{:05d}.json"
REJ = "rejections/2025-11-27/ACH_20251127_REJECT_{:05d}.json"


def _payments(spark):
    return payments(spark, [("C1", "P1", 10, D, B, "SUBMITTED"), ("C2", "P1", 20, D, B, "SUBMITTED"),
                            ("C3", "P1", 30, dt.date(2025, 11, 26), "ACH_20251126_schedule", "SUBMITTED")])


def _apply(spark, conf_rows, rej_rows):
    conf = src.confirmation_entries(ops.first_deliveries(settlement_files(spark, conf_rows)))
    rej = src.rejection_entries(ops.first_deliveries(rejection_files(spark, rej_rows)))
    out = ops.apply_responses(_payments(spark), conf, rej, D, B).collect()
    return {r.claim_id: (r.payment_status, r.settlement_date, r.rejection_reason) for r in out}


def test_null_or_empty_arrays_give_no_entries(spark):
    files = settlement_files(spark, [(CONF.format(0), ts(2025, 11, 28), None), (CONF.format(1), ts(2025, 11, 28), [])])
    assert src.confirmation_entries(files).collect() == []


def test_missing_code_becomes_unknown_and_review_codes_are_listed(spark):
    files = rejection_files(spark, [(REJ.format(0), ts(2025, 11, 28), [("C1", None), ("C2", "REJ-77")])])
    entries = src.rejection_entries(files)
    assert [(r.claim_id, r.rejection_code, r.position) for r in entries.collect()] == [
        ("C1", "UNKNOWN", 0), ("C2", "REJ-77", 1)]
    assert [r.claim_id for r in ops.manual_review(entries).collect()] == ["C2"]
    assert entries.first().batch_date == D


def test_settlement_sets_date_even_null_and_ignores_other_batches(spark):
    got = _apply(spark, [(CONF.format(0), ts(2025, 11, 28), [("C1", None), ("C3", dt.date(2025, 11, 28))])], [])
    assert got["C1"] == ("SETTLED", None, None)
    assert got["C3"] == ("SUBMITTED", None, None)
    assert got["C2"] == ("SUBMITTED", None, None)


def test_later_entry_of_one_file_wins(spark):
    got = _apply(spark, [(CONF.format(0), ts(2025, 11, 28),
                          [("C1", dt.date(2025, 11, 28)), ("C1", dt.date(2025, 11, 29))])], [])
    assert got["C1"][1] == dt.date(2025, 11, 29)


def test_redelivered_file_counts_once_at_first_landing(spark):
    first = (CONF.format(0), ts(2025, 11, 28), [("C1", dt.date(2025, 11, 28))])
    other = (CONF.format(1), ts(2025, 11, 29), [("C1", dt.date(2025, 11, 30))])
    again = (CONF.format(0), ts(2025, 12, 1), [("C1", dt.date(2025, 11, 28))])
    got = _apply(spark, [first, other, again], [])
    assert got["C1"][1] == dt.date(2025, 11, 30)


def test_rejection_beats_settlement_and_keeps_its_date(spark):
    conf = [(CONF.format(0), ts(2025, 11, 29), [("C1", dt.date(2025, 11, 28))])]
    rej = [(REJ.format(0), ts(2025, 11, 28), [("C1", "REJ-01")])]
    assert _apply(spark, conf, rej)["C1"] == ("REJECTED", dt.date(2025, 11, 28), "REJ-01")


def test_applying_twice_gives_the_same_table(spark):
    conf = src.confirmation_entries(ops.first_deliveries(
        settlement_files(spark, [(CONF.format(0), ts(2025, 11, 28), [("C1", dt.date(2025, 11, 28))])])))
    rej = src.rejection_entries(ops.first_deliveries(
        rejection_files(spark, [(REJ.format(0), ts(2025, 11, 28), [("C2", "REJ-82")])])))
    once = ops.apply_responses(_payments(spark), conf, rej, D, B)
    twice = ops.apply_responses(once, conf, rej, D, B)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_unmatched_entries_name_the_paid_batch(spark):
    conf = src.confirmation_entries(settlement_files(spark, [(CONF.format(0), ts(2025, 11, 28),
                                                              [("C1", None), ("C3", None), ("C9", None), (None, None)])]))
    rej = src.rejection_entries(rejection_files(spark, []))
    got = ops.unmatched_responses(conf, rej, _payments(spark), D, B).collect()
    assert sorted((r.position, r.claim_id, r.paid_batch_id) for r in got) == [
        (1, "C3", "ACH_20251126_schedule"), (2, "C9", None), (3, None, None)]
