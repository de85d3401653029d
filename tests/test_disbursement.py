"""Provider totals, entry numbering, validation and the ACH file layout on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.operators import claims as claim_ops
from claimflow.operators import disbursement as ops
from claimflow.operators.common import global_row_number
from tests.builders import bank, decisions, no_payments, ts

D = dt.date(2025, 11, 28)


def _claims(spark, rows, bank_rows):
    return claim_ops.payable_claims(decisions(spark, rows), bank(spark, bank_rows), no_payments(spark), D)


def test_totals_sum_rounded_amounts(spark):
    rows = [("C1", "P1", "0.005", "APPROVED", ts(2025, 11, 1)), ("C2", "P1", "0.005", "APPROVED", ts(2025, 11, 1))]
    totals = ops.provider_totals(_claims(spark, rows, [("P1", "123456789", "ACC")])).collect()
    assert totals[0].total_amount == Decimal("0.00")
    assert totals[0].claim_ids == ["C1", "C2"] and totals[0].first_claim_id == "C1"


def test_entries_are_numbered_by_first_claim_not_by_npi(spark):
    rows = [("C1", "P9", 1, "APPROVED", ts(2025, 11, 1)), ("C2", "P1", 1, "APPROVED", ts(2025, 11, 1))]
    banks = [("P9", "123456789", "A9"), ("P1", "123456789", "A1")]
    seq = ops.sequence_entries(ops.provider_totals(_claims(spark, rows, banks))).collect()
    assert {r.provider_npi: r.entry_seq for r in seq} == {"P9": 1, "P1": 2}


def test_global_row_number_equals_a_sort(spark):
    df = spark.range(0, 5000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    got = global_row_number(df.repartition(13), ["k"], "n", num_partitions=7).collect()
    want = sorted(r.k for r in got)
    assert sorted(got, key=lambda r: r.n) == sorted(got, key=lambda r: r.k)
    assert [r.n for r in sorted(got, key=lambda r: r.n)] == list(range(1, 5001))
    assert [r.k for r in sorted(got, key=lambda r: r.n)] == want


def test_two_providers_give_six_lines_of_the_expected_widths(spark):
    rows = [("C1", "P1", "12.34", "APPROVED", ts(2025, 11, 1)), ("C2", "P2", "-5.00", "APPROVED", ts(2025, 11, 1))]
    banks = [("P1", "012345678", "ACC1"), ("P2", "987654321", "ACC2")]
    seq = ops.sequence_entries(ops.provider_totals(_claims(spark, rows, banks)))
    lines = sorted(ops.file_lines(seq, D).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5, 6]
    assert [len(r.line) for r in lines] == [94, 94, 77, 77, 95, 94]
    assert [r.record_type for r in lines] == ["FILE_HEADER", "BATCH_HEADER", "ENTRY", "ENTRY", "BATCH_CONTROL",
                                             "FILE_CONTROL"]
    assert lines[0].line.startswith("101 1234567890INSURER HEALTH PLAN    25112800094101")
    assert lines[1].line.startswith("5220INSURER HEALTH PLAN1234567890CLMPAY251128   11234567890")
    assert lines[2].line == "622012345678ACC1             0000001234CLAIM PAYMENT  INSURER0123456780000001"
    assert lines[3].line[29:39] == "-000000500"
    assert lines[4].line.startswith("820000000000002000000000734000000000000")
    assert lines[5].line.startswith("9000001000001      00000002000000000734000000000000")


def test_empty_batch_has_no_lines(spark):
    seq = ops.sequence_entries(ops.provider_totals(_claims(spark, [], [("P1", "123456789", "A")])))
    assert ops.file_lines(seq, D).collect() == []
    totals = ops.control_totals(seq, D).first()
    assert (totals.entry_count, totals.total_cents, totals.claim_count) == (0, 0, 0)


def test_unrenderable_providers_are_flagged(spark):
    rows = [("C1", "P1", 1, "APPROVED", ts(2025, 11, 1)), ("C2", "P2", 1, "APPROVED", ts(2025, 11, 1)),
            ("C3", "P3", "123456789.00", "APPROVED", ts(2025, 11, 1)), ("C4", "P4", 1, "APPROVED", ts(2025, 11, 1))]
    banks = [("P1", "12345678", "A"), ("P2", "123456789", "A" * 18), ("P3", "123456789", "A"), ("P4", None, None)]
    problems = ops.entry_problems(ops.provider_totals(_claims(spark, rows, banks))).collect()
    assert sorted((r.provider_npi, r.problem) for r in problems) == [
        ("P1", "ROUTING_SHORT"), ("P2", "ACCOUNT_LONG"), ("P3", "AMOUNT_WIDTH"), ("P4", "ACCOUNT_NULL"),
        ("P4", "ROUTING_NULL")]


def test_entry_rendering_refuses_bad_fields(spark):
    rows = [("C1", "P1", 1, "APPROVED", ts(2025, 11, 1))]
    seq = ops.sequence_entries(ops.provider_totals(_claims(spark, rows, [("P1", "12345678", "A")])))
    with pytest.raises(Exception, match="routing number"):
        ops.entry_records(seq).collect()
