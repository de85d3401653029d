"""Disbursement files of many dates and of divided batches: contents, checks and limits."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.operators import files as ops
from claimflow.plans import files
from claimflow.sources.tables import Tables
from tests.builders import bank, payments
from tests.conftest import assert_same_rows

D = dt.date(2025, 11, 3)


def test_files_of_all_recorded_dates_match_expected_sql(spark, sf001):
    assert_same_rows(files.ach_file_write_landed(spark, sf001), files.RECORDED_FILE_LINES_SQL, sf001)


def test_left_out_providers_are_reported_and_a_rewrite_replaces_the_file(spark, scratch):
    # Made-up payments: P2 has no bank row, P3 a short routing number, one payment has no provider.
    paid = payments(spark, [("C2", "P1", "10.25", D, "B", "SETTLED"), ("C1", "P1", "-1", D, "X", "REJECTED"),
                            ("C3", "P2", "5", D, "B", "SUBMITTED"), ("C4", "P3", "7", D, "B", "SUBMITTED"),
                            ("C5", None, "9", D, "B", "SUBMITTED"), ("C0", "P4", "2", D + dt.timedelta(1), "B", "SUBMITTED")])
    banks = bank(spark, [("P1", "987654321", "A2"), ("P1", "123456789", "A1"), ("P3", "12345678", "A"), ("P4", "123456789", "A4")])
    lines = files.write_recorded_files(spark, paid, banks, scratch, D, D).collect()
    assert [r.line_no for r in sorted(lines, key=lambda r: r.line_no)] == [1, 2, 3, 4, 5]
    assert {r.batch_date for r in lines} == {D}
    entry = next(r.line for r in lines if r.line_no == 3)
    assert entry.startswith("622123456789A1") and entry[29:39] == "0000000925"
    report = {r.provider_npi: (r.left_out, r.total_amount) for r in spark.read.parquet(f"{scratch}/ach_entries").collect()}
    assert report == {"P1": (None, Decimal("9.25")), "P2": ("NO_BANK_ROW", Decimal(5)), "P3": ("ROUTING_SHORT", Decimal(7)), None: ("NO_NPI", Decimal(9))}
    mended = banks.filter("provider_npi <> 'P3'").unionByName(bank(spark, [("P3", "123456780", "A")]))
    assert files.write_recorded_files(spark, paid, mended, scratch).groupBy("batch_date").count().count() == 2
    text = open(f"{scratch}/ach/2025-11-03/INSURER_ACH_20251103.ach").read().splitlines()
    assert len(text) == 6 and text[-1][19:27] == "00000002"


def test_a_file_with_a_wrong_total_or_a_cut_line_is_found(spark):
    lines = ops.lines_of_files(spark.createDataFrame(
        [(1, D, 1, "123456789", "A", Decimal(5)), (1, D, 2, "123456789", "B", Decimal(-6))],
        "file_no long, batch_date date, entry_seq int, routing_number string, account_number string, total_amount decimal(18,2)"))
    read = lines.select(F.lit("f").alias("file_name"), "line_no", "line")
    assert ops.file_faults(read).count() == 0
    assert ops.file_faults(read.filter("line_no <> 3")).count() == 1
    assert ops.file_faults(read.withColumn("line", F.expr("replace(line, '0000000500', '0000000501')"))).count() == 1
    assert ops.file_faults(read.withColumn("line", F.expr("if(line_no = 4, rtrim(substr(line, 1, 76)), line)"))).count() == 1


def _divided_one_by_one(rows, entries, entry_width, total_width):
    """The same division by the plain rule, holding each file's entries whole."""
    firsts = {}
    for claim, provider, _ in rows:
        firsts[provider] = min(firsts.get(provider, claim), claim)

    def wide(n, width):
        return len(str(n)) > width

    out, number, current = {}, 1, {}
    for claim, provider, cents in sorted(rows, key=lambda r: (firsts[r[1]], r[0])):
        if wide(cents, entry_width) or wide(cents, total_width):
            out[claim] = None
            continue
        grown = {**current, provider: current.get(provider, 0) + cents}
        if len(grown) > entries or wide(grown[provider], entry_width) or wide(sum(grown.values()), total_width):
            number, grown = number + 1, {provider: cents}
        current, out[claim] = grown, number
    return out


@pytest.mark.parametrize("seed,part_rows", [(1, 3), (2, 7), (3, 1000), (4, 1)])
def test_a_divided_batch_equals_the_plain_rule(spark, seed, part_rows):
    rng = random.Random(seed)
    # Made-up claims: one provider holds a third of them, some amounts are negative, a few too large.
    rows = [(f"C{i:03d}", "P0" if rng.random() < 0.33 else f"P{rng.randrange(9)}",
             rng.choice([rng.randrange(1, 900), -rng.randrange(1, 90), 5, 12345 if rng.random() < 0.1 else 7])) for i in range(60)]
    claims = spark.createDataFrame([(c, p, Decimal(n) / 100) for c, p, n in rows], "claim_id string, provider_npi string, final_payment_amount_usd decimal(18,2)")
    got = {r.claim_id: r.file_no for r in ops.divide(claims, ops.Limits(3, 4, 4), part_rows).collect()}
    assert got == _divided_one_by_one(rows, 3, 4, 4)


def test_split_files_hold_all_claims_and_default_limits_need_one_file(spark, sf0001, scratch):
    whole = files.ach_file_split(spark, sf0001, root=scratch)
    assert whole.filter("file_no <> 1 OR file_no IS NULL").count() == 0
    parts = files.ach_file_split(spark, sf0001, max_entries=4, root=f"{scratch}/small")
    numbers = [r[0] for r in parts.select("file_no").distinct().collect()]
    assert len(numbers) > 2 and parts.count() == whole.count()
    written = files.read_text_files(spark, [f"{scratch}/small/ach/2025-11-28/"])
    assert written.select("file_name").distinct().count() == len(numbers)
    cents = written.filter("line LIKE '6%'").agg(F.sum(F.expr("CAST(substr(line, 30, 10) AS BIGINT)"))).first()[0]
    assert cents == whole.agg(F.sum("final_payment_amount_usd")).first()[0] * 100


def test_no_claims_make_no_split_file(spark, sf0001, scratch):
    assert files.ach_file_split(spark, sf0001, dt.date(2025, 8, 1), root=scratch).count() == 0
    assert not Tables(spark, sf0001).payments.isEmpty() and files.read_text_files(spark, []).count() == 0
