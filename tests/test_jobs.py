"""Jobs that write: the daily batch, responses, the report, the fact, and the history replay."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import claims as claim_ops
from claimflow.operators import reconciliation as recon_ops
from claimflow.operators.common import global_row_number
from claimflow.plans import disbursement, fact, history, reconciliation, responses
from claimflow.sinks.tables import write_table
from claimflow.sources.tables import Tables, read_table
from tests.builders import bank, decisions, ts

D = dt.date(2025, 11, 28)


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_daily_batch_records_then_writes_one_file_and_a_rerun_adds_nothing(spark, sf0001, scratch):
    before = Tables(spark, sf0001).payments.count()
    run = disbursement.run_daily_batch(spark, sf0001, scratch, D)
    batch = run.batch.collect()
    assert batch and all(r.payment_status == "SUBMITTED" and r.payment_batch_date == D for r in batch)
    stored = read_table(spark, run.payments_path, schemas.PAYMENTS)
    assert stored.count() == before + len(batch)
    files = glob.glob(f"{scratch}/outbound/ach/2025-11-28/*")
    assert [os.path.basename(f) for f in files if not f.endswith(".crc")] == ["INSURER_ACH_20251128.ach"]
    lines = open(run.file_path.replace("file:", "")).read().splitlines()
    providers = {r.provider_npi for r in batch}
    assert len(lines) == len(providers) + 4
    assert lines[-2][9:15] == f"{len(providers):06d}"
    held = {r.provider_npi for r in run.held_back.collect()}
    assert not providers & held
    again = disbursement.run_daily_batch(spark, sf0001, scratch, D)
    assert again.batch.count() == 0 and again.file_path == run.file_path
    assert open(again.file_path.replace("file:", "")).read().splitlines() == lines
    assert read_table(spark, run.payments_path, schemas.PAYMENTS).count() == before + len(batch)


def _file_cents(path):
    return sum(int(line[29:39]) for line in open(path.replace("file:", "")).read().splitlines() if line[0] == "6")


def _recorded_cents(spark, path, d=D):
    rows = read_table(spark, path, schemas.PAYMENTS).filter(F.col("payment_batch_date") == F.lit(d))
    return int(rows.agg(F.sum("final_payment_amount_usd")).first()[0] * 100)


def test_a_stop_between_recording_and_writing_loses_no_payment(spark, sf0001, scratch, monkeypatch):
    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(disbursement, "write_recorded_files", stopped)
        with pytest.raises(KeyboardInterrupt):
            disbursement.run_daily_batch(spark, sf0001, scratch, D)
    run = disbursement.run_daily_batch(spark, sf0001, scratch, D)
    assert run.batch.count() == 0
    assert _file_cents(run.file_path) == _recorded_cents(spark, run.payments_path) > 0


def test_a_second_run_with_late_claims_keeps_the_first_runs_payments_in_the_file(spark, sf0001, scratch):
    path = disbursement.payments_store(spark, scratch, Tables(spark, sf0001).payments)
    claims = disbursement.submission_records_query(spark, sf0001, D).orderBy("claim_id").limit(5)
    disbursement.record_payments(spark, path, claims, f"{scratch}/first")
    run = disbursement.run_daily_batch(spark, sf0001, scratch, D)
    assert run.batch.count() > 0
    assert _file_cents(run.file_path) == _recorded_cents(spark, run.payments_path)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_the_gate_judges_the_given_run_in_any_local_time_zone(spark, zone, monkeypatch):
    runs = spark.sql("""SELECT * FROM VALUES ('scheduled__a', DATE '2025-11-28', 'scheduled', TIMESTAMP '2025-11-28 14:00:00+00:00', NULL),
        ('manual__b', DATE '2025-11-28', 'manual', TIMESTAMP '2025-11-28 22:30:00+00:00', NULL),
        ('manual__c', DATE '2025-11-28', 'manual', TIMESTAMP '2025-11-28 14:00:00+00:00', TIMESTAMP '2025-11-28 22:30:00+00:00')
        t(run_id, batch_date, run_type, started_at, file_submitted_at)""")
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        started = [disbursement.run_submission(runs, D, run)[1] for run in (None, "manual__b", "manual__c")]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert started == [ts(2025, 11, 28, 14), ts(2025, 11, 28, 22, 30), ts(2025, 11, 28, 22, 30)]
    assert [disbursement.is_after_cutoff(at) for at in started] == [False, True, True]


def test_replacing_a_table_removes_its_old_partitions(spark, scratch):
    write_table(spark.range(2).withColumn("p", F.col("id")), f"{scratch}/t", ["p"])
    write_table(spark.range(1).withColumn("p", F.col("id")), f"{scratch}/t", ["p"])
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_row_numbers_of_a_large_wide_table_have_no_gaps_or_repeats(spark, scratch):
    rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.repeat(F.lit("x"), 80).alias("wide"))
    global_row_number(rows, ["k"], "n", 200).write.parquet(f"{scratch}/numbered")
    assert spark.read.parquet(f"{scratch}/numbered").agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 300_000, 300_000)


def test_submission_after_cutoff_is_refused_before_recording(spark, sf0001, scratch):
    with pytest.raises(RuntimeError, match="cutoff"):
        disbursement.run_daily_batch(spark, sf0001, scratch, D, submitted_at=ts(2025, 11, 28, 22))
    assert not os.path.exists(f"{scratch}/payments")


def test_insert_new_is_a_fixed_point(spark, sf0001, scratch):
    first = disbursement.payments_insert_new(spark, sf0001, D, store_dir=scratch)
    n = first.count()
    second = disbursement.payments_insert_new(spark, sf0001, D, store_dir=scratch)
    assert second.count() == n


def test_response_apply_is_idempotent_and_lists_manual_review(spark, sf0001, scratch):
    d = dt.date(2025, 11, 27)
    once = _rows(responses.processor_response_apply(spark, sf0001, d, store_dir=scratch))
    twice = _rows(responses.processor_response_apply(spark, sf0001, d, store_dir=scratch))
    assert once == twice == _rows(responses.apply_rejections(spark, sf0001, d))
    review = spark.read.parquet(f"{scratch}/manual_review")
    assert review.filter(~F.col("rejection_code").isin("REJ-77", "REJ-82")).count() == 0


def test_report_rerun_replaces_only_its_date_and_an_empty_result_changes_nothing(spark, sf0001, scratch):
    path = f"{scratch}/variance_report"
    payments, lines = reconciliation.reconciliation_inputs(spark, sf0001)
    stored = recon_ops.reconcile_all_dates(payments, lines, ("SETTLED",))
    write_table(stored, path, ["payment_date"])
    d = dt.date(2025, 11, 27)
    new_rows = recon_ops.reconcile(payments, lines, d)
    out = reconciliation.replace_report_date(spark, path, new_rows).select(*schemas.VARIANCE_REPORT_COLUMNS)
    want = stored.filter(F.col("payment_date") != F.lit(d)).unionByName(new_rows)
    assert _rows(out) == _rows(want)
    empty = recon_ops.reconcile(payments, lines, dt.date(2030, 1, 1))
    assert empty.count() == 0
    again = reconciliation.replace_report_date(spark, path, empty).select(*schemas.VARIANCE_REPORT_COLUMNS)
    assert _rows(again) == _rows(want)


def test_ledger_reconciliation_stamps_and_returns_its_date(spark, sf0001, scratch):
    at = ts(2025, 11, 28, 9)
    rows = reconciliation.run_reconciliation(spark, sf0001, f"{scratch}/report", dt.date(2025, 11, 27), at=at)
    assert rows.count() == reconciliation.variance_status(spark, sf0001, dt.date(2025, 11, 27)).count()
    assert {r.reconciled_at for r in rows.collect()} == {dt.datetime(2025, 11, 28, 9)}


def test_incremental_fact_equals_full_load_and_resumes_after_a_stop(spark, sf0001, scratch):
    full = fact.build_fact(spark, sf0001, loaded_at=ts(2025, 11, 30))
    h = dt.date(2025, 11, 14)
    target = f"{scratch}/fact"
    write_table(full.filter(F.col("payment_batch_date") <= F.lit(h)), target, ["payment_batch_date"])
    # A stopped run: only the first new date was swapped in.
    write_table(full.filter(F.col("payment_batch_date") <= F.lit(h)).unionByName(
        full.filter(F.col("payment_batch_date") == F.lit(dt.date(2025, 11, 17)))), target, ["payment_batch_date"])
    out = fact.load_increment(spark, full, target)
    assert _rows(out, ["_loaded_at"]) == _rows(full, ["_loaded_at"])
    first_rows = _rows(out)
    again = fact.load_increment(spark, full, target)
    assert _rows(again) == first_rows


def test_empty_target_loads_everything(spark, sf0001, scratch):
    full = fact.build_fact(spark, sf0001, loaded_at=ts(2025, 11, 30))
    out = fact.load_increment(spark, full, f"{scratch}/fact")
    assert _rows(out) == _rows(full)


def test_upsert_replaces_every_row_of_a_key(spark, sf0001, scratch):
    full = fact.build_fact(spark, sf0001, loaded_at=ts(2025, 11, 1))
    target = f"{scratch}/fact"
    write_table(full.filter(F.col("payment_batch_date") <= F.lit(dt.date(2025, 11, 14))), target,
                ["payment_batch_date"])
    newer = fact.build_fact(spark, sf0001, loaded_at=ts(2025, 11, 30)).filter(
        F.col("payment_batch_date") >= F.lit(dt.date(2025, 11, 7)))
    out = fact.upsert_store(spark, target, newer)
    assert _rows(out, ["_loaded_at"]) == _rows(full, ["_loaded_at"])
    assert out.filter(F.col("payment_batch_date") >= F.lit(dt.date(2025, 11, 7))).filter(
        F.col("_loaded_at") != F.lit(ts(2025, 11, 30))).count() == 0
    first_rows = _rows(out)
    again = fact.upsert_store(spark, target, newer)
    assert _rows(again) == first_rows


def test_history_plan_equals_the_day_by_day_replay(spark, scratch):
    # Made-up decisions spanning a weekend, an unbanked provider and later re-decisions.
    rows = [("C1", "P1", "10.005", "APPROVED", ts(2025, 11, 1, 10)),        # Saturday: paid Monday
            ("C1", "P1", "12", "PARTIAL", ts(2025, 11, 3, 8)),              # newer by Monday: wins
            ("C2", "P9", "5", "APPROVED", ts(2025, 11, 3)),                 # no bank row: never paid
            ("C3", "P2", "7", "DENIED", ts(2025, 11, 4)),
            ("C3", "P2", "8", "APPROVED", ts(2025, 11, 5, 23, 59)),         # paid Wednesday
            ("C3", "P2", "9", "APPROVED", ts(2025, 11, 6)),                 # later, already paid
            ("C4", "P1", "1", "APPROVED", ts(2025, 10, 20)),                # before the range: first day
            ("C5", "P1", "2", "approved", ts(2025, 11, 4)),                 # not payable text
            ("C6", "P2", "3", "APPROVED", ts(2025, 11, 7, 12)),             # Friday
            ("C6", "P1", "3", "APPROVED", ts(2025, 11, 7, 12))]             # tie on time: smaller NPI
    adj = decisions(spark, rows)
    banks = bank(spark, [("P1", "123456789", "A1"), ("P2", "987654321", "A2"), ("P2", "987654321", "A0")])
    start, end = dt.date(2025, 11, 3), dt.date(2025, 11, 7)
    plan = _rows(history.replay_payment_history(adj, banks, start, end))
    loop = _rows(history.replay_day_by_day(spark, adj, banks, start, end, f"{scratch}/replay"))
    assert plan == loop
    assert {r[0]: (r[3], r[5]) for r in plan} == {
        "C1": (Decimal("12.00"), dt.date(2025, 11, 3)), "C3": (Decimal("8.00"), dt.date(2025, 11, 5)),
        "C4": (Decimal("1.00"), dt.date(2025, 11, 3)), "C6": (Decimal("3.00"), dt.date(2025, 11, 7))}
    assert {r[0]: r[2] for r in plan}["C6"] == "P1"


def test_history_of_one_day_is_that_day_s_payable_list_without_payments(spark, sf0001):
    first = dt.date(2025, 9, 1)
    replay = history.payment_history_replay(spark, sf0001, first, first)
    t = Tables(spark, sf0001)
    empty = spark.createDataFrame([], schemas.PAYMENTS)
    want = (claim_ops.payable_claims(t.adjudications, t.provider_bank, empty, first)
            .select(*history.HISTORY_COLUMNS[:-1]).withColumn("payment_batch_date", F.lit(first)))
    assert _rows(replay) == _rows(want)


def test_empty_batch_writes_no_file(spark, sf0001, scratch):
    early = dt.date(2025, 8, 1)
    out = disbursement.ach_file_write(spark, sf0001, early, outbound_root=scratch)
    assert out.count() == 0
    assert not glob.glob(f"{scratch}/ach/*")


def test_rewriting_a_date_replaces_its_file(spark, sf0001, scratch):
    first = disbursement.ach_file_write(spark, sf0001, D, outbound_root=scratch).count()
    second = disbursement.ach_file_write(spark, sf0001, D, outbound_root=scratch).count()
    files = [f for f in glob.glob(f"{scratch}/ach/2025-11-28/*") if not f.endswith(".crc")]
    assert first == second and len(files) == 1


def test_command_line_runs_the_daily_batch(spark, sf0001, scratch, capsys, monkeypatch):
    from claimflow.__main__ import main
    monkeypatch.setattr(disbursement, "is_after_cutoff", lambda at: False)  # the job sends its file now, at any hour
    assert main(["daily-batch", "--tables", sf0001, "--store", scratch, "--date", "2025-11-28"]) == 0
    assert "recorded" in capsys.readouterr().out
    assert glob.glob(f"{scratch}/outbound/ach/2025-11-28/INSURER_ACH_20251128.ach")


def test_command_line_applies_landed_documents(spark, sf0001, scratch, capsys):
    import json
    from claimflow.__main__ import main
    from claimflow.plans.disbursement import read_payments
    landing = f"{scratch}/landing/confirmations/2025-11-27"
    os.makedirs(landing)
    # Made-up processor confirmation for a claim submitted on 2025-11-27.
    with open(f"{landing}/ACH_20251127_CONFIRM_00000.json", "w") as fh:
        json.dump({"settled_claims": [{"claim_id": "CL0123458610", "settlement_date": "2025-11-28"}]}, fh)
    store = f"{scratch}/store"
    assert main(["responses-landed", "--tables", sf0001, "--store", store, "--landing", f"{scratch}/landing"]) == 0
    assert "payments after all landed documents" in capsys.readouterr().out
    row = read_payments(spark, f"{store}/payments").filter("claim_id = 'CL0123458610'").collect()
    assert [(r.payment_status, r.settlement_date) for r in row] == [("SETTLED", dt.date(2025, 11, 28))]
