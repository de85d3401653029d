"""Streaming jobs: results equal the batch answer, in any arrival order, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest

from claimflow import schemas
from claimflow.operators import responses as ops
from claimflow.sinks import tables
from claimflow.sinks.tables import write_table
from claimflow.sources import responses as src
from claimflow.streaming import responses as response_stream
from claimflow.sources.tables import read_table
from claimflow.streaming.readiness import pending_by_date, run_readiness_stream
from claimflow.streaming.responses import run_response_stream
from tests.builders import batch_runs, decisions, payments, rejection_files, settlement_files, ts

D = dt.date(2025, 11, 27)
B = "ACH_20251127_schedule"
CONF = "confirmations/2025-11-27/ACH_20251127_CONFIRM_{:05d}.json"
REJ = "rejections/2025-11-27/ACH_20251127_REJECT_{:05d}.json"


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _setup(spark, scratch):
    paid = payments(spark, [("C1", "P1", 10, D, B, "SUBMITTED"), ("C2", "P1", 20, D, B, "SUBMITTED"),
                            ("C3", "P1", 30, D, B, "SUBMITTED")])
    path = f"{scratch}/payments"
    write_table(paid, path, ["payment_batch_date"])
    runs = batch_runs(spark, [("scheduled__2025-11-27T14:00:00+00:00", D, "scheduled", ts(2025, 11, 27, 14),
                               ts(2025, 11, 27, 15), "success")])
    return paid, path, runs


def _state(spark, path):
    return {r.claim_id: (r.payment_status, r.settlement_date, r.rejection_reason)
            for r in read_table(spark, path, schemas.PAYMENTS).collect()}


def test_rejection_landing_first_still_wins_and_restart_applies_only_new_files(spark, scratch):
    paid, path, runs = _setup(spark, scratch)
    conf_dir, rej_dir, state = f"{scratch}/in/confirmations", f"{scratch}/in/rejections", f"{scratch}/state"
    _land(rejection_files(spark, [(REJ.format(0), ts(2025, 11, 28, 9), [("C1", "REJ-77"), ("C2", None)])]), rej_dir)
    _land(settlement_files(spark, [(CONF.format(0), ts(2025, 11, 28, 10), [("C1", dt.date(2025, 11, 28))])]),
          conf_dir)
    run_response_stream(spark, conf_dir, rej_dir, runs, path, state)
    assert _state(spark, path) == {"C1": ("REJECTED", dt.date(2025, 11, 28), "REJ-77"),
                                   "C2": ("REJECTED", None, "UNKNOWN"), "C3": ("SUBMITTED", None, None)}
    # A later file and a redelivery of the first settlement file arrive after a stop.
    _land(settlement_files(spark, [(CONF.format(1), ts(2025, 11, 29), [("C3", dt.date(2025, 11, 29))])]), conf_dir)
    _land(settlement_files(spark, [(CONF.format(0), ts(2025, 11, 30), [("C1", dt.date(2025, 11, 28))])]), conf_dir)
    run_response_stream(spark, conf_dir, rej_dir, runs, path, state)
    got = _state(spark, path)
    assert got["C3"] == ("SETTLED", dt.date(2025, 11, 29), None)
    assert got["C1"] == ("REJECTED", dt.date(2025, 11, 28), "REJ-77")
    run_response_stream(spark, conf_dir, rej_dir, runs, path, state)
    assert _state(spark, path) == got
    # The batch answer over all files is the same.
    conf = src.confirmation_entries(ops.first_deliveries(read_table(spark, conf_dir, schemas.SETTLEMENT_FILES)))
    rej = src.rejection_entries(ops.first_deliveries(read_table(spark, rej_dir, schemas.REJECTION_FILES)))
    batch = {r.claim_id: (r.payment_status, r.settlement_date, r.rejection_reason)
             for r in ops.apply_responses(paid, conf, rej, D, B).collect()}
    assert batch == got


def test_dates_without_a_successful_run_apply_nothing(spark, scratch):
    _, path, _ = _setup(spark, scratch)
    runs = batch_runs(spark, [("scheduled__2025-11-27T14:00:00+00:00", D, "scheduled", ts(2025, 11, 27, 14),
                               None, "failed")])
    conf_dir, rej_dir = f"{scratch}/in/confirmations", f"{scratch}/in/rejections"
    _land(settlement_files(spark, [(CONF.format(0), ts(2025, 11, 28), [("C1", dt.date(2025, 11, 28))])]), conf_dir)
    _land(rejection_files(spark, [(REJ.format(0), ts(2025, 11, 28), [])]), rej_dir)
    run_response_stream(spark, conf_dir, rej_dir, runs, path, f"{scratch}/state")
    assert {v[0] for v in _state(spark, path).values()} == {"SUBMITTED"}


def test_readiness_counts_resume_without_double_counting(spark, scratch):
    paid = payments(spark, [("C9", "P1", 1, D, B, "SETTLED")])
    folder, out, ckpt = f"{scratch}/decisions", f"{scratch}/pending", f"{scratch}/ckpt"
    first = decisions(spark, [("C1", "P1", 1, "APPROVED", ts(2025, 11, 27, 9)),
                              ("C1", "P1", 1, "APPROVED", ts(2025, 11, 27, 9)),
                              ("C9", "P1", 1, "APPROVED", ts(2025, 11, 27, 9)),
                              ("C2", "P1", 1, "PARTIAL", None)])
    _land(first, folder)
    got = {r.batch_date: r.pending_count for r in run_readiness_stream(spark, folder, paid, out, ckpt).collect()}
    assert got == {D: 2}
    second = decisions(spark, [("C3", "P1", 1, "PARTIAL", ts(2025, 11, 27, 23)),
                               ("C4", "P1", 1, "APPROVED", ts(2025, 11, 28, 1)),
                               ("C5", "P1", 1, "DENIED", ts(2025, 11, 28, 1))])
    _land(second, folder)
    got = {r.batch_date: r.pending_count for r in run_readiness_stream(spark, folder, paid, out, ckpt).collect()}
    assert got == {D: 3, dt.date(2025, 11, 28): 1}
    batch = {r.batch_date: r.pending_count for r in pending_by_date(first.unionByName(second), paid).collect()}
    assert got == batch


def test_readiness_compares_a_backlog_of_files_with_payments_once(spark, scratch):
    paid = payments(spark, [("C9", "P1", 1, D, B, "SETTLED")])
    for i in range(3):
        _land(decisions(spark, [(f"C{i}", "P1", 1, "APPROVED", ts(2025, 11, 27, 9))]), f"{scratch}/decisions")
    out = run_readiness_stream(spark, f"{scratch}/decisions", paid, f"{scratch}/pending", f"{scratch}/ckpt")
    assert [r.pending_count for r in out.collect()] == [3]
    assert [p.name for p in Path(f"{scratch}/ckpt/commits").glob("[0-9]*")] == ["0"]


def _landing_sets(spark):
    conf = [(CONF.format(0), ts(2025, 11, 28, 9), [("C1", dt.date(2025, 11, 28)), ("C2", None)]),
            (CONF.format(1), ts(2025, 11, 28, 12), [("C1", dt.date(2025, 11, 29)), (None, None)]),
            (CONF.format(0), ts(2025, 11, 30), [("C1", dt.date(2025, 11, 28)), ("C2", None)])]
    rej = [(REJ.format(0), ts(2025, 11, 28, 10), [("C2", "REJ-82"), ("C3", None)]),
           (REJ.format(1), ts(2025, 11, 28, 11), [])]
    return [("s", r) for r in conf] + [("r", r) for r in rej]


def test_any_arrival_order_gives_the_batch_result(spark, scratch):
    files = _landing_sets(spark)
    orders = [list(range(len(files))), list(reversed(range(len(files)))), [3, 1, 4, 0, 2]]
    results = []
    for n, order in enumerate(orders):
        root = f"{scratch}/order{n}"
        paid, path, runs = _setup(spark, root)
        conf_dir, rej_dir = f"{root}/in/confirmations", f"{root}/in/rejections"
        for i in order:
            kind, row = files[i]
            if kind == "s":
                _land(settlement_files(spark, [row]), conf_dir)
            else:
                _land(rejection_files(spark, [row]), rej_dir)
        run_response_stream(spark, conf_dir, rej_dir, runs, path, f"{root}/state")
        results.append(_state(spark, path))
    conf = src.confirmation_entries(ops.first_deliveries(
        settlement_files(spark, [r for k, r in files if k == "s"])))
    rej = src.rejection_entries(ops.first_deliveries(rejection_files(spark, [r for k, r in files if k == "r"])))
    paid, _, _ = _setup(spark, f"{scratch}/batch")
    batch = {r.claim_id: (r.payment_status, r.settlement_date, r.rejection_reason)
             for r in ops.apply_responses(paid, conf, rej, D, B).collect()}
    assert all(result == batch for result in results)
    assert batch["C1"] == ("SETTLED", dt.date(2025, 11, 29), None)
    assert batch["C2"] == ("REJECTED", None, "REJ-82")
    assert batch["C3"] == ("REJECTED", None, "UNKNOWN")


def test_landed_json_documents_stream_and_resume(spark, scratch):
    import json
    import time as _time
    from claimflow.streaming.responses import run_landed_document_stream

    def land(relative, doc):
        path = f"{scratch}/landing/{relative}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            json.dump(doc, fh)
        _time.sleep(0.05)

    _, path, runs = _setup(spark, scratch)
    # Made-up processor response documents.
    land("rejections/2025-11-27/ACH_20251127_REJECT_00000.json",
         {"rejected_claims": [{"claim_id": "C1", "rejection_code": "REJ-77"}]})
    land("confirmations/2025-11-27/ACH_20251127_CONFIRM_00000.json",
         {"settled_claims": [{"claim_id": "C1", "settlement_date": "2025-11-28"},
                             {"claim_id": "C2", "settlement_date": "2025-11-28"}]})
    state = f"{scratch}/state"
    run_landed_document_stream(spark, f"{scratch}/landing", runs, path, state)
    got = _state(spark, path)
    assert got["C1"] == ("REJECTED", dt.date(2025, 11, 28), "REJ-77")
    assert got["C2"] == ("SETTLED", dt.date(2025, 11, 28), None)
    land("rejections/2025-11-27/ACH_20251127_REJECT_00001.json", {"rejected_claims": [{"claim_id": "C3"}]})
    run_landed_document_stream(spark, f"{scratch}/landing", runs, path, state)
    got = _state(spark, path)
    assert got["C3"] == ("REJECTED", None, "UNKNOWN") and got["C2"][0] == "SETTLED"


def test_each_intermediate_state_equals_the_batch_over_files_landed_so_far(spark, scratch):
    files = sorted(_landing_sets(spark), key=lambda f: f[1][1])
    paid, path, runs = _setup(spark, f"{scratch}/stream")
    conf_dir, rej_dir, state = f"{scratch}/in/confirmations", f"{scratch}/in/rejections", f"{scratch}/state"
    # Landing folders exist before the first file arrives.
    os.makedirs(conf_dir)
    os.makedirs(rej_dir)
    for k, (kind, row) in enumerate(files, start=1):
        if kind == "s":
            _land(settlement_files(spark, [row]), conf_dir)
        else:
            _land(rejection_files(spark, [row]), rej_dir)
        run_response_stream(spark, conf_dir, rej_dir, runs, path, state)
        landed = files[:k]
        conf = src.confirmation_entries(ops.first_deliveries(
            settlement_files(spark, [r for t, r in landed if t == "s"])))
        rej = src.rejection_entries(ops.first_deliveries(rejection_files(spark, [r for t, r in landed if t == "r"])))
        batch = {r.claim_id: (r.payment_status, r.settlement_date, r.rejection_reason)
                 for r in ops.apply_responses(paid, conf, rej, D, B).collect()}
        assert _state(spark, path) == batch, f"after {k} files"


def test_many_files_of_one_date_rewrite_its_payments_once(spark, scratch, monkeypatch):
    _, path, runs = _setup(spark, scratch)
    conf_dir, rej_dir = f"{scratch}/in/confirmations", f"{scratch}/in/rejections"
    files = [(CONF.format(i), ts(2025, 11, 28), [(f"C{i % 3 + 1}", dt.date(2025, 11, 28))]) for i in range(50)]
    settlement_files(spark, files).repartition(50).write.parquet(conf_dir)
    _land(rejection_files(spark, [(REJ.format(0), ts(2025, 11, 28), [("C3", "REJ-77")])]), rej_dir)
    swaps, swap = [], response_stream.swap_partitions
    monkeypatch.setattr(response_stream, "swap_partitions", lambda *args: swaps.append(swap(*args)))
    run_response_stream(spark, conf_dir, rej_dir, runs, path, f"{scratch}/state")
    assert len(swaps) == 1
    assert {k: v[0] for k, v in _state(spark, path).items()} == {"C1": "SETTLED", "C2": "SETTLED", "C3": "REJECTED"}


def test_a_stop_during_a_partition_swap_loses_no_payment(spark, scratch, monkeypatch):
    paid, path, _ = _setup(spark, scratch)

    def stopped(df, path, partition_by):
        shutil.rmtree(f"{path}/payment_batch_date={D}")  # the old files go before the new ones are in place
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "overwrite_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            tables.swap_partitions(read_table(spark, path, schemas.PAYMENTS), path, ["payment_batch_date"], schemas.PAYMENTS)
    for _ in range(2):
        tables.finish_swaps(spark, path, ["payment_batch_date"], schemas.PAYMENTS)
        assert set(_state(spark, path)) == {"C1", "C2", "C3"}
