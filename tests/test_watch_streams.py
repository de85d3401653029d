"""Streams that keep the variance report and the watch over unanswered batches current."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.operators import reconciliation as recon_ops
from claimflow.plans import reconciliation as recon_plans
from claimflow.plans.disbursement import read_payments
from claimflow.sources.ledger import ledger_lines
from claimflow.sources.tables import Source, Tables
from claimflow.streaming import reconciliation, watch
from tests.builders import batch_runs, settlement_files, ts
from tests.conftest import assert_same_rows, rows_of


def test_final_report_and_watch_match_expected_sql(spark, sf001):
    assert_same_rows(reconciliation.reconciliation_stream(spark, sf001), reconciliation.RECONCILIATION_STREAM_SQL, sf001)
    assert_same_rows(watch.response_watch_stream(spark, sf001), watch.RESPONSE_WATCH_SQL, sf001)


@pytest.mark.parametrize("order", [1, -1])
def test_the_report_is_current_after_every_landing_in_any_order(spark, sf0001, scratch, order):
    t = Tables(spark, sf0001)
    landing = {name: f"{scratch}/landing/{name}.parquet" for name in ("ledger_pages", "settlement_files", "rejection_files")}
    for name, path in landing.items():
        t.read(name).limit(0).write.parquet(path)
    source, pages = Source(sf0001, paths=landing), t.ledger_pages
    steps = [("ledger_pages", pages.filter("page_id % 2 = 0")), ("settlement_files", t.settlement_files), ("rejection_files", t.rejection_files),
             ("ledger_pages", pages)][::order]  # half of the pages are delivered twice
    landed = pages.limit(0)
    for name, rows in steps:
        rows.write.mode("append").parquet(landing[name])
        landed = landed.union(rows).dropDuplicates(["page_id"]) if name == "ledger_pages" else landed
        got = reconciliation.reconciliation_stream(spark, source, store_dir=f"{scratch}/store")
        want = recon_ops.reconcile_all_dates(read_payments(spark, f"{scratch}/store/payments"), ledger_lines(landed))
        assert rows_of(got.collect()) == rows_of(want.select(got.columns).collect())
    again = reconciliation.reconciliation_stream(spark, source, store_dir=f"{scratch}/store")
    assert rows_of(again.collect()) == rows_of(got.collect())
    after = recon_plans.reconciliation_all_dates(spark, Source(sf0001, paths={"payments": f"{scratch}/store/payments"}))
    assert rows_of(after.select(got.columns).collect()) == rows_of(got.collect())


def test_an_alert_is_raised_once_and_withdrawn_by_a_late_answer(spark, scratch):
    day = dt.date(2025, 11, 3)
    runs = batch_runs(spark, [("scheduled__a", day, "scheduled", ts(2025, 11, 3, 14), ts(2025, 11, 3, 15), "success"),
                              ("scheduled__b", day + dt.timedelta(1), "scheduled", ts(2025, 11, 4, 14), ts(2025, 11, 4, 15), "success")])
    answer = [(f"confirmations/2025-11-0{d}/ACH_2025110{d}_CONFIRM_0.json", at, []) for d, at in ((3, ts(2025, 11, 4, 20)), (4, ts(2025, 11, 4, 16)))]
    paths = [f"{scratch}/{name}" for name in ("runs", "settled", "rejected")]
    settlement_files(spark, answer[:0]).write.parquet(paths[1])
    spark.createDataFrame([], "file_name string, landed_at timestamp, rejected_claims array<struct<claim_id:string,rejection_code:string>>").write.parquet(paths[2])

    def alerts():
        found = watch.run_watch(spark, *paths, f"{scratch}/state").alerts(spark)
        return [(r.run_id, r.raised) for r in found.orderBy("micro_batch", "run_id").collect()]

    runs.limit(1).write.parquet(paths[0])
    assert alerts() == []
    runs.filter(F.col("run_id") == "scheduled__b").write.mode("append").parquet(paths[0])  # the clock passes the first deadline
    assert alerts() == [("scheduled__a", True)] == alerts()
    settlement_files(spark, answer[1:]).write.mode("append").parquet(paths[1])
    assert alerts() == [("scheduled__a", True)]
    settlement_files(spark, answer[:1]).write.mode("append").parquet(paths[1])
    assert alerts() == [("scheduled__a", True), ("scheduled__a", False)] == alerts()
