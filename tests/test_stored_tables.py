"""Stored tables that jobs keep current: the fact's refresh, interrupted swaps, named tables, a payment day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import fact as fact_ops
from claimflow.plans import claims, cycle, fact, reconciliation, responses, warehouse
from claimflow.sinks import tables as sinks
from claimflow.sinks.tables import write_table
from claimflow.sources.tables import Source, Tables, read_table
from tests.builders import ts
from tests.conftest import assert_same_rows, rows_of

D = dt.date(2025, 11, 27)
EARLIER, LATER = ts(2025, 11, 27, 6), ts(2025, 11, 29, 6)


def _rows(df, drop=()):
    return rows_of(df.drop(*drop).collect())


def test_refresh_rewrites_changed_payments_only_and_is_a_fixed_point(spark, sf0001, scratch):
    target = f"{scratch}/payment_fact"
    write_table(fact.build_fact(spark, sf0001, EARLIER), target, ["payment_batch_date"])
    responses.processor_response_apply(spark, sf0001, D, store_dir=scratch)
    after = Source(sf0001, paths={"payments": f"{scratch}/payments"})
    written = {p: sorted(s.getPath().getName() for s in _files(spark, f"{target}/payment_batch_date={p}"))
               for p in sinks.partition_values(spark, target, "payment_batch_date")}
    out = fact.refresh_fact(spark, fact.build_fact(spark, after, LATER), target)
    assert _rows(out, ["_loaded_at"]) == _rows(fact.build_fact(spark, after), ["_loaded_at"])
    before, now = (fact.build_fact(spark, s, EARLIER) for s in (sf0001, after))
    changed = {r.payment_id for r in fact_ops.changed_payments(before, now).collect()}
    assert changed and {r.payment_id for r in out.filter(F.col("_loaded_at") == F.lit(LATER)).collect()} == changed
    rewritten = {p for p, names in written.items() if names != sorted(s.getPath().getName() for s in _files(spark, f"{target}/payment_batch_date={p}"))}
    assert rewritten == {str(r[0]) for r in out.filter(F.col("_loaded_at") == F.lit(LATER)).select("payment_batch_date").distinct().collect()}
    first = _rows(out)
    again = fact.refresh_fact(spark, fact.build_fact(spark, after, ts(2025, 11, 30)), target)
    assert _rows(again) == first


def _files(spark, path):
    fs, folder = sinks.hadoop_fs(spark, path)
    return list(fs.listStatus(folder))


def test_changed_payments_count_repeats_and_treat_nulls_as_equal(spark):
    def facts(*rows):  # made-up fact rows: payment, ledger status
        full = [(p, "C", None, "P", Decimal(1), "APPROVED", D, "B", "SETTLED", None, None, status, None, None, EARLIER) for p, status in rows]
        return spark.createDataFrame(full, schemas.PAYMENT_FACT)

    before = facts(("same", None), ("twice", "A"), ("twice", "A"), ("gone", "A"), ("status", None))
    after = facts(("same", None), ("twice", "A"), ("new", "A"), ("status", "A"))
    got = {(r.payment_id, r.rows_after) for r in fact_ops.changed_payments(before, after).collect()}
    assert got == {("twice", 1), ("gone", 0), ("new", 1), ("status", 1)}


def test_comparing_facts_moves_each_row_once_and_sees_values_change_columns(spark):
    def fact_of(rejection, status):  # made up: the same text in another column
        row = ("p", "C", None, "P", Decimal(1), "APPROVED", D, "B", "SETTLED", None, rejection, status, None, None, EARLIER)
        return spark.createDataFrame([row], schemas.PAYMENT_FACT)

    changed = fact_ops.changed_payments(fact_of("A", None), fact_of(None, "A"))
    assert changed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r) for r in changed.collect()] == [("p", D, 1)]


def test_a_refresh_that_would_empty_a_date_fails_before_writing(spark, sf0001, scratch):
    full = fact.build_fact(spark, sf0001, EARLIER)
    write_table(full, f"{scratch}/fact", ["payment_batch_date"])
    with pytest.raises(RuntimeError, match="no rows are left for .*2025-11-26"):
        fact.refresh_fact(spark, full.filter(F.col("payment_batch_date") != F.lit(dt.date(2025, 11, 26))), f"{scratch}/fact")
    assert _rows(fact.read_fact(spark, f"{scratch}/fact")) == _rows(full)


@pytest.mark.parametrize("table", ["fact", "report"])
def test_a_stop_in_the_middle_of_a_swap_loses_no_row(spark, sf0001, scratch, monkeypatch, table):
    path, day = f"{scratch}/{table}", dt.date(2025, 11, 26)
    if table == "fact":
        rows = fact.build_fact(spark, sf0001, EARLIER)
        new = rows.filter((F.col("payment_batch_date") >= F.lit(day)) & F.col("claim_id").endswith("0"))
        column, update = "payment_batch_date", lambda: fact.upsert_store(spark, path, new)
        finish = lambda: fact.load_increment(spark, rows, path)
    else:
        payments, lines = reconciliation.reconciliation_inputs(spark, sf0001)
        rows = reconciliation.ops.reconcile_all_dates(payments, lines)
        new = rows.filter(F.col("payment_date") >= F.lit(day))
        column, update = "payment_date", lambda: reconciliation.replace_report_date(spark, path, new)
        finish = lambda: reconciliation.replace_report_date(spark, path, new.limit(0))
    write_table(rows, path, [column])

    def stopped(df, target, *args, **kwargs):
        # The old files of a date are gone and the new ones not yet there.
        fs, folder = sinks.hadoop_fs(spark, f"{target}/{column}={day}")
        fs.delete(folder, True)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "overwrite_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            update()
    assert _rows(finish()) == _rows(rows)


def test_named_tables_give_the_rows_of_files_and_publishing_again_replaces_them(spark, sf0001, scratch):
    assert_same_rows(warehouse.warehouse_tables(spark, sf0001, "claims_test"), warehouse.WAREHOUSE_TABLES_SQL, sf0001)
    assert_same_rows(warehouse.warehouse_tables(spark, sf0001, "claims_test"), warehouse.WAREHOUSE_TABLES_SQL, sf0001)
    named = Source(schema="claims_test")
    assert _rows(claims.payable_claims(spark, named)) == _rows(claims.payable_claims(spark, sf0001))
    assert _rows(fact.payment_fact_load(spark, named, scratch), ["_loaded_at"]) == _rows(fact.build_fact(spark, sf0001), ["_loaded_at"])
    for name in warehouse.PUBLISHED:
        assert dict(spark.table(f"claims_test.{name}").dtypes) == dict(Tables(spark, sf0001).read(name).dtypes)
    with pytest.raises(ValueError, match="read by name"):
        Tables(spark, named).path("payments")


def test_a_payment_day_keeps_every_cent_and_a_second_run_changes_nothing(spark, sf0001, scratch):
    out = cycle.daily_payment_cycle(spark, sf0001, D, store_dir=scratch)
    rows = _rows(out)
    stored = read_table(spark, f"{scratch}/payments", schemas.PAYMENTS)
    of_day = stored.filter(F.col("payment_batch_date") == F.lit(D))
    sums = {r.payment_status: r.total for r in of_day.groupBy("payment_status").agg(F.sum("final_payment_amount_usd").alias("total")).collect()}
    got = out.agg(*[F.sum(f"{s.lower()}_amount_usd") for s in ("SUBMITTED", "SETTLED", "REJECTED")], F.sum("claim_count")).first()
    assert list(got) == [sums.get(s, 0) for s in ("SUBMITTED", "SETTLED", "REJECTED")] + [of_day.count()]
    lines = reconciliation.ledger_claim_entries(spark, sf0001, D)
    assert out.agg(F.sum("ledger_amount_usd")).first()[0] == lines.agg(F.sum("debit_usd")).first()[0]
    summary = spark.read.parquet(f"{scratch}/finance_summary").collect()
    assert [(r.batch_date, r.claim_count) for r in summary] == [(D, of_day.count())]
    assert _rows(cycle.daily_payment_cycle(spark, sf0001, D, store_dir=scratch)) == rows


def test_command_line_runs_a_payment_day(sf0001, scratch, capsys):
    from claimflow.__main__ import main
    assert main(["payment-day", "--tables", sf0001, "--store", scratch, "--date", "2025-11-27"]) == 0
    assert "providers of the day" in capsys.readouterr().out


def test_a_late_submission_fails_the_day_before_anything_is_written(spark, sf0001, scratch):
    with pytest.raises(RuntimeError, match="cutoff"):
        cycle.daily_payment_cycle(spark, sf0001, dt.date(2025, 11, 19), store_dir=f"{scratch}/store")
    assert not sinks.exists(spark, f"{scratch}/store")
