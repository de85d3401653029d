"""Physical plans: no Python UDFs, no cartesian products, filters pushed into the scans."""

from __future__ import annotations

import pytest

from claimflow.plans import claims, disbursement, fact, reconciliation, responses
from tests.test_expected_sql import PAIRS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE = [q for q, _ in PAIRS if q not in (disbursement.ach_file_write, disbursement.payments_insert_new,
                                         disbursement.daily_payment_batch, responses.processor_response_apply)
        and q.__module__.startswith("claimflow.plans")]


@pytest.mark.parametrize("query", PURE, ids=[q.__name__ for q in PURE])
def test_no_python_udf_or_cartesian_product(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not [name for name in FORBIDDEN if name in plan], plan


def test_unpaid_is_an_anti_join_and_filters_reach_the_scan(spark, sf0001):
    df = claims.payable_claims(spark, sf0001)
    df.explain()
    plan = _plan(df)
    assert "LeftAnti" in plan
    scan = [line for line in plan.splitlines() if "adjudications" in line and "PushedFilters" in line][0]
    assert "adjudicated_at" in scan and "adjudication_decision" in scan


def test_scans_read_only_the_columns_used(spark, sf0001):
    plan = _plan(claims.claims_readiness_check(spark, sf0001))
    scan = [line for line in plan.splitlines() if "adjudications" in line and "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "member_id" not in read_schema and "final_payment_amount_usd" not in read_schema
    payments_scan = [line for line in plan.splitlines() if "payments.parquet" in line and "ReadSchema" in line][0]
    assert "ReadSchema: struct<claim_id:string>" in payments_scan


def test_partition_filters_reach_a_date_partitioned_table(spark, sf0001, scratch):
    from claimflow.sinks.tables import write_table
    from claimflow.sources.tables import read_table
    from claimflow import schemas
    from claimflow.operators import reconciliation as ops
    import datetime as dt
    path = f"{scratch}/payments"
    write_table(fact.Tables(spark, sf0001).payments, path, ["payment_batch_date"])
    df = ops.batch_payments(read_table(spark, path, schemas.PAYMENTS), dt.date(2025, 11, 27))
    assert "PartitionFilters: [isnotnull(payment_batch_date" in _plan(df)


def test_newest_decision_window_reuses_the_claim_partitioning(spark, sf0001):
    plan = _plan(claims.latest_decision(spark, sf0001))
    # One shuffle per side of the anti join on claim_id feeds the window; no further claim_id shuffle.
    assert plan.count("hashpartitioning(claim_id") <= 2


def test_all_dates_reconciliation_is_one_outer_join(spark, sf0001):
    plan = _plan(reconciliation.reconciliation_all_dates(spark, sf0001))
    assert plan.count("FullOuter") == 1


def test_settled_reconciliation_is_one_outer_join(spark, sf0001):
    plan = _plan(reconciliation.settled_reconciliation(spark, sf0001))
    assert plan.count("FullOuter") == 1
