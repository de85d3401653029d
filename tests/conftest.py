"""Shared fixtures: one local session, the test table folders, and a SQL comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["adjudications", "provider_bank", "payments", "gl_reconciliation", "settlement_files",
          "rejection_files", "ledger_pages", "batch_runs"]


@pytest.fixture(scope="session")
def spark():
    from claimflow.session import build_session
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("s", tuple(norm(x) for x in v.values()))
    return ("v", v)


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck_rows(tables_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, tables_dir: str):
    got, want = rows_of(df.collect()), rows_of(duck_rows(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    assert got == want
