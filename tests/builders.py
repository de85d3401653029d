"""Small tables built in tests, with the declared schemas.

All identifiers, amounts and bank details here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimflow import schemas

UTC = dt.timezone.utc


def ts(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def decisions(spark, rows):
    """rows: (claim_id, provider_npi, amount, decision, adjudicated_at[, member_id, network])."""
    full = []
    for r in rows:
        claim, npi, amount, decision, at = r[:5]
        member = r[5] if len(r) > 5 else "M1"
        network = r[6] if len(r) > 6 else "IN"
        full.append((claim, member, npi, None if amount is None else Decimal(str(amount)), decision, network, at))
    return spark.createDataFrame(full, schemas.ADJUDICATIONS)


def bank(spark, rows):
    return spark.createDataFrame(rows, schemas.PROVIDER_BANK)


def payments(spark, rows):
    """rows: (claim_id, provider_npi, amount, batch_date, batch_id, status[, settlement_date, reason])."""
    full = []
    for r in rows:
        claim, npi, amount, day, batch, status = r[:6]
        settled = r[6] if len(r) > 6 else None
        reason = r[7] if len(r) > 7 else None
        value = None if amount is None else Decimal(str(amount))
        full.append((claim, "M1", npi, value, "APPROVED", day, batch, status, settled, reason))
    return spark.createDataFrame(full, schemas.PAYMENTS)


def no_payments(spark):
    return spark.createDataFrame([], schemas.PAYMENTS)


def settlement_files(spark, rows):
    """rows: (file_name, landed_at, [(claim_id, settlement_date), ...] or None)."""
    return spark.createDataFrame(rows, schemas.SETTLEMENT_FILES)


def rejection_files(spark, rows):
    return spark.createDataFrame(rows, schemas.REJECTION_FILES)


def batch_runs(spark, rows):
    return spark.createDataFrame(rows, schemas.BATCH_RUNS)
