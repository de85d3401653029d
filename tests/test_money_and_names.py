"""Rounding, cents, keys, batch names and calendar expressions on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.functions.calendar import business_days_after, eastern_wall_clock, next_business_day, utc_date
from claimflow.functions.keys import payment_id
from claimflow.functions.money import round_half_up, round_payment, to_cents
from claimflow.functions.names import batch_id
from tests.builders import ts


def _one_col(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_round_half_to_even(spark):
    df = _one_col(spark, [Decimal("2.665"), Decimal("2.675"), Decimal("-2.665"), Decimal("2.665001"), None],
                  "decimal(18,6)")
    got = [r[0] for r in df.select(round_payment(F.col("x"))).collect()]
    assert got == [Decimal("2.66"), Decimal("2.68"), Decimal("-2.66"), Decimal("2.67"), None]


def test_half_up_differs_only_on_even_halves(spark):
    df = _one_col(spark, [Decimal("2.665"), Decimal("-0.125"), Decimal("2.675")], "decimal(18,6)")
    rows = df.select(round_payment(F.col("x")), round_half_up(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [(Decimal("2.66"), Decimal("2.67")), (Decimal("-0.12"), Decimal("-0.13")),
                                        (Decimal("2.68"), Decimal("2.68"))]


def test_cents_truncate_toward_zero(spark):
    df = _one_col(spark, [Decimal("0.29"), Decimal("1.019"), Decimal("-1.019")], "decimal(28,6)")
    assert [r[0] for r in df.select(to_cents(F.col("x"))).collect()] == [29, 101, -101]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=6,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_rounding_equals_python_half_even(spark, values):
    df = _one_col(spark, values, "decimal(18,6)")
    got = [r[0] for r in df.select(round_payment(F.col("x"))).collect()]
    assert got == [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for v in values]


def test_payment_id_is_md5_of_claim_and_date(spark):
    df = spark.createDataFrame([("C1", dt.date(2024, 3, 15))], "c string, d date")
    assert df.select(payment_id(F.col("c"), F.col("d"))).first()[0] == "6fe91e605f07c46cb5da54d8585aae2c"


def test_batch_id_uses_first_eight_characters_of_run(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15), "scheduled__2024"), (dt.date(2024, 3, 15), "manual__x")],
                               "d date, r string")
    assert [r[0] for r in df.select(batch_id(F.col("d"), F.col("r"))).collect()] == [
        "ACH_20240315_schedule", "ACH_20240315_manual__"]


def test_eastern_clock_follows_daylight_saving(spark):
    df = spark.createDataFrame([(ts(2024, 1, 10, 21, 59, 59),), (ts(2024, 1, 10, 22),), (ts(2024, 7, 10, 21),)],
                               "t timestamp")
    hours = [r[0] for r in df.select(F.hour(eastern_wall_clock(F.col("t")))).collect()]
    assert hours == [16, 17, 17]


def test_utc_date_of_timestamps(spark):
    df = spark.createDataFrame([(ts(2025, 11, 28, 23, 59, 59),), (ts(2025, 11, 29),)], "t timestamp")
    assert [r[0] for r in df.select(utc_date(F.col("t"))).collect()] == [dt.date(2025, 11, 28), dt.date(2025, 11, 29)]


def _python_business_days(start, end):
    n, day = 0, start
    while day < end:
        day += dt.timedelta(days=1)
        n += day.weekday() < 5
    return n


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2024, 1, 1), dt.date(2026, 12, 31)), st.integers(-5, 40)),
                min_size=1, max_size=40))
def test_business_days_match_a_day_by_day_count(spark, pairs):
    rows = [(s, s + dt.timedelta(days=k)) for s, k in pairs]
    df = spark.createDataFrame(rows, "s date, e date")
    got = [r[0] for r in df.select(business_days_after(F.col("s"), F.col("e"))).collect()]
    assert got == [_python_business_days(s, e) for s, e in rows]


def test_next_business_day_skips_weekends(spark):
    days = [dt.date(2025, 11, 27), dt.date(2025, 11, 28), dt.date(2025, 11, 29), dt.date(2025, 11, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(next_business_day(F.col("d"))).collect()] == [
        dt.date(2025, 11, 28), dt.date(2025, 12, 1), dt.date(2025, 12, 1), dt.date(2025, 12, 1)]
