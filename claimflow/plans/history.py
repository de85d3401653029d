"""Replaying the daily payment selection over a range of weekdays.

Starting with no payments, every weekday ``d`` pays the claims payable on ``d`` and those claims
are excluded afterwards. So a claim is paid on the first weekday in the range on which it has a
payable decision (exactly APPROVED or PARTIAL, UTC date on or before ``d``) of a provider with bank
details, and its row is what the day's selection would give: the newest such decision as of that
day, rounded half to even.

``replay_payment_history`` computes all days in one set-based plan: each candidate decision gets
the first weekday it could be paid, the claim's payment day is the smallest of those, and the row
is the newest candidate dated on or before that day. Both windows partition by claim id and share
one shuffle. ``replay_day_by_day`` runs the daily selection literally, recording each day before
selecting the next; it is the slow, literal version used to check the set-based plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow import schemas
from claimflow.functions.calendar import utc_date, weekday_index
from claimflow.functions.money import round_payment
from claimflow.operators import claims as claim_ops
from claimflow.operators.common import newest_per_key
from claimflow.plans import HISTORY_START, NEW_BATCH_DATE
from claimflow.session import new_run_dir
from claimflow.sinks.tables import append_rows, stage, write_table
from claimflow.sources.tables import Tables, read_table

# Expected-result SQL: every banked payable decision with the first weekday it could be paid; the claim is
# paid on the smallest such day with its newest decision dated on or before that day.
PAYMENT_HISTORY_REPLAY_SQL = (
    "WITH c AS (SELECT a.*, b.routing_number AS r, b.account_number AS acc, CAST(a.adjudicated_at AS DATE) AS day, "
    "greatest(CAST(a.adjudicated_at AS DATE), DATE '2025-09-01') AS g FROM adjudications a JOIN provider_bank b "
    "ON a.provider_npi = b.provider_npi WHERE a.adjudication_decision IN ('APPROVED', 'PARTIAL') "
    "AND a.adjudicated_at IS NOT NULL), e AS (SELECT *, CASE isodow(g) WHEN 6 THEN g + 2 WHEN 7 THEN g + 1 "
    "ELSE g END AS elig FROM c), f AS (SELECT *, min(elig) OVER (PARTITION BY claim_id) AS pay_day FROM e "
    "WHERE elig <= DATE '2025-11-28') SELECT claim_id, member_id, provider_npi, "
    "CAST(round_even(final_payment_amount_usd, 2) AS DECIMAL(18,2)) AS final_payment_amount_usd, "
    "adjudication_decision, pay_day AS payment_batch_date FROM f WHERE day <= pay_day QUALIFY row_number() OVER ("
    "PARTITION BY claim_id ORDER BY adjudicated_at DESC, provider_npi ASC NULLS FIRST, "
    "final_payment_amount_usd ASC NULLS FIRST, adjudication_decision ASC NULLS FIRST, network_status ASC NULLS FIRST, "
    "member_id ASC NULLS FIRST, r ASC NULLS FIRST, acc ASC NULLS FIRST) = 1")

HISTORY_COLUMNS = ["claim_id", "member_id", "provider_npi", "final_payment_amount_usd", "adjudication_decision",
                   "payment_batch_date"]
REPLAYED_SCHEMA = T.StructType([f for f in schemas.PAYMENTS.fields if f.name in HISTORY_COLUMNS])


def first_weekday_on_or_after(day: F.Column) -> F.Column:
    w = weekday_index(day)
    return F.when(w == 5, F.date_add(day, 2)).when(w == 6, F.date_add(day, 1)).otherwise(day)


def _chosen_rows(rows: DataFrame) -> DataFrame:
    amount = F.col("final_payment_amount_usd")
    return rows.select(
        "claim_id", "member_id", "provider_npi",
        F.when(amount.isNull(), F.raise_error(F.concat(F.lit("null payment amount for claim "), F.col("claim_id"))))
        .otherwise(round_payment(amount)).cast("decimal(18,2)").alias("final_payment_amount_usd"),
        "adjudication_decision", "payment_batch_date")


_TIE_BREAK = ["provider_npi", "final_payment_amount_usd", "adjudication_decision", "network_status", "member_id",
              "provider_routing_number", "provider_account_number"]


def newest_per_claim_day(cand: DataFrame) -> DataFrame:
    """Per claim and UTC day, the row the newest-decision order ranks first.

    A partial aggregation: map tasks combine rows before the shuffle, so a claim id holding a large
    share of all rows reaches the per-claim steps as at most one row per day. The key sorts like
    ``decision_order(with_bank=True)``: newest time first, then the tie-break columns ascending with
    nulls first (struct ordering puts null fields first).
    """
    key = F.struct((-F.unix_micros(F.col("adjudicated_at"))).alias("t"), *[F.col(c) for c in _TIE_BREAK])
    best = cand.groupBy("claim_id", "_day").agg(F.min_by(F.struct(*[F.col(c) for c in cand.columns]), key)
                                                .alias("_row"))
    return best.select("_row.*")


def replay_payment_history(adjudications: DataFrame, provider_bank: DataFrame, start: dt.date,
                           end: dt.date) -> DataFrame:
    """One row per claim paid in [start, end]: its payment day and the row paid that day."""
    payable = adjudications.filter(claim_ops.is_payable(F.col("adjudication_decision"))
                                   & F.col("adjudicated_at").isNotNull())
    cand = payable.join(claim_ops.first_bank_row(provider_bank), "provider_npi", "inner")
    cand = (cand.withColumn("_day", utc_date(F.col("adjudicated_at")))
            .withColumn("_eligible", first_weekday_on_or_after(F.greatest(F.col("_day"), F.lit(start))))
            .filter(F.col("_eligible") <= F.lit(end)))
    cand = newest_per_claim_day(cand)
    by_claim = Window.partitionBy("claim_id")
    cand = cand.withColumn("payment_batch_date", F.min("_eligible").over(by_claim))
    as_of_day = cand.filter(F.col("_day") <= F.col("payment_batch_date"))
    chosen = newest_per_key(as_of_day, "claim_id", claim_ops.decision_order(with_bank=True))
    return _chosen_rows(chosen)


def payment_history_replay(spark: SparkSession, tables_dir: str, start: dt.date = HISTORY_START,
                           end: dt.date = NEW_BATCH_DATE, store_dir: str | None = None) -> DataFrame:
    """When and how much each claim is paid when daily runs replay from ``start`` to ``end``.

    The replayed payments are recorded as a table partitioned by payment date (in ``store_dir``,
    or a fresh run folder) and returned read back.
    """
    t = Tables(spark, tables_dir)
    path = f"{(store_dir or new_run_dir(spark, 'history')).rstrip('/')}/replayed_payments"
    write_table(replay_payment_history(t.adjudications, t.provider_bank, start, end), path, ["payment_batch_date"])
    return read_table(spark, path, REPLAYED_SCHEMA)




def replay_day_by_day(spark: SparkSession, adjudications: DataFrame, provider_bank: DataFrame, start: dt.date,
                      end: dt.date, store_dir: str) -> DataFrame:
    """The literal replay: for each weekday, select against the payments so far and record them."""
    path = f"{store_dir.rstrip('/')}/history"
    spark.createDataFrame([], schemas.PAYMENTS).write.mode("errorifexists").parquet(path)
    day = start
    while day <= end:
        if day.weekday() < 5:
            paid = read_table(spark, path, schemas.PAYMENTS)
            claims = claim_ops.payable_claims(adjudications, provider_bank, paid, day)
            rows = stage(claims.select("claim_id", "member_id", "provider_npi", "final_payment_amount_usd",
                                       "adjudication_decision", F.lit(day).alias("payment_batch_date"),
                                       F.lit(f"ACH_{day:%Y%m%d}_replay__").alias("ach_batch_id"),
                                       F.lit("SUBMITTED").alias("payment_status"),
                                       F.lit(None).cast("date").alias("settlement_date"),
                                       F.lit(None).cast("string").alias("rejection_reason")),
                         f"{store_dir.rstrip('/')}/day-{day:%Y%m%d}", schemas.PAYMENTS)
            append_rows(rows, path)
        day += dt.timedelta(days=1)
    return read_table(spark, path, schemas.PAYMENTS).select(*HISTORY_COLUMNS)
