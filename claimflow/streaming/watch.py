"""Watching for the processor's answer to every submitted payment file.

Payment runs and response files are read as one stream. A batch without a confirmation when its deadline
has passed raises an alert, and a confirmation that lands later withdraws it. The clock is the latest time
that the stream has seen, so a replay or a backlog gives the same alerts as live data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import names
from claimflow.operators import monitoring
from claimflow.operators import responses as ops
from claimflow.plans.responses import RESPONSES_STREAM_SQL
from claimflow.session import new_run_dir
from claimflow.sinks.tables import exists, overwrite_partitions
from claimflow.sources.tables import Source, Tables, read_stream
from claimflow.streaming.responses import received_entries, received_files, record_files, response_file_stream

WAIT = dt.timedelta(hours=12)

# Expected rows at the end of all streams (DuckDB dialect, views named after the tables).
RESPONSE_WATCH_SQL = f"""
WITH answers AS (SELECT CAST(split_part(file_name, '/', 2) AS DATE) AS batch_date, min(landed_at) AS answered_at FROM settlement_files GROUP BY 1),
unanswered AS (SELECT ach_batch_id, count(*) AS n, sum(final_payment_amount_usd) AS usd FROM ({RESPONSES_STREAM_SQL}) WHERE payment_status = 'SUBMITTED' GROUP BY 1)
SELECT run_id, batch_date, file_submitted_at + INTERVAL 12 HOUR AS deadline_at, answered_at,
  answered_at IS NULL OR answered_at > file_submitted_at + INTERVAL 12 HOUR AS overdue, coalesce(n, 0) AS unanswered_count,
  CAST(coalesce(usd, 0) AS DECIMAL(28,2)) AS unanswered_amount_usd
FROM batch_runs LEFT JOIN answers USING (batch_date)
LEFT JOIN unanswered ON ach_batch_id = 'ACH_' || strftime(batch_date, '%Y%m%d') || '_' || run_id[1:8] WHERE file_submitted_at IS NOT NULL
"""
RUNS_SCHEMA = ("run_id string, run_type string, started_at timestamp, file_submitted_at timestamp, state string, "
               "batch_date date, micro_batch long")
ALERTS_SCHEMA = "run_id string, deadline_at timestamp, raised boolean, clock timestamp, micro_batch long"


def deadlines(runs: DataFrame, received: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """Every submitted file's run with its deadline and the first landing of a confirmation of its date."""
    answers = received.filter("kind = 'SETTLEMENT'").groupBy("batch_date").agg(F.min("landed_at").alias("answered_at"))
    return runs.filter("file_submitted_at IS NOT NULL").join(answers, "batch_date", "left").select(
        "run_id", "batch_date", (F.col("file_submitted_at") + F.lit(wait)).alias("deadline_at"), "answered_at")


def still_unanswered(payments: DataFrame, runs: DataFrame, received: DataFrame) -> DataFrame:
    """Per batch id: payments that no response has settled or rejected, and their amount."""
    conf, rej = received_entries(received, monitoring.first_successful_runs(runs))
    open_payments = ops.apply_keyed_responses(payments.filter("payment_status = 'SUBMITTED'"), conf, rej).filter("payment_status = 'SUBMITTED'")
    return open_payments.groupBy("ach_batch_id").agg(F.count(F.lit(1)).alias("n"), F.sum("final_payment_amount_usd").alias("usd"))


class Watch:
    """``foreachBatch`` function that keeps runs, response files and the alerts that follow from them.

    What a micro-batch writes bears its number and depends on earlier ones only, so a replay after a stop
    writes the same again instead of repeating an alert.
    """

    def __init__(self, state_dir: str, wait: dt.timedelta = WAIT):
        self.runs_path, self.received_path, self.alerts_path = (f"{state_dir}/{name}" for name in ("runs", "received", "alerts"))
        self.wait = wait

    def runs(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.runs_path, RUNS_SCHEMA)

    def received(self, spark: SparkSession) -> DataFrame:
        found = received_files(spark, self.received_path) if exists(spark, self.received_path) else None
        return found if found is not None else spark.createDataFrame([], "file_name string, landed_at timestamp, kind string, batch_date date, "
                                                                     "settled_claims array<struct<claim_id:string,settlement_date:date>>, "
                                                                     "rejected_claims array<struct<claim_id:string,rejection_code:string>>, micro_batch long")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Every alert raised (``raised`` true) or withdrawn (false), with the clock at that time."""
        return _read(spark, self.alerts_path, ALERTS_SCHEMA)

    def __call__(self, rows: DataFrame, micro_batch: int) -> None:
        spark, rows = rows.sparkSession, rows.persist()  # read by several steps
        number = F.lit(micro_batch).cast("long").alias("micro_batch")
        record_files(rows.filter("kind != 'RUN'"), micro_batch, self.received_path)
        new_runs = rows.filter("kind = 'RUN'").select("run_id", "run_type", "started_at", "file_submitted_at", "state", F.col("run_date").alias("batch_date"), number)
        overwrite_partitions(new_runs, self.runs_path, ["micro_batch"])
        rows.unpersist()
        runs, received = self.runs(spark), self.received(spark)
        micros = runs.select(F.col("file_submitted_at").alias("at")).union(received.select("landed_at")).agg(F.max(F.unix_micros("at"))).first()[0]
        clock = F.timestamp_micros(F.lit(micros).cast("long"))
        earlier = (self.alerts(spark).filter(F.col("micro_batch") < micro_batch).groupBy("run_id")
                   .agg(F.max_by("raised", "micro_batch").alias("was_raised")))
        # One row per run, so all of this is bounded by the calendar.
        overdue = F.col("answered_at").isNull() & (F.col("deadline_at") < clock)
        now = (deadlines(runs, received, self.wait).join(earlier, "run_id", "left")
               .select("run_id", "deadline_at", overdue.alias("raised"), clock.alias("clock"), number, F.coalesce("was_raised", F.lit(False)).alias("was_raised")))
        overwrite_partitions(now.filter("raised != was_raised").drop("was_raised"), self.alerts_path, ["micro_batch"])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def run_watch(spark: SparkSession, runs_path: str, settlement_path: str, rejection_path: str, state_dir: str,
              wait: dt.timedelta = WAIT, max_files_per_trigger: int | None = None) -> Watch:
    """Take in every run and response file available now, then stop; a later run with the same
    ``state_dir`` goes on from there."""
    runs = read_stream(spark, runs_path, schemas.BATCH_RUNS, max_files_per_trigger).withColumnRenamed("batch_date", "run_date")
    rows = response_file_stream(spark, settlement_path, rejection_path, max_files_per_trigger).unionByName(
        runs.withColumn("kind", F.lit("RUN")), allowMissingColumns=True)
    watch = Watch(state_dir, wait)
    query = (rows.writeStream.foreachBatch(watch).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return watch


def response_watch_stream(spark: SparkSession, tables_dir: str | Source, wait: dt.timedelta = WAIT, state_dir: str | None = None) -> DataFrame:
    """Every submitted file with its deadline, first answer and the money still unanswered, at the end of all streams."""
    t = Tables(spark, tables_dir)
    watch = run_watch(spark, t.path("batch_runs"), t.path("settlement_files"), t.path("rejection_files"),
                      state_dir or new_run_dir(spark, "response-watch"), wait)
    runs, received = watch.runs(spark), watch.received(spark)
    late = F.col("answered_at").isNull() | (F.col("answered_at") > F.col("deadline_at"))
    batches = deadlines(runs, received, wait).withColumn("ach_batch_id", names.batch_id(F.col("batch_date"), F.col("run_id")))
    return batches.join(still_unanswered(t.payments, runs, received), "ach_batch_id", "left").select(
        "run_id", "batch_date", "deadline_at", "answered_at", late.alias("overdue"), F.coalesce("n", F.lit(0)).alias("unanswered_count"),
        F.coalesce("usd", F.lit(0)).cast("decimal(28,2)").alias("unanswered_amount_usd"))
