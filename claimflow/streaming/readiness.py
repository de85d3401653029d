"""Claim readiness as decisions stream in, replacing the polling readiness check.

Decisions are read as a stream with a declared schema; the payments table is static. The stream
keeps, per UTC decision date, the number of payable decision rows of claims without any payment.
Counts live in the streaming aggregation state (in the checkpoint), and each micro-batch rewrites
only the dates it changed, so a restart resumes without counting a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.calendar import utc_date
from claimflow.operators.claims import is_payable, unpaid
from claimflow.session import new_run_dir
from claimflow.sinks.tables import overwrite_partitions
from claimflow.sources.tables import Tables, read_stream, read_table

# Expected-result SQL: the final counts over the whole decision stream.
READINESS_STREAM_SQL = (
    "SELECT CAST(adjudicated_at AS DATE) AS batch_date, count(*) AS pending_count FROM adjudications "
    "WHERE adjudication_decision IN ('APPROVED', 'PARTIAL') AND adjudicated_at IS NOT NULL "
    "AND claim_id NOT IN (SELECT claim_id FROM payments) GROUP BY 1")

READINESS_SCHEMA = "pending_count bigint, batch_date date"


def pending_by_date(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC date: payable decision rows (repeats and several per claim counting) of unpaid claims."""
    rows = decisions.filter(is_payable(F.col("adjudication_decision")) & F.col("adjudicated_at").isNotNull())
    return (unpaid(rows, payments).groupBy(utc_date(F.col("adjudicated_at")).alias("batch_date"))
            .agg(F.count(F.lit(1)).alias("pending_count")))


def run_readiness_stream(spark: SparkSession, adjudications_path: str, payments: DataFrame, output_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count everything available now, then stop; returns the per-date counts.

    Each micro-batch compares its decisions with all payments, so a backlog is taken as one;
    ``max_files_per_trigger`` bounds a very large one."""
    stream = read_stream(spark, adjudications_path, schemas.ADJUDICATIONS, max_files_per_trigger)

    def write_changed(counts: DataFrame, micro_batch: int) -> None:
        overwrite_partitions(counts.select("pending_count", "batch_date"), output_path, ["batch_date"])

    query = (pending_by_date(stream, payments).writeStream.outputMode("update").foreachBatch(write_changed)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, output_path, spark.createDataFrame([], READINESS_SCHEMA).schema).select(
        "batch_date", "pending_count")


def readiness_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-date pending counts over the whole decision stream."""
    t = Tables(spark, tables_dir)
    store = store_dir or new_run_dir(spark, "readiness")
    return run_readiness_stream(spark, t.path("adjudications"), t.payments, f"{store}/pending_by_date",
                                f"{store}/checkpoint")
