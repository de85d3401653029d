"""Applying processor response files as they land.

Settlement and rejection file rows are read as one stream (a union of two file sources with
declared schemas). Each micro-batch:

1. records its file rows under ``received/``, partitioned by batch date and micro-batch id, so a
   replayed micro-batch overwrites exactly what it wrote before;
2. for the batch dates it touched, re-derives the entries from *all* files received so far for
   those dates (first delivery of each file, last entry per claim, settlements before rejections)
   and applies them to the payments of each date's batch id;
3. rewrites only the payments partitions holding those batches.

Step 2 makes the result independent of arrival order: a rejection that lands before its
confirmation still wins, because every pass applies settlements first. Re-applying the same
entries gives the same rows, so a restart from the checkpoint neither loses nor double-applies a
file. No keyed streaming state is needed; the received files are the state, on shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import monitoring
from claimflow.operators import responses as ops
from claimflow.plans.disbursement import PAYMENTS_PARTITION, payments_store, read_payments
from claimflow.session import new_run_dir
from claimflow.sinks.tables import discard, finish_swaps, overwrite_partitions, stage, swap_partitions
from claimflow.sources import responses as src
from claimflow.sources.tables import Tables, limited, read_stream

RECEIVED_SCHEMA = "file_name string, landed_at timestamp, " \
                  "settled_claims array<struct<claim_id:string,settlement_date:date>>, " \
                  "rejected_claims array<struct<claim_id:string,rejection_code:string>>, " \
                  "kind string, batch_date date, micro_batch bigint"


def response_file_stream(spark: SparkSession, settlement_path: str, rejection_path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Both response file sources as one stream of file rows with a ``kind`` column."""
    settled = (read_stream(spark, settlement_path, schemas.SETTLEMENT_FILES, max_files_per_trigger)
               .withColumn("kind", F.lit("SETTLEMENT")))
    rejected = (read_stream(spark, rejection_path, schemas.REJECTION_FILES, max_files_per_trigger)
                .withColumn("kind", F.lit("REJECTION")))
    return settled.unionByName(rejected, allowMissingColumns=True)


def landed_document_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON response documents under ``<root>/confirmations/<date>/`` and ``<root>/rejections/<date>/``
    as one stream of file rows; the file's path below the root is its name and its modification
    time its landing time. Malformed JSON fails the micro-batch.
    """
    root = landing_root.rstrip("/")

    def one(folder: str, document, kind: str) -> DataFrame:
        reader = spark.readStream.schema(document).option("multiLine", "true").option("mode", "FAILFAST")
        docs = limited(reader, max_files_per_trigger).json(f"{root}/{folder}/*/*.json")
        name = F.regexp_extract(F.col("_metadata.file_path"), rf"({folder}/[^/]+/[^/]+)$", 1)
        return docs.select(name.alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
                           *document.fieldNames(), F.lit(kind).alias("kind"))

    return one("confirmations", schemas.CONFIRMATION_DOCUMENT, "SETTLEMENT").unionByName(
        one("rejections", schemas.REJECTION_DOCUMENT, "REJECTION"), allowMissingColumns=True)


def record_files(files: DataFrame, micro_batch: int, received_path: str) -> list[dt.date]:
    """Keep the file rows of a micro-batch, replacing what an earlier try of it wrote; returns their batch dates."""
    rows = (files.withColumn("batch_date", src.folder_date(F.col("file_name")))
            .withColumn("micro_batch", F.lit(micro_batch).cast("long")))
    rows = rows.select("file_name", "landed_at", "settled_claims", "rejected_claims", "kind", "batch_date", "micro_batch")
    overwrite_partitions(rows, received_path, ["batch_date", "micro_batch"])
    return [r[0] for r in rows.select("batch_date").distinct().collect() if r[0] is not None]


def received_files(spark: SparkSession, received_path: str) -> DataFrame:
    """All file rows recorded so far, of any batch date."""
    return spark.read.schema(RECEIVED_SCHEMA).parquet(received_path)


def received_entries(received: DataFrame, batch_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settled and rejected claims of the first delivery of each file, with the batch id that their date
    applies to; dates without a successful run drop out."""
    firsts = ops.first_deliveries(received.drop("batch_date", "micro_batch"))
    return (src.confirmation_entries(firsts.filter(F.col("kind") == "SETTLEMENT")).join(batch_ids, "batch_date", "inner"),
            src.rejection_entries(firsts.filter(F.col("kind") == "REJECTION")).join(batch_ids, "batch_date", "inner"))


class ResponseApplier:
    """``foreachBatch`` function applying each micro-batch of response files to stored payments."""

    def __init__(self, payments_path: str, received_path: str, batch_ids: DataFrame):
        self.payments_path = payments_path
        self.received_path = received_path
        self.batch_ids = batch_ids

    def __call__(self, files: DataFrame, micro_batch: int) -> list[dt.date]:
        """Returns the dates whose payments were written again."""
        spark = files.sparkSession
        touched = record_files(files, micro_batch, self.received_path)
        if not touched:
            return []
        received = received_files(spark, self.received_path).filter(F.col("batch_date").isin(touched))
        conf, rej = received_entries(received, self.batch_ids)
        payments = read_payments(spark, self.payments_path)
        ids = self.batch_ids.filter(F.col("batch_date").isin(touched)).select("ach_batch_id")
        # Bounded by the calendar, and given as values they keep other partitions from being read.
        dates = [r[0] for r in payments.join(F.broadcast(ids), "ach_batch_id", "left_semi").select(PAYMENTS_PARTITION).distinct().collect()]
        in_touched = payments.filter(F.col(PAYMENTS_PARTITION).isin(dates))
        swap_partitions(ops.apply_keyed_responses(in_touched, conf, rej), self.payments_path, [PAYMENTS_PARTITION], schemas.PAYMENTS)
        return dates


def run_response_stream(spark: SparkSession, settlement_path: str, rejection_path: str, batch_runs: DataFrame,
                        payments_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every response file row available now, then stop; returns the stored payments.

    ``state_dir`` holds the checkpoint and the received files; rerunning with the same folder
    resumes after the last completed micro-batch. Both landing folders must exist, even before
    their first file. By default one micro-batch takes all new files, so each batch date's payments
    are rewritten once a run; ``max_files_per_trigger`` bounds a very large backlog.
    """
    files = response_file_stream(spark, settlement_path, rejection_path, max_files_per_trigger)
    return apply_stream(spark, files, batch_runs, payments_path, state_dir)


def run_landed_document_stream(spark: SparkSession, landing_root: str, batch_runs: DataFrame, payments_path: str,
                               state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same job over landed JSON documents instead of collected file tables."""
    files = landed_document_stream(spark, landing_root, max_files_per_trigger)
    return apply_stream(spark, files, batch_runs, payments_path, state_dir)


def apply_stream(spark: SparkSession, files: DataFrame, batch_runs: DataFrame, payments_path: str,
                 state_dir: str) -> DataFrame:
    """Run a stream of response file rows through ``ResponseApplier`` until it has caught up."""
    finish_swaps(spark, payments_path, [PAYMENTS_PARTITION], schemas.PAYMENTS)
    run_dir = new_run_dir(spark, "batch-ids")
    applier = ResponseApplier(payments_path, f"{state_dir}/received", stage(monitoring.first_successful_runs(batch_runs), run_dir))
    query = (files.writeStream.foreachBatch(applier)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    discard(spark, run_dir)
    return read_payments(spark, payments_path)


def responses_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply all landed settlement and rejection files as streams; returns payments after all files."""
    t = Tables(spark, tables_dir)
    store = store_dir or new_run_dir(spark, "payment-store")
    path = payments_store(spark, store, t.payments)
    return run_response_stream(spark, t.path("settlement_files"), t.path("rejection_files"), t.batch_runs, path,
                               f"{store}/response-stream")


def landed_responses_stream(spark: SparkSession, tables_dir: str, landing_root: str, store_dir: str) -> DataFrame:
    """Apply every JSON response document landed under ``landing_root`` to the stored payments.

    The store's stream state lives in ``<store>/landed-stream``, so the next run picks up only
    documents landed since; returns the payments after all documents.
    """
    t = Tables(spark, tables_dir)
    path = payments_store(spark, store_dir, t.payments)
    return run_landed_document_stream(spark, landing_root, t.batch_runs, path, f"{store_dir.rstrip('/')}/landed-stream")
