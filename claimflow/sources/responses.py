"""Processor response files: settlement confirmations and rejections.

A landed response is one JSON document per file holding an array of entries. The files are
either already collected in a table (``file_name``, ``landed_at``, array) or read straight from the
landing folder, where the file path and modification time identify the delivery. The batch date
is the ``yyyy-MM-dd`` folder of the file name (the text between its first and second '/').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas

SETTLEMENT_ENTRY_COLUMNS = ["file_name", "landed_at", "batch_date", "position", "claim_id", "settlement_date"]
REJECTION_ENTRY_COLUMNS = ["file_name", "landed_at", "batch_date", "position", "claim_id", "rejection_code"]


def folder_date(file_name) -> F.Column:
    """Batch date from a name such as ``confirmations/2025-11-27/ACH_20251127_CONFIRM_00000.json``."""
    return F.try_to_date(F.split(file_name, "/").getItem(1), "yyyy-MM-dd")


def read_landed_documents(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Landed JSON documents of one kind (``settlement`` or ``rejection``) as a file table.

    ``path`` is the landing root; ``file_name`` is the path relative to it, so the date folder is
    the second part. Malformed JSON fails the read.
    """
    document = schemas.CONFIRMATION_DOCUMENT if kind == "settlement" else schemas.REJECTION_DOCUMENT
    folder = "confirmations" if kind == "settlement" else "rejections"
    root = path.rstrip("/")
    docs = (spark.read.schema(document).option("multiLine", "true").option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").json(f"{root}/{folder}"))
    full_name = F.col("_metadata.file_path")
    relative = F.regexp_extract(full_name, rf"({folder}/[^/]+/[^/]+)$", 1)
    array_col = document.fieldNames()[0]
    return docs.select(relative.alias("file_name"),
                       F.col("_metadata.file_modification_time").alias("landed_at"),
                       F.col(array_col))


def confirmation_entries(settlement_files: DataFrame) -> DataFrame:
    """One row per settled-claim entry of every delivery; a null or empty array gives no rows."""
    return (settlement_files
            .select("file_name", "landed_at", folder_date(F.col("file_name")).alias("batch_date"),
                    F.posexplode("settled_claims").alias("position", "entry"))
            .select("file_name", "landed_at", "batch_date", "position",
                    F.col("entry.claim_id").alias("claim_id"),
                    F.col("entry.settlement_date").alias("settlement_date")))


def rejection_entries(rejection_files: DataFrame) -> DataFrame:
    """One row per rejected-claim entry of every delivery; a null or absent code becomes UNKNOWN."""
    return (rejection_files
            .select("file_name", "landed_at", folder_date(F.col("file_name")).alias("batch_date"),
                    F.posexplode("rejected_claims").alias("position", "entry"))
            .select("file_name", "landed_at", "batch_date", "position",
                    F.col("entry.claim_id").alias("claim_id"),
                    F.coalesce(F.col("entry.rejection_code"), F.lit("UNKNOWN")).alias("rejection_code")))
