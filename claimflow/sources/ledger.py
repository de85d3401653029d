"""General-ledger journal pages, landed one page of up to 500 lines per row or JSON file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions.money import zero_if_null

LEDGER_LINE_COLUMNS = ["page_id", "query_date", "position", "accountingDate", "description",
                       "reference3", "enteredDebit", "enteredCredit", "journalLineId"]


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Ledger pages landed as JSON (one page object, or an array of them, per file) with the declared schema."""
    return spark.read.schema(schemas.LEDGER_PAGES).option("mode", "FAILFAST").option("multiLine", True).json(path)


def ledger_lines(pages: DataFrame) -> DataFrame:
    """One row per journal line of every page; a null or empty page gives no rows; a missing debit is 0."""
    return (pages
            .select("page_id", "query_date", F.posexplode("items").alias("position", "item"))
            .select("page_id", "query_date", "position",
                    F.col("item.accountingDate").alias("accountingDate"),
                    F.col("item.description").alias("description"),
                    F.col("item.reference3").alias("reference3"),
                    zero_if_null(F.col("item.enteredDebit"), "decimal(18,6)").alias("enteredDebit"),
                    F.col("item.enteredCredit").alias("enteredCredit"),
                    F.col("item.journalLineId").alias("journalLineId")))
