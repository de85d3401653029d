"""The input tables published under their names in the catalog, for jobs that read them by name."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources.tables import Source, Tables

PUBLISHED = ("adjudications", "provider_bank", "payments", "gl_reconciliation")

WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {name})) AS column_count" for name in PUBLISHED)


def publish(spark: SparkSession, tables_dir: str | Source, schema: str = "claims") -> Source:
    """Publish the inputs of payment selection and the payment fact as tables of ``schema``.

    Each table gets all rows and columns as they are, in a new folder of the session's warehouse that its
    name then points to, so publishing again replaces a table while its readers can finish. Returns the
    source to pass to jobs in place of a folder.
    """
    t = Tables(spark, tables_dir)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{schema}-{uuid.uuid4().hex[:12]}"
    for name in PUBLISHED:
        t.read(name).write.format("parquet").mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"{schema}.{name}")
    return Source(schema=schema)


def warehouse_tables(spark: SparkSession, tables_dir: str | Source, schema: str = "claims") -> DataFrame:
    """Publish the warehouse tables and count each one's rows and columns, read back by name."""
    publish(spark, tables_dir, schema)

    def counted(name: str) -> DataFrame:
        table = spark.table(f"{schema}.{name}")
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count"))

    return reduce(DataFrame.unionByName, map(counted, PUBLISHED))
