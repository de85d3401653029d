"""Parquet tables of the payment domain, read with their declared schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (one file or a folder of files, possibly
partitioned). Columns come back in the declared order, so partition columns of a written store
do not move to the end. A job that should read some tables elsewhere takes a ``Source`` in place of
the folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimflow import schemas
from claimflow.session import prepare


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table at ``path`` with ``schema``; columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Source:
    """Where a job reads its input tables.

    A table named in ``paths`` is read from that Parquet folder or file. Any other one is read by name
    from the catalog ``schema`` when that is given, and from ``folder`` otherwise.
    """

    folder: str = ""
    schema: str = ""
    paths: Mapping[str, str] = field(default_factory=dict)


class Tables:
    """The input tables of a folder or ``Source``, e.g. ``Tables(spark, folder).adjudications``."""

    def __init__(self, spark: SparkSession, tables_dir: str | Source):
        prepare(spark)
        self.spark = spark
        self.source = tables_dir if isinstance(tables_dir, Source) else Source(tables_dir)

    def path(self, name: str) -> str:
        if name not in self.source.paths and self.source.schema:
            raise ValueError(f"{name} is read by name from {self.source.schema}; this job needs its files")
        return self.source.paths.get(name) or table_path(self.source.folder, name)

    def read(self, name: str) -> DataFrame:
        if name not in self.source.paths and self.source.schema:
            return self.spark.table(f"{self.source.schema}.{name}").select(*schemas.TABLES[name].fieldNames())
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)


def limited(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    """``reader`` with at most so many files per micro-batch; None takes all new files at once."""
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet with ``schema``; ``path`` is a landing folder or one file in a folder.

    For a single file the stream watches its folder and admits only that file name.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = limited(spark.readStream.schema(schema), max_files_per_trigger)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def table_scan(spark: SparkSession, tables_dir: str, name: str = "adjudications") -> DataFrame:
    """One named input table read with its declared schema and columns (decisions by default)."""
    return Tables(spark, tables_dir).read(name)
