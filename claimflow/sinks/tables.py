"""Parquet table writers: staging, partition overwrite and insert-if-absent."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.sources.tables import read_table


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def stage(df: DataFrame, path: str, schema=None) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, cutting the lineage.

    Later steps then see exactly these rows even when the inputs change under them (for example
    when the batch is appended to the very table it was selected against).
    """
    df.write.mode("errorifexists").parquet(path)
    return read_table(df.sparkSession, path, schema or df.schema)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a write, without an extra pass over the input.

    The rebalance hint shuffles on the partition columns once; adaptive execution then merges small
    shuffle partitions and splits a partition value holding a large share of the rows over several
    tasks. Each task writes few partition folders instead of one file per task and folder.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a whole table, replacing what is at ``path``, partitions absent from ``df`` included."""
    if partition_by:
        clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], cluster: bool = True) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    An empty ``df`` touches nothing. ``cluster=False`` keeps the input partitioning (for input
    that is already one partition's files).
    """
    rows = clustered(df, partition_by) if cluster else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def discard(spark: SparkSession, path: str) -> None:
    """Remove a staged copy that the calling job made itself and needs no more."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def _mark(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath).close()


def swap_partitions(df: DataFrame, path: str, partition_by: Sequence[str], schema: T.StructType) -> None:
    """Replace the partitions present in ``df`` so that a stop midway loses no rows.

    Replacing a partition removes its old files before the new ones are in place, so all new rows are
    first written below ``<path>.swaps``. They are removed once swapped in; after a stop,
    ``finish_swaps`` swaps them in again. ``df`` may read the partitions that it replaces.
    """
    spark, copy = df.sparkSession, f"{path.rstrip('/')}.swaps/{uuid.uuid4().hex}"
    rows = stage(df, copy, schema)
    _mark(spark, f"{copy}/_READY")
    overwrite_partitions(rows, path, partition_by)
    discard(spark, copy)


def finish_swaps(spark: SparkSession, path: str, partition_by: Sequence[str], schema: T.StructType) -> None:
    """Finish the swaps of the table at ``path`` that a stopped job left; call before reading or writing.

    The table has one writer at a time, so nothing newer can be replaced. A finished copy is marked and
    stays, as it belongs to the stopped job.
    """
    fs, folder = hadoop_fs(spark, f"{path.rstrip('/')}.swaps")
    if not fs.exists(folder):
        return
    for status in sorted(fs.listStatus(folder), key=lambda s: s.getModificationTime()):
        copy = status.getPath().toString()
        if exists(spark, f"{copy}/_READY") and not exists(spark, f"{copy}/_DONE"):
            overwrite_partitions(read_table(spark, copy, schema), path, partition_by)
            _mark(spark, f"{copy}/_DONE")


def create_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new table that appears at ``path`` only when it is whole."""
    fresh = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    write_table(df, fresh, partition_by)
    fs, source = hadoop_fs(df.sparkSession, fresh)
    if not fs.rename(source, hadoop_fs(df.sparkSession, path)[1]):
        raise RuntimeError(f"cannot move {fresh} to {path}")


def partition_values(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """Values of a single-level partitioned table, read from its folder names (no Spark job)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{partition_col}="
    return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(jpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def insert_new(existing: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``new_rows`` whose key is absent from ``existing``: existing rows win."""
    return new_rows.join(existing.select(key), key, "left_anti").select(*new_rows.columns)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add files of ``df`` to the table at ``path``."""
    if partition_by:
        clustered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)
