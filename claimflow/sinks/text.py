"""Ordered text file output (disbursement files)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import new_run_dir
from claimflow.sinks.tables import hadoop_fs


def write_single_text_file(lines: DataFrame, target: str, order_col: str = "line_no",
                           text_col: str = "line") -> bool:
    """Write ``lines`` in ``order_col`` order as one text file at ``target``; False when empty.

    The file is the output of one task by nature, so only ``lines`` (one row per record, at most a
    million entries) pass through it. Spark writes into a fresh staging folder of this run below the
    shared work root; the single part file is then renamed onto ``target``, replacing an earlier file
    of the date, and the staging folder is removed. The lines are computed once: emptiness is read
    from the written output, not from a second evaluation.
    """
    spark = lines.sparkSession
    staging_dir = new_run_dir(spark, "text-staging")
    (lines.repartition(1).sortWithinPartitions(order_col).select(text_col)
     .write.mode("errorifexists").text(staging_dir))
    fs, staging = hadoop_fs(spark, staging_dir)
    parts = [s for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    written = [s.getPath() for s in parts if s.getLen() > 0]
    if not written:
        fs.delete(staging, True)
        return False
    if len(written) != 1:
        raise RuntimeError(f"expected one part file in {staging_dir}, found {len(written)}")
    parts = written
    _move_over(spark, parts[0], target)
    fs.delete(staging, True)
    return True


def _move_over(spark: SparkSession, source, target: str) -> None:
    """Rename the file ``source`` onto ``target``, replacing a file that is there."""
    jvm = spark.sparkContext._jvm
    fs, dst = hadoop_fs(spark, target)
    fs.mkdirs(dst.getParent())
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_opt = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_opt, 1)
    opts[0] = rename_opt.OVERWRITE
    fc.rename(source, dst, opts)


def write_text_files(lines: DataFrame, path_of: Callable[[int], str]) -> list[str]:
    """Write ``lines`` (file_no, line_no, line) as one ordered text file per ``file_no``, all in one job.

    Each file is the output of one task, many files are written at a time. ``path_of`` gives the path of
    a file number; a file that is there is replaced. Returns the paths written.
    """
    spark = lines.sparkSession
    staging_dir = new_run_dir(spark, "text-staging")
    # The partition column is a number: a text one would be rewritten for empty values, which loses the order.
    dealt = lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_no")
    (dealt.sortWithinPartitions("file_no", "line_no").select("line", "file_no")
     .write.mode("errorifexists").partitionBy("file_no").text(staging_dir))
    fs, staging = hadoop_fs(spark, staging_dir)
    written = []
    for folder in sorted(s.getPath().toString() for s in fs.listStatus(staging) if s.isDirectory()):
        parts = [s.getPath() for s in fs.listStatus(hadoop_fs(spark, folder)[1])]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
        target = path_of(int(folder.rpartition("=")[2]))
        _move_over(spark, parts[0], target)
        written.append(target)
    fs.delete(staging, True)
    return written


def read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files as (file_name, line_no, line), numbered from 1 in each file."""
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    in_file = Window.partitionBy("file_name").orderBy("_block", "_row")
    return raw.select("file_name", F.row_number().over(in_file).cast("long").alias("line_no"), "line")
