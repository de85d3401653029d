"""Generic building blocks: newest row per key and a distributed global row number."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def newest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every ``key`` group under ``order``.

    The filtered ``row_number`` lets the optimizer insert a per-partition group limit before the
    shuffle, and the window reuses a partitioning on ``key`` made by an earlier join.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order_cols`` without moving all rows into one task.

    Rows are range-partitioned on the order, sorted inside each partition, and given a local index;
    the per-partition counts (one small row per partition) are prefix-summed and added back. The
    indexed rows are checkpointed first: range boundaries are sampled anew each time a plan runs, so
    rows and counts from two runs would not fit together. The order columns must give a total order
    (ties get an arbitrary but stable order).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: the offsets table is bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), "_part", "inner")
    return (numbered.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1)
                                .cast("long"))
            .drop("_mid", "_part", "_idx", "_offset"))


def number_within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str) -> DataFrame:
    """Number the rows of every key from 1 by ``order_cols``; null keys are keys.

    A window would take all rows of a key into one task. Here all rows are numbered as one sequence and
    each key's first number is subtracted. ``order_cols`` must be unique within a key.
    """
    rows = global_row_number(df, [*keys, *order_cols], "_number")
    first = rows.groupBy(*keys).agg(F.min("_number").alias("_first")).select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_first")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(first, same).withColumn(name, F.col("_number") - F.col("_first") + 1).select(*df.columns, name)
