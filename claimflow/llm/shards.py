"""Sharding by a minimax contiguous partition.

Texts are grouped so that equal texts stay together, groups stand in the order of their hash, and
the shards are runs of that order. The smallest capacity that lets the groups fit into the asked
number of shards is found by binary search with a greedy check, and the order is cut there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import read, settled, unused

SHARDS = 24
GROUPS = 1 << 16
ROW_BYTES = 8


def _needed(ends: np.ndarray, capacity: int, start: int = 0) -> int:
    """Shards that a greedy fill of at most ``capacity`` needs for the groups from ``start`` on."""
    shards, done = 0, ends[start]
    while done < ends[-1]:
        done = ends[np.searchsorted(ends, done + capacity, side="right") - 1]
        shards += 1
    return shards


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which the ordered groups fit into ``shards`` runs."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _needed(ends, middle) <= shards else (middle + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each ordered group.

    A group larger than an even share of what is left gets a shard of its own. The others are cut at
    the smallest capacity; within it, each run ends as near to an even share as the rest allows.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    shard_of, left = np.full(len(sizes), -1), shards
    for group in np.argsort(-sizes, kind="stable"):
        if left == 1 or sizes[group] * left <= sizes[shard_of < 0].sum():
            break
        left -= 1
        shard_of[group] = left
    rest = np.flatnonzero(shard_of < 0)
    ends = np.concatenate([[0], np.cumsum(sizes[rest])])
    capacity, start = smallest_capacity(sizes[rest], left), 0
    for shard in range(left):
        after = left - shard - 1
        last = int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1
        even = ends[start] + (ends[-1] - ends[start]) / (after + 1)
        stop = min(last, max(start, int(np.abs(ends[start:last + 1] - even).argmin()) + start)) if after else len(rest)
        while _needed(ends, capacity, stop) > after:  # too early: the rest would not fit
            stop += 1
        shard_of[rest[start:stop]] = shard
        start = stop
    return shard_of


def size_of(text: Column) -> Column:
    """A row's size: the UTF-8 bytes of its text (null: none) and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def group_of(text: Column, groups: int = GROUPS) -> Column:
    """The place of a text's group in the order of groups; null texts are one group."""
    return F.pmod(F.xxhash64(text), F.lit(groups)).cast("int")


def shard_table(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``sizes`` (grp, size) to one row per group with its ``shard``; there are at most ``GROUPS``
    groups at any input size, so their sums fit on the driver."""
    sums = sizes.groupBy("grp").agg(F.sum("size").alias("size")).toPandas().sort_values("grp")
    found = pd.DataFrame({"grp": sums["grp"].astype("int32"), "shard": cut(sums["size"].to_numpy(), shards).astype("int32")})
    return sizes.sparkSession.createDataFrame(found, "grp int, shard int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, 0 to ``shards`` - 1, near equal in bytes, equal texts together. Any column
    named shard is replaced. Rows stay where they are: only the table of groups is sent to them."""
    group, shard = unused(docs, "grp"), unused(docs, "shard")
    grouped = docs.withColumn(group, group_of(F.col(text)))
    table = shard_table(grouped.select(F.col(group).alias("grp"), size_of(F.col(text)).alias("size")), shards)
    placed = grouped.join(F.broadcast(table.select(F.col("grp").alias(group), F.col("shard").alias(shard))), group).drop(group)
    return placed if shard == "shard" else placed.drop("shard").withColumnRenamed(shard, "shard")


def number_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (part, shard and others) with ``slot``, counting from 0 in each shard without gaps.

    Rows are numbered within each input part of a shard, and each part starts where the earlier
    parts of the shard end, so a shard is never gathered in one task.
    """
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("inside", inside).join(starts, ["shard", "part"]).withColumn(
        "slot", (F.col("first") + F.col("inside")).cast("long")).drop("inside", "first")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard by the law of near equal bytes, and its slot in the shard."""
    docs = read(spark, tables_dir, "documents")
    thin = settled(docs.select("doc_id", size_of(F.col("text")).alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                               group_of(F.col("text")).alias("grp"), F.spark_partition_id().alias("part"),
                               F.monotonically_increasing_id().alias("row")))
    placed = thin.join(F.broadcast(shard_table(thin.select("grp", "size"), shards)), "grp")
    return number_rows(placed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
