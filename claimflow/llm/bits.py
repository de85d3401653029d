"""Tables of bits that tell which hashes may be among some others, of one size for any number of them.

They keep rows that a later join would drop from being moved. A table that is too full lets more rows
pass; it never stops one that belongs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
BLOCK_BITS = 32768  # of the table in one row, as Spark's bitmap functions have it


def blocks(hashes: DataFrame, column: str) -> DataFrame:
    """The hashes in ``column`` as (block, bits), one row for each of the table's blocks that has any."""
    place = F.col(column).bitwiseAND(BITS - 1) + 1
    return hashes.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))


def marked(rows: DataFrame, column: str, hashes: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``, false only where ``column`` isn't among the hashes in the column of that name."""
    place = F.col(column).bitwiseAND(BITS - 1)
    table = blocks(hashes, column).select(F.col("block").alias("_block"), F.col("bits").alias("_bits"))
    byte = F.substring("_bits", F.floor(place % BLOCK_BITS / 8).cast("int") + 1, F.lit(1))
    held = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    # At most BITS / BLOCK_BITS rows of 4 KB.
    both = rows.join(F.broadcast(table), F.bitmap_bucket_number(place + 1) == F.col("_block"), "left")
    return both.withColumn(name, F.coalesce(held, F.lit(False))).drop("_block", "_bits")


def perhaps_among(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't among the hashes in the column of that name."""
    return marked(rows, column, hashes, "_perhaps").filter("_perhaps").drop("_perhaps")
