"""Which rows may have a match in another table, told before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one bitmap, as Spark's bitmap functions have it.
BLOCK_BITS = 1 << 15
BITS_PER_MEMBER = 16
#: 128 MB, which is what the executors receive at most. Beyond 67 million members
#: more rows without a match are marked.
MAX_BLOCKS = 1 << 15


def mark_possible_members(rows: DataFrame, members: DataFrame, key: Column) -> DataFrame:
    """``rows`` with a boolean ``member``: false only if no row of ``members`` has
    the same ``key``, a 64-bit hash of columns that both have."""
    blocks = min(MAX_BLOCKS, 1 << (members.count() * BITS_PER_MEMBER // BLOCK_BITS).bit_length())
    block, bit = F.pmod(key, F.lit(blocks)).alias("_block"), F.shiftrightunsigned(key, 40) % BLOCK_BITS
    bitmaps = members.select(block, bit.alias("bit")).groupBy("_block").agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    marked = rows.withColumn("_block", block).join(F.broadcast(bitmaps), "_block", "left")
    return marked.select(*rows.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("member"))
