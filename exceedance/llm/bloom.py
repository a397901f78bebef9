"""A blocked Bloom filter as a small table: 64 bits per block, four of them set by each key.

It lets most rows skip a shuffle. Rows that pass may still be foreign, so an exact join
has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits per key, and the most blocks: 16 MB with their numbers, whatever the number
#: of keys. Beyond four million keys more foreign rows pass.
BITS_PER_KEY = 16
MOST_BLOCKS = 1 << 20


def block_count(keys: int) -> int:
    return min(MOST_BLOCKS, 1 + keys * BITS_PER_KEY // 64)


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 24), F.lit(blocks))


def mask_of(key: Column) -> Column:
    """Four of 64 bits, chosen by the low bits of the key's hash."""
    h = F.xxhash64(key)
    mask = F.lit(0).cast("long")
    for i in range(4):
        bit = F.pmod(F.shiftright(h, 6 * i), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def possible_members(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose column ``name`` may be among those of ``keys``; columns unchanged.

    No row with a listed key is lost; rows with a null key go. ``keys`` is read twice.
    """
    blocks = block_count(keys.count())
    key = F.col(name)
    bloom = keys.groupBy(block_of(key, blocks).alias("__block")).agg(F.bit_or(mask_of(key)).alias("__bits"))
    return (
        rows.where(key.isNotNull())
        .withColumns({"__block": block_of(key, blocks), "__mask": mask_of(key)})
        .join(F.broadcast(bloom), "__block")
        .where(F.col("__bits").bitwiseAND(F.col("__mask")) == F.col("__mask"))
        .select(*rows.columns)
    )
