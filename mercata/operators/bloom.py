"""Bloom filters as small tables of bitmaps, made and tested with built-in functions.

A filter has one row per block: a bitmap of 32,768 bits. A value picks a block
and two bits in it. The number of blocks is capped, so a filter can always be
broadcast; a full filter lets more rows through and never holds back a row
that belongs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.session import pinned

BLOCK_BITS = 32_768
BITS_PER_ROW = 16
# 65,536 blocks take 256 MB.
MAX_BLOCKS = 65_536


def blocks_for(rows: int, max_blocks: int = MAX_BLOCKS) -> int:
    return min(max_blocks, rows * BITS_PER_ROW // BLOCK_BITS + 1)


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int")


def _bits(value: Column) -> list[Column]:
    drawn = F.xxhash64(value, F.lit("bits"))
    return [F.pmod(drawn, F.lit(BLOCK_BITS)).cast("int"),
            F.pmod(F.shiftright(drawn, 32), F.lit(BLOCK_BITS)).cast("int")]


def filter_of(df: DataFrame, value: str, blocks: int, hits: int = 1) -> DataFrame:
    """The filter of the bits that at least ``hits`` rows set."""
    bits = (df.select(_block(F.col(value), blocks).alias("filter_block"), F.explode(F.array(*_bits(F.col(value)))).alias("bit"))
            .groupBy("filter_block", "bit").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") >= hits))
    return bits.groupBy("filter_block").agg(F.bitmap_construct_agg("bit").alias("filter_bitmap"))


def tested(df: DataFrame, value: str, bloom: DataFrame, blocks: int, name: str) -> DataFrame:
    """Add the boolean ``name``: false where ``value`` is surely not in the filter."""
    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("filter_bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, bit % 8) == 1

    first, second = _bits(F.col(value))
    return (df.withColumn("filter_block", _block(F.col(value), blocks))
            .join(F.broadcast(bloom), "filter_block", "left")
            .withColumn(name, F.coalesce(is_set(first) & is_set(second), F.lit(False)))
            .drop("filter_block", "filter_bitmap"))


@dataclass(frozen=True)
class IdSet:
    """Different non-null ids and their filter, so that joins shuffle only rows that may have one of them."""

    key: str
    ids: DataFrame
    bloom: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> IdSet:
        """The ids in column ``key``, fixed now."""
        ids = pinned(df.select(key).where(F.col(key).isNotNull()).distinct())
        blocks = blocks_for(ids.count())
        return cls(key, ids, pinned(filter_of(ids, key, blocks)), blocks)


def rows_with(df: DataFrame, wanted: IdSet) -> DataFrame:
    """The rows of ``df`` that have one of the ids."""
    possible = tested(df, wanted.key, wanted.bloom, wanted.blocks, "may_match").where("may_match")
    return possible.join(wanted.ids, wanted.key, "left_semi").select(*df.columns)


def rows_without(df: DataFrame, *unwanted: IdSet) -> DataFrame:
    """The rows of ``df`` that have none of the ids of any set."""
    marked = df
    for number, ids in enumerate(unwanted):
        marked = tested(marked, ids.key, ids.bloom, ids.blocks, f"may_match_{number}")
    may_match = F.greatest(F.lit(False), *[F.col(f"may_match_{n}") for n in range(len(unwanted))], F.lit(False))
    possible = marked.where(may_match)
    for ids in unwanted:
        possible = possible.join(ids.ids, ids.key, "left_anti")
    return marked.where(~may_match).select(*df.columns).unionByName(possible.select(*df.columns))
