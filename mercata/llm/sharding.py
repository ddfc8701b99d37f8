"""Sharding by rendezvous hashing.

Every shard draws a number from a record's key, and the highest weighted draw
wins the record. A new shard can only win records for itself, so growing from
n to n + 1 equal shards moves about one record in n + 1 and none between old
shards. Placement needs no table, no shuffle and no shared state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.numbering import numbered_within
from mercata.llm.storage import stored
from mercata.sources.tables import read_table

SHARDS = 16


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``.

    A shard's share of the keys is in proportion to its weight; weight 0 wins
    nothing. Null keys count as one key.
    """
    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def shard_documents(docs: DataFrame, weights: list[float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place documents in weighted shards and number them inside each shard.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: the key and the shards decide), shard, slot (gapless from 0) and
    grown_shard (the shard once another of average weight is added). A null
    text counts as empty. Repeated keys share a shard and get slots of their
    own. Shards depend on the key alone; slots also on how the input is split
    into files. Other columns of ``docs`` are not read.
    """
    grown = [*weights, sum(weights) / len(weights)]
    content = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(F.col(key).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                         F.crc32(content).alias("text_crc32"), F.lit("key").alias("law"),
                         rendezvous_shard(F.col(key), weights).alias("shard"),
                         rendezvous_shard(F.col(key), grown).alias("grown_shard"))
    # Only a number of its own deals equal rows over many buckets; storing the rows fixes it.
    placed = stored(narrow.withColumn("number", F.monotonically_increasing_id()), "placed")
    order = [F.col("doc_id").asc_nulls_last(), F.col("text_crc32"), F.col("size")]
    numbered = numbered_within(placed, "shard", F.xxhash64("number"), order, "slot", placed.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen equal shards."""
    return shard_documents(read_table(spark, folder, "documents"), [1.0] * SHARDS)
