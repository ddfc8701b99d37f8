"""Mix sources to target weights by Poisson replication.

A source's rate is its target share of the output over its present number of
documents. A document is repeated k times, where k follows a Poisson
distribution with that mean: a number between 0 and 1 drawn from a hash of
the document is looked up in the cumulative distribution. Counts depend only
on document and seed, so a repeated or recovered task gives the same mixture,
and each document is decided by itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.storage import stored
from mercata.sources.tables import read_table

# A rate is drawn as a sum of parts of at most this mean, for which no count
# beyond STEPS has a chance that a double can hold.
PART_RATE = 4.0
STEPS = 48
# A document with more parts is drawn and repeated in blocks of so many parts, by different tasks.
BLOCK_PARTS = 256


def cumulative_poisson(rate: Column) -> Column:
    """Chances of at most 0, 1, ... ``STEPS`` events at a mean of at most ``PART_RATE``."""
    none = F.exp(-rate)
    start = F.struct(none.alias("chance"), none.alias("total"), F.array(none).alias("table"))

    def add(state: Column, k: Column) -> Column:
        chance = state["chance"] * rate / k
        total = state["total"] + chance
        return F.struct(chance.alias("chance"), total.alias("total"),
                        F.concat(state["table"], F.array(total)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, add, lambda state: state["table"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                 target_rows: int | None = None) -> DataFrame:
    """One row per source: present documents, target share, rate and its lookup table.

    Without ``weights`` all sources get equal shares. Sources that a given
    mapping leaves out have weight 0. A null source is a source of its own,
    named by the empty text.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    counts = docs.groupBy(name.alias("mix_source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.lit(0.0)
        for value, given in weights.items():
            weight = F.when(F.col("mix_source") == value, float(given)).otherwise(weight)
    weighted = counts.withColumn("weight", weight)
    totals = weighted.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents")).first()
    rows = target_rows if target_rows is not None else totals["documents"] or 0
    scale = rows / totals["weight"] if totals["weight"] else 0.0
    rated = weighted.withColumn("rate", F.col("weight") * scale / F.col("documents"))
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    return (rated.withColumn("parts", parts)
            .select("mix_source", "documents", "rate", "parts",
                    cumulative_poisson(F.col("rate") / F.col("parts")).alias("chances")))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, text: str = "text",
                key: str = "doc_id", source: str = "source", target_rows: int | None = None,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    Returns ``row`` (all columns of ``docs``), copy and rate. By default the
    mixture has about as many rows as ``docs``. The draw hashes key and text,
    so equal rows are repeated equally often; null and empty texts are drawn
    like any other. Copies are numbered from 0, with gaps between the blocks
    of a document that is repeated about a thousand times or more.
    """
    # Spark sees the size of a stored table, and broadcasts it only while it is small.
    rates = stored(source_rates(docs, weights, source, target_rows), "source-rates")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.coalesce(F.col(source).cast("string"), F.lit("")).alias("mix_source"),
                         F.xxhash64(F.col(key), F.col(text), F.lit(seed)).alias("draw"))

    def events(part: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("draw", part), 11)
        uniform = (bits + 0.5) / float(1 << 53)
        return F.size(F.filter("chances", lambda chance: chance < uniform))

    rated = packed.join(rates, "mix_source")
    blocks = rated.where(F.col("parts") <= BLOCK_PARTS).withColumn("first", F.lit(0))
    if not rates.where(F.col("parts") > BLOCK_PARTS).isEmpty():
        starts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1, F.lit(BLOCK_PARTS)))
        blocks = blocks.unionByName(rated.where(F.col("parts") > BLOCK_PARTS).withColumn("first", starts)
                                    .repartition("draw", "first"))
    last = F.least(F.col("first") + BLOCK_PARTS, F.col("parts"))
    count = F.aggregate(F.sequence(F.col("first") + 1, last), F.lit(0), lambda total, part: total + events(part))
    number = F.col("first").cast("long") * STEPS + F.col("inside")
    repeated = (blocks.withColumn("repeats", count).where("repeats > 0")
                .select("row", "rate", "draw", "first", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("inside"))
                .withColumn("copy", number).withColumn("place", F.xxhash64("draw", "copy", F.lit("place"))))
    # A random partition and a random order inside it make a random order of all rows.
    return repeated.repartition("place").sortWithinPartitions("place").select("row", "copy", "rate")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that every source has an equal share."""
    mixture = mix_sources(read_table(spark, folder, "documents"))
    return mixture.select("row.*", "copy", "rate")
