"""Exact duplicate removal with a two-pass Bloom filter.

Pass one counts hits on the filter's bits and keeps the bits hit more than
once. Pass two tests every document against them: a text seen only once fails
the test (but for a few false hits) and goes straight to the result. Only
possible repeats are shuffled and compared by their full SHA-256. A filter
that is too full sends more rows to that comparison and never changes a
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.storage import stored
from mercata.operators.bloom import MAX_BLOCKS, blocks_for, filter_of, tested
from mercata.sources.tables import read_table

def _judged(docs: DataFrame, carried: list[str], text: str, key: str, max_blocks: int) -> DataFrame:
    """Columns ``row`` (the carried columns), keep_id, group_size, kept and text_sha256."""
    content = F.coalesce(F.col(text), F.lit(""))
    hashed = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col(key).alias("id"),
                         F.length(content).alias("points"),
                         F.sha2(F.regexp_replace(content, r"[\x20\x09-\x0D]+", ""), 256).alias("digest"))
    blocks = blocks_for(docs.count(), max_blocks)
    seen = stored(filter_of(hashed, "digest", blocks, hits=2), "repeated-bits")
    judged = tested(hashed, "digest", seen, blocks, "repeated")

    single = judged.where("NOT repeated").select(
        "row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.col("digest").alias("text_sha256"))
    # The number tells equal rows apart; storing the rows fixes it.
    possible = stored(judged.where("repeated")
                      .select("row", "id", "points", "digest", F.monotonically_increasing_id().alias("number")),
                      "possible-copies")
    best = F.min(F.struct((-F.col("points")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id", "number"))
    groups = stored(possible.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("copies")),
                    "copy-groups")
    compared = possible.join(groups, "digest").select(
        "row", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("number") == F.col("best.number")).alias("kept"), F.col("digest").alias("text_sha256"))
    return single.unionByName(compared)


def judge_exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id",
                       max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they differ only in white space; a null text counts
    as empty. Of equal texts the one with the most characters stays, then the
    smallest doc_id (null last), and of fully equal rows exactly one. Other
    columns of ``docs`` are not read.
    """
    judged = _judged(docs, [key], text, key, max_blocks)
    return judged.select(F.col("row")[key].alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id",
                      max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """The documents that stay, with all their columns; see :func:`judge_exact_copies`."""
    return _judged(docs, docs.columns, text, key, max_blocks).where("kept").select("row.*")


def exact_copy_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return judge_exact_copies(read_table(spark, folder, "documents"))
