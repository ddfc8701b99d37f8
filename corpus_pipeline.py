"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that the next
one works on; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.llm.exact_dedup import drop_exact_copies
from mercata.llm.near_dedup import drop_near_copies
from mercata.llm.packing import default_tokenizer, pack_documents
from mercata.llm.source_mix import mix_sources
from mercata.llm.storage import stored
from mercata.llm.toxicity import drop_toxic
from mercata.sources.tables import read_table


def clean_speech(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def single_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that all sources have equal shares."""
    return mix_sources(docs).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their sequence and offset."""
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", clean_speech),
    ("exact copies", single_copies),
    ("near copies", distinct_content),
    ("source mix", balanced_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each result for the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
