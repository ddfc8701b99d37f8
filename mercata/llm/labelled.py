"""Labelled documents for fitting, with a part held out by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a document is left out of all fitting: CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most_rows: int,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows (draw, label, text) of at most ``most_rows`` labelled ids that are not held out.

    ``draw`` is a hash of the id that orders the rows at random. Rows without
    an id or a label are left out; of repeated labels the highest counts.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(key), folds, fold))
    chosen = (usable.groupBy(F.col(key).alias("labelled")).agg(F.max(label).cast("double").alias("label"))
              .withColumn("draw", F.xxhash64("labelled")).orderBy("draw").limit(most_rows))
    content = docs.select(F.col(key).alias("labelled"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # ``most_rows`` bounds the broadcast.
    return content.join(F.broadcast(chosen), "labelled").select("draw", "label", "text")
