"""Held-out accuracy of the fitted models, and what sharding and mixing promise."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercata.llm import numbering
from mercata.llm.quality_model import document_quality, score_quality
from mercata.llm.sharding import shard_documents
from mercata.llm.source_mix import mix_sources
from mercata.llm.toxicity import drop_toxic, fit_clauses, score_toxicity
from mercata.sources.tables import read_table


def _held_out(spark, folder, scores, label):
    known = read_table(spark, folder, "labels").select("doc_id", label)
    rows = scores.where("held_out").join(known, "doc_id").groupBy(label).agg(F.avg("predicted")).collect()
    return {row[0]: row[1] for row in rows}


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = _held_out(spark, folder, document_quality(spark, folder), "quality")
    assert found[1] > 0.98 and found[0] < 0.05


def test_scores_of_odd_rows(docs, no_docs, labels):
    for scored in (score_quality(docs, labels), score_toxicity(docs, fit_clauses(docs, labels))):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
        assert all(row.predicted == int(row.score >= 0.3) for row in rows)
    none = labels.limit(0)
    assert score_quality(no_docs, none).count() == 0 and score_quality(docs, none).count() == docs.count()
    assert drop_toxic(no_docs, labels).columns == docs.columns
    assert score_toxicity(docs, fit_clauses(docs, none)).count() == docs.count()


def test_shards(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    rows = shard_documents(docs, [1.0] * 8).collect()
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert 300 < sum(row.grown_shard == 8 for row in rows) < 600
    slots = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {(s, i) for s, n in slots.items() for i in range(n)}
    heavy = Counter(row.shard for row in shard_documents(docs, [3.0, 1.0, 0.0]).collect())
    assert set(heavy) == {0, 1} and 2.5 < heavy[0] / heavy[1] < 3.6


def test_shards_of_odd_rows(docs, no_docs):
    rows = shard_documents(docs, [1.0] * 4).collect()
    assert len(rows) == docs.count() and len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert shard_documents(no_docs, [1.0]).count() == 0


def test_sources_reach_their_shares(spark):
    source = F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("large")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), source.alias("source"))
    mixed = mix_sources(docs, {"small": 3.0, "large": 1.0})
    counts = {row[0]: row[1] for row in mixed.groupBy("row.source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert 14_000 < counts["small"] < 16_000 and 4_600 < counts["large"] < 5_400
    again = mix_sources(docs.repartition(7), {"small": 3.0, "large": 1.0})
    assert mixed.select("row", "copy").exceptAll(again.select("row", "copy")).isEmpty()
    # A Poisson number's variance equals its mean.
    repeats = mixed.where("row.source = 'small'").groupBy("row.doc_id").count().toPandas()["count"]
    assert abs((repeats ** 2).sum() / 2000 - 7.5 ** 2 - 7.5) < 5


def test_mix_of_odd_rows(docs, no_docs):
    assert mix_sources(docs).select("row.*").columns == docs.columns
    drawn = {tuple(row.row) for row in mix_sources(docs).collect()}
    assert drawn and drawn <= {tuple(row) for row in docs.collect()}
    assert mix_sources(no_docs).count() == 0


def test_a_source_of_one_document_is_repeated_by_many_tasks(spark):
    docs = spark.range(20_000).select("id", F.concat(F.lit("text "), "id").alias("text"),
                                      F.when(F.col("id") == 7, "one").otherwise("rest").alias("source"))
    mixed = mix_sources(docs, key="id").checkpoint()
    lone = mixed.where("row.source = 'one'")
    assert 9_500 < lone.count() < 10_500 and lone.select("copy").distinct().count() == lone.count()
    assert 9_500 < mixed.where("row.source = 'rest'").count() < 10_500


def test_equal_rows_are_numbered_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 50)
    copies = spark.range(1000).selectExpr("1L AS doc_id", "'same words' AS text")
    rows = shard_documents(copies, [1.0] * 4).collect()
    assert len({row.shard for row in rows}) == 1 and sorted(row.slot for row in rows) == list(range(1000))


@pytest.mark.parametrize("share", [1, 500])
def test_value_counts_with_a_hot_value(spark, monkeypatch, share):
    # One value fills half of the rows, some occur twice and the others once.
    value = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") < 2000, F.floor(F.col("id") / 4)).otherwise(F.col("id"))
    rows = spark.range(20_000).withColumn("value", value.cast("long"))
    monkeypatch.setattr(numbering, "HOT_SHARE", share)
    given = rows.collect()
    expected = Counter(row.value for row in given)
    assert {tuple(row) for row in numbering.with_value_counts(rows, "value", "n").select("id", "value", "n").collect()} == {
        (row.id, row.value, expected[row.value]) for row in given if expected[row.value] > 1}
