"""The clause grammar on sentences, and held-out accuracy of its scores."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercata.llm.text_arrays import texts_of
from mercata.llm.toxicity import FEATURES, ClauseModel, Lexicon, _per_text, fit_clauses, read_clauses, score_toxicity
from mercata.sources.tables import read_table

# Sentences made up for the test; the hostile ones are meant to be recognised.
HOSTILE = ["You are an idiot.", "They will kill you.", "You are trash.", "You clown!", "Du bist ein Trottel.", "Kill them."]
HARMLESS = ["A clown performed at the fair.", "The city burns trash and filth at the site.", "Nobody here is an idiot.",
            "They will not hurt you.", "He said that she is an idiot.", "She beat the record.", ""]
NEUTRAL = " The committee met on Tuesday to discuss the plan for the new library. It will open in spring."


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return fit_clauses(docs, labels), docs, labels


def test_held_out_documents(fitted):
    model, docs, labels = fitted
    judged = score_toxicity(docs, model).where("held_out").join(labels, "doc_id")
    found = {row.toxic: row.rate for row in judged.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert found[1] > 0.9 and found[0] < 0.01


def test_clauses_count_and_single_words_do_not(fitted):
    scores = fitted[0].scores(next(texts_of(pa.array([text + NEUTRAL for text in HOSTILE + HARMLESS]))))
    assert min(scores[:len(HOSTILE)]) > 0.9 and max(scores[len(HOSTILE):]) < 0.3


@pytest.mark.parametrize("symbols, outcome", [
    (b"tb I", b"tb A"), (b"tI", b"tA"), (b"t I", b"t I"), (b"tb m", b"tb A"), (b"m", b"m"), (b" i t", b" a t"),
    (b"n  I I", b"n  d I"), (b"n  I", b"n  d"), (b"nekt", b"neKt"), (b"r tb I", b"r tb q"), (b"reI", b"reI"),
    (b"twkt", b"twKt"), (b"twnkt", b"twndt"), (b" kt", b" kt"), (b"kt", b"Kt"), (b"tbeI", b"tbeI")])
def test_steps(symbols, outcome):
    assert read_clauses(symbols) == outcome


def test_memory_of_scoring_stays_small():
    # Made-up texts of 4 MB in all.
    column = pa.array(["you are late, and the rain will not stop today. " * 40] * 2_100)
    model = ClauseModel(Lexicon.of(np.array([], np.uint64)), np.ones(FEATURES), 0.0)
    rows = _per_text(model.scores, "score")
    tracemalloc.start()
    try:
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(column))), column], ["doc_id", "text"])
        scored = sum(part.num_rows for part in rows(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored == len(column)
    assert most < 12e6
