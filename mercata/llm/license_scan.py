"""Find licence notices in documents.

Known phrases are searched word by word. Notices in other wordings are found
by an exact set-similarity join between notice templates and text blocks: runs
of consecutive words at most as long as a matching block can be. A template's
words are ordered from rare to frequent over the whole corpus. A block that
holds the wanted share of a template must hold one of its few rarest words, so
only the surroundings of those words are compared. Notices of different
licences often differ in a single word, so a block must also hold the words
that name the template's licence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_arrays import Texts, span_hashes, texts_of
from mercata.sources.tables import read_table

PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
# Standard notices and grants of common licences, their labels, and what a match
# must hold besides: runs of words, with "|" between alternatives.
TEMPLATES = [
    ("released under the mit license", "mit", "mit"),
    # Other licences grant the same for "the software" or "the font software".
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", "this"),
    ("licensed under the apache license version 2 0", "apache-2", "apache", "version 2|license 2|v2"),
    # The second half alone also stands in the notices of Mozilla and other licences.
    ("apache license version 2 0 the license you may not use this file except in compliance with the license",
     "apache-2", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3", "gnu general",
     "version 3|license 3|v3|gplv3|or 3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license", "gpl", "gnu general"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd",
     "source", "binary", "with"),
    ("licensed under a creative commons attribution noncommercial license", "cc-by-nc", "noncommercial|non commercial"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl", "mozilla"),
]
THRESHOLD = 0.8

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin."""
    texts = texts.lowered()
    starts, ends, bounds = texts.spans(_SEPARATORS)
    return span_hashes(texts.data, starts, ends), bounds


def _phrase_words(phrase: str) -> np.ndarray:
    return _words(next(texts_of(pa.array([phrase]))))[0]


@dataclass(frozen=True)
class Template:
    """A notice as a set of words, the rarest first, and the alternatives of each run that a block must hold."""

    label: str
    words: np.ndarray
    needed: int
    longest: int
    required: list[list[np.ndarray]]

    @classmethod
    def of(cls, notice: str, label: str, required: list[str], frequency: dict[int, int], threshold: float) -> Template:
        words = np.unique(_phrase_words(notice))
        order = np.lexsort((words, [frequency.get(int(w), 0) for w in words]))
        needed = math.ceil(threshold * len(words))
        # A longer block would hold the words too thinly to be the notice.
        return cls(label, words[order], needed, math.ceil(len(_phrase_words(notice)) / threshold),
                   [[_phrase_words(run) for run in runs.split("|")] for runs in required])

    @property
    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.needed + 1]

    def best_share(self, words: np.ndarray, at: int) -> float:
        """Largest share of the template in a block around word ``at`` that holds what is required."""
        low = max(0, at - self.longest + 1)
        near = words[low:at + self.longest]
        blocks = max(1, len(near) - self.longest + 1)
        first = np.arange(blocks)
        ends = np.minimum(first + self.longest, len(near))

        def holds(run: np.ndarray) -> np.ndarray:
            last = np.zeros(len(near), bool)
            last[len(run) - 1:] = True
            for k, word in enumerate(run[::-1]):
                last[k:] &= near[:max(0, len(near) - k)] == word
            seen = np.concatenate([[0], np.cumsum(last)])
            return seen[ends] > seen[np.minimum(first + len(run) - 1, ends)]

        held = np.sum([holds(self.words[k:k + 1]) for k in range(len(self.words))], axis=0)
        if held.max() >= self.needed:
            for runs in self.required:
                held = held * np.any([holds(run) for run in runs], axis=0)
        return float(held.max()) / len(self.words)


def word_frequencies(docs: DataFrame, words: np.ndarray, text: str = "text") -> dict[int, int]:
    """How often each of ``words`` (sorted hashes) stands in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                found, _ = _words(texts)
                place = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(place[words[place] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["place", "uses"])

    rows = docs.select(text).mapInArrow(count, "place long, uses long").groupBy("place").agg(F.sum("uses").alias("uses"))
    return {int(words[row["place"]]): row["uses"] for row in rows.collect()}


def scan_texts(texts: Texts, phrases: list[tuple[np.ndarray, str]], templates: list[Template]) -> list[list]:
    """Columns n_words, n_base, first_word, last_word, base_labels, labels and score."""
    words, bounds = _words(texts)
    counts = np.zeros(len(texts), np.int64)
    first, last = [None] * len(texts), [None] * len(texts)
    base, labels, score = [set() for _ in counts], [set() for _ in counts], np.zeros(len(texts))
    for phrase, label in phrases:
        starts = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
        for k in range(1, len(phrase)):
            starts = starts[words[starts + k] == phrase[k]]
        owner = np.searchsorted(bounds, starts, "right") - 1
        whole = starts + len(phrase) <= bounds[owner + 1]
        for i, at in zip(owner[whole].tolist(), (starts - bounds[owner])[whole].tolist()):
            counts[i] += 1
            first[i] = at if first[i] is None else min(first[i], at)
            last[i] = at if last[i] is None else max(last[i], at)
            base[i].add(label)
            score[i] = 1.0
    for template in templates:
        hits = np.flatnonzero(np.isin(words, template.prefix))
        owner = np.searchsorted(bounds, hits, "right") - 1
        for i, at in zip(owner.tolist(), hits.tolist()):
            share = template.best_share(words[bounds[i]:bounds[i + 1]], at - int(bounds[i]))
            if share * len(template.words) >= template.needed - 1e-9:
                labels[i].add(template.label)
                score[i] = max(score[i], share)
    return [np.diff(bounds), counts, first, last, [",".join(sorted(b)) for b in base],
            [",".join(sorted(b | found)) for b, found in zip(base, labels)], score]


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, ...]] = TEMPLATES,
                  threshold: float = THRESHOLD, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with the licence notices in its whole text.

    Columns: doc_id, n_words; n_base, first_word and last_word (places where a
    phrase stands, from 0; null without one); base_labels of the phrases;
    labels of phrases and templates; score, the largest share of a notice that
    was found. Null and empty texts have no words and empty labels. Other
    columns of ``docs`` are not read.
    """
    vocabulary = np.unique(np.concatenate([_phrase_words(notice) for notice, *_ in templates]))
    frequency = word_frequencies(docs, vocabulary, text)
    ordered = [Template.of(notice, label, required, frequency, threshold) for notice, label, *required in templates]
    searched = [(_phrase_words(phrase), label) for phrase, label in phrases]
    chosen = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = chosen.schema["doc_id"].dataType.simpleString()
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                found = [pa.array(c, kind) for c, kind in zip(scan_texts(texts, searched, ordered), kinds.values())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *found], ["doc_id", *kinds])

    return chosen.mapInArrow(scan, f"doc_id {key_type}, n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, score double")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
