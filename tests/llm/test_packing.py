"""Packing as an exact round trip."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercata.llm import numbering, packing
from mercata.llm.packing import best_fit_steps, pack_documents
from mercata.llm.tokens import WordTokens


@pytest.mark.parametrize("capacity", [64, 4096])
def test_sequences_hold_every_document(docs, texts, tokenizer, capacity):
    reference = Tokenizer.from_file(tokenizer)
    rows = pack_documents(docs, tokenizer, capacity, with_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.ids))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= capacity
    for key in (1, 4, 5, 7, 8, 11):
        text = dict(texts)[key] or ""
        ids = [i for _, part in sorted(pieces[key]) for i in part]
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 1]


def test_equal_pieces_are_numbered_in_many_buckets(spark, tokenizer, monkeypatch):
    dealt = []

    def watched(df, group, spread, *others):
        dealt.append(df.select(spread % 7).distinct().count())
        return numbering.numbered_within(df, group, spread, *others)

    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(packing, "numbered_within", watched)
    copies = spark.range(400).selectExpr("1L AS doc_id", "'same words' AS text")
    rows = pack_documents(copies, tokenizer, 64).collect()
    assert dealt[0] > 1
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows) == 400


def test_steps_equal_best_fit_one_by_one():
    draws = np.random.RandomState(4)
    lengths = sorted(draws.randint(1, 101, 700).tolist(), reverse=True)
    free = []
    for length in lengths:
        fitting = [gap for gap in free if gap >= length]
        gap = min(fitting) if fitting else 100
        if fitting:
            free.remove(gap)
        free.append(gap - length)
    plan = best_fit_steps({n: lengths.count(n) for n in set(lengths)}, 100)
    used = defaultdict(int)
    for length, low, high, fit, first, _ in plan:
        for rank in range(high - low + 1):
            used[first + rank // fit] += length
    assert sorted(100 - n for n in used.values()) == sorted(free)


def test_word_table_equals_the_tokenizer(tokenizer):
    reference, table = Tokenizer.from_file(tokenizer), WordTokens(tokenizer, most_words=5)
    for text in ["İstanbul ΟΔΟΣ ΣΑΣ.", "don't can't I'M x''' 's", "áb é ́x", "foo\x1cbar", "a<|endoftext|> x<| y",
                 "12,3.4!!? && ***", "“Quote” ‘s word.'s", "日本 語 ﬁne ß ẞ ǅ", "tabs\tand wide spaces"]:
        assert table.encode(text) == np.array(reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_no_documents(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).count() == 0
