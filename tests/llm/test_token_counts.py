"""Token counts against the tokenizer on whole texts."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from mercata.llm import token_counts
from mercata.llm.token_counts import TokenLengths, count_tokens, default_tokenizer

SIGNS = [*"ab1'.,_!? \n\t\r", "  ", "\n\n", "　", "\x1c", "\x85", " ", "'s", " '", "<|endoftext|>", "é", "日", "。",
         "²", "́", "❤", "word", " word"]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("long_piece", [0, 1 << 14])
def test_pieces_add_up_to_the_whole_text(whole, monkeypatch, long_piece):
    monkeypatch.setattr(token_counts, "_LONG_PIECE", long_piece)
    monkeypatch.setattr(token_counts, "GROUP_PIECES", 7)
    draws = random.Random(long_piece)
    texts = ["".join(draws.choices(SIGNS, k=draws.randint(0, 15))) for _ in range(8000)]
    assert TokenLengths(default_tokenizer(), most_pieces=500).count(texts) == [whole(text) for text in texts]


def test_every_row_is_counted(docs, texts, no_docs, whole):
    found = count_tokens(docs, default_tokenizer(), limit=50).collect()
    expected = [(key, len((text or "").encode()), whole(text or ""), whole(text or "") > 50) for key, text in texts]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert count_tokens(no_docs, default_tokenizer()).collect() == []


def test_a_long_text_without_spaces(whole):
    text = "longrun1" * 40_000 + "。" + "x1" * 30_000
    assert TokenLengths(default_tokenizer()).count([text]) == [whole(text)]
