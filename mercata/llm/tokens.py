"""Token ids of whole texts, word by word.

The tokenizer never joins characters across white space, so a text's ids are
the ids of its words in order. Words repeat, which makes looking them up many
times faster than encoding every text.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Separators that str.split() knows and the tokenizer does not.
_ODD_SEPARATORS = re.compile("[\x1c-\x1f]")
# Latin letters (but for the one whose lower case is a letter and a mark), then
# ASCII signs other than the apostrophe, which may begin a contraction.
_PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-&(-/:-@[-`{-~]*)")


class _ByteLetters(dict):
    """Character code to the letters that stand for its UTF-8 bytes in a vocabulary."""

    def __missing__(self, code: int) -> str:
        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokens(dict):
    """Word to its ids, packed as little-endian 32-bit numbers.

    For lower-case byte-level tokenizers that drop white space and encode
    words by themselves. Once ``most_words`` are stored, further words are
    encoded each time; frequent words are met early and so are in the table.
    """

    def __init__(self, path: str, most_words: int = 200_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _ByteLetters()
        self._most_words = most_words

    @classmethod
    @lru_cache(maxsize=2)
    def shared(cls, path: str) -> WordTokens:
        """One table for all tasks of a Python process."""
        return cls(path)

    def encode(self, text: str) -> bytes:
        if _ODD_SEPARATORS.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            ids = self._whole(word)
        elif plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        else:
            letters = word.lower().translate(self._letters)
            ids = _packed([token.id for token in self._model.tokenize(letters)])
        if len(self) < self._most_words:
            self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()
