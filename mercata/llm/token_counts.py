"""Token counts of whole texts, without keeping their ids.

A byte-level tokenizer splits a text into words before it merges anything, so
a text may be cut between two words and the counts of the parts added. Texts
are cut into such pieces, pieces seen before are looked up, and the others go
to the tokenizer in batches of about equal size in bytes. Only their lengths
are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercata.sources.tables import read_table

LONGEST_SEQUENCE = 512
BATCH_BYTES = 1 << 18
MOST_PIECES = 400_000
GROUP_PIECES = 100_000

# A space joins the word after it; a line break begins a piece after anything but white space, and so does
# punctuation after a letter or digit.
_BETWEEN_WORDS = re.compile(r"(?= \S)|(?<=\S)(?=\n)|(?<=[^\W_])(?=[.,;:!?])")
# Further places where words always part: letter and digit, and after ideographic punctuation.
_INSIDE_LONG = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[。！？，、])(?=[^\W_])")
_LONG_PIECE = 1 << 14


class TokenLengths:
    """Counts tokens as the tokenizer file at ``path`` gives them, without begin or end tokens.

    For byte-level tokenizers that split words with the usual pattern (an
    optional space, then letters, digits or signs). A special string inside a
    text is one token, as the tokenizer treats it by default.
    """

    def __init__(self, path: str, most_pieces: int = MOST_PIECES):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {"": 0}
        self._most_pieces = most_pieces

    @classmethod
    @lru_cache(maxsize=2)
    def shared(cls, path: str) -> TokenLengths:
        """One table of pieces for all tasks of a Python process."""
        return cls(path)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if len(self._known) > self._most_pieces:
            self._known = {"": 0}
        totals = [0] * len(texts)
        for batch in _grouped(_pieces(texts)):
            self._learn(set().union(*(pieces for _, pieces in batch)).difference(self._known))
            for text, pieces in batch:
                totals[text] += sum(map(self._known.__getitem__, pieces))
        return totals

    def _learn(self, pieces: Iterable[str]) -> None:
        for batch in _balanced(pieces):
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self._known.update(zip(batch, map(len, encoded)))


def _pieces(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Each text's number with pieces that can be counted by themselves, some thousand at a time."""
    for text, content in enumerate(texts):
        found = _BETWEEN_WORDS.split(content)
        for at in range(0, len(found), GROUP_PIECES):
            part = found[at:at + GROUP_PIECES]
            if max(map(len, part)) > _LONG_PIECE:
                part = [p for piece in part for p in (_INSIDE_LONG.split(piece) if len(piece) > _LONG_PIECE else [piece])]
            yield text, part


def _grouped(parts: Iterable[tuple[int, list[str]]]) -> Iterator[list[tuple[int, list[str]]]]:
    """Parts of several texts together, about ``GROUP_PIECES`` pieces each time."""
    group, size = [], 0
    for part in parts:
        group.append(part)
        size += len(part[1])
        if size >= GROUP_PIECES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _balanced(pieces: Iterable[str], most_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Batches of about ``most_bytes``; a longer piece is a batch of its own."""
    batch, size = [], 0
    for piece in pieces:
        length = len(piece.encode("utf-8", "surrogatepass"))
        if batch and size + length > most_bytes:
            yield batch
            batch, size = [], 0
        batch.append(piece)
        size += length
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LONGEST_SEQUENCE, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Null and empty texts have no tokens. Texts of any length are counted
    whole; only a run without spaces, digits or punctuation is held as one
    piece. Repeated rows and null ids are counted like any other. Other
    columns of ``docs`` are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    chosen = docs.select(F.col(key).alias("doc_id"), F.octet_length(content).cast("long").alias("n_bytes"),
                         content.alias("text"))
    key_type = chosen.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths.shared(tokenizer)
        for batch in batches:
            tokens = lengths.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return (chosen.mapInArrow(counted, f"doc_id {key_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, marking those beyond 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), default_tokenizer())
