"""Pack tokenised documents into training sequences by best fit.

Packing moves in steps that each place all pieces of one length, longest
first. A step looks up the smallest free gap that still holds the length (its
successor among the gap sizes), gives the gaps to pieces by rank, and puts the
shrunken gaps back. Pieces of one length are interchangeable, so the steps
need only the number of pieces per length: a table that the sequence length
bounds, whatever the size of the corpus. The documents themselves stay
distributed. They get their rank within their length, and the rank tells each
piece its sequence and offset.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.numbering import numbered_within
from mercata.llm.storage import stored
from mercata.llm.tokens import WordTokens
from mercata.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
PLAN_SCHEMA = "length int, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start, length, ids_crc32 (over
    little-endian 32-bit ids) and, on request, ids. Only documents longer
    than ``capacity`` have more than one piece. Null and empty texts are the
    end id alone.
    """
    chosen = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = chosen.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, piece int, start long, length int, ids_crc32 long" + (
        ", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.shared(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        # Few documents at a time, so their ids are never held for a whole batch.
        for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, content in enumerate(batch.column(1)):
                packed = tokens.encode(content.as_py()) + end
                for piece, low in enumerate(range(0, len(packed), step)):
                    part = packed[low:low + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(low // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
            # Workers stay for later tasks; what they have freed should not count against the executor.
            del columns, ids
            pa.default_memory_pool().release_unused()

    return chosen.mapInArrow(cut, schema)


def best_fit_steps(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; rows as in ``PLAN_SCHEMA``.

    The pieces of a length ranked ``first_rank`` to ``last_rank`` fill
    consecutive sequences from ``first_sequence`` on, ``per_sequence`` pieces
    side by side in each, from ``first_offset``. The result equals placing the
    pieces one by one, longest first, each into the fullest sequence that
    still holds it.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, count)
    free = np.zeros(capacity + 1, bool)
    opened, plan = 0, []

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            heappush(gaps.setdefault(gap, []), (first, count))
            free[gap] = True

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            ahead = int(np.argmax(free[length:]))
            gap = length + ahead
            if free[gap]:
                first, count = heappop(gaps[gap])
                free[gap] = bool(gaps[gap])
            else:
                gap = capacity
                first, count = opened, -(-left // (capacity // length))
                opened += count
            fit = gap // length
            used = min(count, left // fit)
            if used:
                placed = used * fit
            else:
                used, fit, placed = 1, left, left
            plan.append((length, rank, rank + placed - 1, fit, first, capacity - gap))
            put(gap - fit * length, first, used)
            put(gap, first + used, count - used)
            rank, left = rank + placed, left - placed
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read more than once and must be stored, with a ``number`` of
    its own for each row. Every sequence is filled from offset 0 without gaps
    between its pieces.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_steps(counts, capacity), PLAN_SCHEMA)
    order = [F.col("doc_id").asc_nulls_last(), F.col("piece"), F.col("ids_crc32")]
    # Copies of a document have equal pieces, which only the row's number deals over many buckets.
    ranked = numbered_within(pieces, "length", F.xxhash64("number"), order, "rank", sum(counts.values()))
    # The plan has a few rows for each length, at most ``capacity`` lengths.
    placed = ranked.join(F.broadcast(plan), "length").where("rank BETWEEN first_rank AND last_rank")
    step = F.col("rank") - F.col("first_rank")
    return (placed.withColumn("sequence_id", F.col("first_sequence") + F.floor(step / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + step % F.col("per_sequence") * F.col("length"))
            .drop("rank", "number", *[c for c in plan.columns if c != "length"]))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Tokenise and pack; one row per piece with its place.

    Columns of :func:`tokenised_pieces` plus sequence_id and offset. With
    ``with_ids`` the rows hold everything needed to write the sequences.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer, capacity, end_id, text, key, with_ids)
                    .withColumn("number", F.monotonically_increasing_id()), "pieces")
    placed = place_pieces(pieces, capacity)
    columns = ["doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
