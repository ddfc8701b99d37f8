"""Find damaged chat turns and repair conversations with the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn. Turns are kept, given another role, deleted or inserted
(see :mod:`mercata.llm.edit_paths` for the costs and how the edits are found).

Spark brings the turns of a conversation together in order. A task then reads
them as a stream: it holds the turns whose edits are not settled yet and a
short digest of each different turn, never a whole conversation.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.edit_paths import DELETE, FILLED, INSERT, KEEP, NEXT, START, USER, EditPlan

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
SETTLE_EVERY = 256
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


class EditedTurn(NamedTuple):
    """One edit with the turn it gives; deleted turns keep their role and text."""

    edit: str
    turn: int | None
    role: str
    text: str
    fault: str | None


class Repair:
    """The edits of one conversation, whose turns come in order; counts and costs are full once all are read."""

    def __init__(self, turns: Iterable[tuple[int | None, str | None, str | None]]):
        self._turns = turns
        self._waiting: deque[tuple[int | None, str, str, str | None]] = deque()
        self._state = START
        self.faults: Counter[str | None] = Counter()
        self.cost = self.illegal = self.numbered = 0
        self.first = self.last = None

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return 0 if self.first is None else self.last - self.first + 1 - self.numbered

    def __iter__(self) -> Iterator[EditedTurn]:
        plan, seen, before = EditPlan(), set(), None
        for count, (turn, role, text) in enumerate(self._turns, 1):
            role, text = " " if role is None else role, " " if text is None else text
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbered += 1
            self.illegal += before is not None and before + role[:1] not in LEGAL_NEIGHBOURS
            before = role[:1]

            digest = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
            fault = _fault(text, digest in seen)
            seen.add(digest)
            self.faults[fault] += 1
            self._waiting.append((turn, role, text, fault))
            plan.add(role[:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED)
            if count % SETTLE_EVERY == 0:
                yield from self._edited(plan.settled())
        self.cost, edits = plan.finish()
        yield from self._edited(edits)

    def _edited(self, edits: str) -> Iterator[EditedTurn]:
        for edit in edits:
            turn, role, text, fault = (None, "", "", None) if edit == INSERT else self._waiting.popleft()
            if edit == KEEP:
                self._state = NEXT[self._state, role[:1]]
            elif edit != DELETE:
                self._state = FILLED[self._state]
                role = "user" if self._state == USER else "assistant"
            yield EditedTurn(edit, turn, role, text, fault)


def _fault(text: str, repeated: bool) -> str | None:
    content = text.rstrip(SPACES)
    if not content:
        return BLANK
    if repeated:
        return DUPLICATE
    return None if content.endswith(SENTENCE_ENDS) else TRUNCATED


def _arrow_types(schema: str) -> list[pa.DataType]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return [kinds[field.split()[1]] for field in schema.split(", ")]


def _conversations(turns: DataFrame, key: str, schema: str, rows_of: Callable[[Repair], Iterable[tuple]]) -> DataFrame:
    """Rows (key, ...) that ``rows_of`` makes from each conversation's repair."""
    ordered = (turns.select(F.col(key).alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    key_type = ordered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *[field.split()[0] for field in schema.split(", ")]]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None

        def turns_read() -> Iterator[tuple]:
            nonlocal types
            for batch in batches:
                types = types or [batch.schema.field("conv_id").type, *_arrow_types(schema)]
                yield from zip(*[column.to_pylist() for column in batch.columns])

        rows = ((conversation, *row) for conversation, own in groupby(turns_read(), itemgetter(0))
                for row in rows_of(Repair(turn[1:] for turn in own)))
        for some in batched(rows, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), types)], names)

    return ordered.mapInArrow(repaired, f"conv_id {key_type}, {schema}")


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per edit, in order of ``place``: conv_id, place, edit, turn, role, text and fault.

    ``turns`` has the columns conv_id, turn, role and text. Leaving out the
    rows with edit ``D`` gives the repaired conversations. For faults, ties
    and nulls see :func:`repair_report`.
    """
    def rows(repair: Repair) -> Iterator[tuple]:
        return ((place, *edited) for place, edited in enumerate(repair))

    return _conversations(turns, key, "place long, edit string, turn long, role string, text string, fault string", rows)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and a digest of the result.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated (turns by their first fault: no text, role and text seen
    earlier, no sentence end), illegal (neighbouring roles out of order),
    cost, audit (the edits' initials) and repaired_sha256 (over the repaired
    ``role:text`` lines).

    Turns are read by number, null first, and equal numbers by role and text.
    A null role or text counts as one space, null ids are one conversation,
    and fully repeated rows are duplicates. Ids that only ``conversations``
    has are reported without faults and edits. Other columns are not read.
    """
    def rows(repair: Repair) -> Iterator[tuple]:
        audit, digest, between = [], sha256(), b""
        for edited in repair:
            audit.append(edited.edit)
            if edited.edit != DELETE:
                digest.update(between + f"{edited.role}:{edited.text}".encode("utf-8", "surrogatepass"))
                between = b"\n"
        faults = [repair.faults[kind] for kind in (BLANK, DUPLICATE, TRUNCATED)]
        yield repair.gaps, *faults, repair.illegal, repair.cost, "".join(audit), digest.hexdigest()

    report = _conversations(turns, key, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                        "audit string, repaired_sha256 string", rows)
    if conversations is None:
        return report
    every = conversations.select(F.col(key).alias("id")).distinct()
    unedited = {"audit": F.lit(""), "repaired_sha256": F.lit(sha256().hexdigest())}
    return (every.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"),
                    *[F.coalesce(c, unedited.get(c, F.lit(0).cast("long"))).alias(c) for c in report.columns[1:]]))
