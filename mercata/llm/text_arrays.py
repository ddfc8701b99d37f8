"""Words, lines and their hashes over whole batches of texts, as numpy arrays.

An Arrow string column is one run of UTF-8 bytes with an offset per text.
Splitting and hashing work on that run at once, so no Python object is made
for a word. Separators are ASCII bytes, which never occur inside a UTF-8
character, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BLOCK = 1 << 18

_random = np.random.RandomState(7)
_BYTE_CODES = _random.randint(1, 1 << 62, 256).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one finishing step)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSE_POWERS = _powers(_BASE_INVERSE, _BLOCK)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, in ascending order of start.

    Spans must not overlap. They are hashed in blocks, so memory does not
    follow the length of the text; a span longer than a block is cut into
    block-sized parts whose hashes are combined.
    """
    out = np.zeros(len(starts), np.uint64)
    lengths = (ends - starts).astype(np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        if ends[at] - first > _BLOCK:
            value = np.uint64(0)
            for low in range(int(first), int(ends[at]), _BLOCK):
                part = data[low:min(low + _BLOCK, int(ends[at]))]
                total = (_BYTE_CODES[part] * _POWERS[:len(part)]).sum(dtype=np.uint64)
                value = mixed(np.array([value * _BASE + total], np.uint64))[0]
            out[at] = value
            at += 1
            continue
        block = data[first:ends[stop - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[block] * _POWERS[:len(block)], out=sums[1:])
        low, high = starts[at:stop] - first, ends[at:stop] - first
        # A span may start at the end of the block only if it is empty.
        out[at:stop] = (sums[high] - sums[low]) * _INVERSE_POWERS[np.minimum(low, _BLOCK - 1)]
        at = stop
    return mixed(out + lengths * _BASE)


class Texts:
    """Some texts as one byte array; ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """A-Z in lower case; other letters stay as they are."""
        return Texts(LOWER[self.data], self.bounds, self.first)

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the non-empty runs of other bytes, and where each text's runs begin."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(separators[self.data], out=inside[1:-1])
        cuts = np.zeros(len(self.data) + 1, bool)
        cuts[self.bounds] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one small number per byte over each text."""
        return sums_between(values, self.bounds)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column in chunks of about ``chunk_bytes``, whole texts each; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        stop = min(len(column), max(stop, first + 1))
        low = offsets[first]
        yield Texts(data[low:offsets[stop]], offsets[first:stop + 1] - low, first)
        first = stop


def owners(bounds: np.ndarray) -> np.ndarray:
    """For items dealt to texts by ``bounds``, the text of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and where each text's windows begin.

    A text with fewer words has no window. Window ``i`` of a text starts at
    its word ``i``.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = value * _BASE + words[at + k]
    return mixed(value), starts
