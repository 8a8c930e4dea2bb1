"""Words of whole Arrow text columns, found and fingerprinted with numpy.

A word is a maximal run of bytes other than space and the control characters 9 to 13.
Those bytes never occur inside a multi-byte UTF-8 character, so words can be cut on the
encoded text, for many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; numpy needs some forty times as much for its work arrays.
BLOCK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """Fingerprints of spans of one sequence of 64-bit values, equal for equal content."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, values: np.ndarray):
        cls = SpanHasher
        if len(cls._powers) <= len(values):
            size = max(2 * len(cls._powers), len(values) + 1)
            steps = np.full(size, _BASE)
            steps[0] = 1
            cls._powers = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            cls._inverses = np.multiply.accumulate(steps)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * cls._powers[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self._inverses[starts]
        return mix(found + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several documents; word k of document d is ``first[d] + k``."""

    data: np.ndarray  # the documents' UTF-8 bytes, one after another
    bounds: np.ndarray  # document d holds data[bounds[d]:bounds[d + 1]]
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of every word."""
        return SpanHasher(_BYTE_VALUES[self.data]).spans(self.starts, self.ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each value begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array) -> Words:
    """Cut every value of a text column into words."""
    data, bounds = text_bytes(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[bounds] = False  # a word ends with its document
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[bounds] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        row = 0
        while row < batch.num_rows:
            begun = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, begun + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] of them), then the same for each other pair."""
    total = np.cumsum(counts)
    if not len(total) or not total[-1]:
        return np.empty(0, dtype=np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - counts), counts)
