"""Words and span hashes of many texts at once, as NumPy arrays over Arrow buffers.

Operators that need every word of every text work on slices of Arrow batches.
A slice's texts lie in one byte array, so finding words and hashing any run of
bytes or words are a few array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # the arrays over a slice take some 80 times its size
SPACE = b" \t\n\x0b\x0c\r"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


NOT_SPACE = ~byte_set(SPACE)


class Spans:
    """Hashes of any run of a sequence, each from two prefix sums.

    The hash is a polynomial modulo 2**64 over well-mixed values; the run's
    length takes part in it.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(_powers[0]) <= n:
            size = max(2 * len(_powers[0]), n + 1)
            for i, base in enumerate((_BASE, _BASE_INVERSE)):
                steps = np.full(size, base, _U)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self._sums = np.zeros(n + 1, _U)
        np.cumsum(values * _powers[0][:n], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = (self._sums[end] - self._sums[start]) * _powers[1][start]
        return mix(total + (end - start).astype(_U) * _U(0xD6E8FEB86659FD93))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins (one more than texts).

    A null counts as an empty text.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice has about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, bounds = utf8(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte span of every word, and the number of each text's first word.

    A word is a longest run of bytes that ``in_word`` names; it never crosses
    from one text into the next.
    """
    inside = in_word[data]
    edges = np.unique(bounds)
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[edges] = False
    after[edges] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return start, end, np.searchsorted(start, bounds)


def gather(lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Positions start[0], start[0]+1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - lengths), lengths)


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow binary array over runs of a byte array (copied once)."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())
