"""Token ids of byte strings already encoded, looked up for a whole slice at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from tarmac.llm import arrays

Encode = Callable[[list[bytes]], Sequence[Sequence[int]]]


class _Store:
    """A growing flat array of values and where each entry's part of it lies."""

    def __init__(self, dtype: type):
        self.values, self.used = np.zeros(1 << 16, dtype), 0
        self.at, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def insert(self, place: np.ndarray, values: np.ndarray, count: np.ndarray) -> None:
        if self.used + len(values) > len(self.values):
            more = np.zeros(max(len(values), len(self.values)), self.values.dtype)
            self.values = np.concatenate([self.values, more])
        self.values[self.used : self.used + len(values)] = values
        self.at = np.insert(self.at, place, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, place, count)
        self.used += len(values)


class Memo:
    """Encodes spans of a byte array; each distinct string goes to ``encode`` once.

    Results are kept in flat arrays, about 60 bytes a string.  With ``limit``
    strings held, the memo starts anew, which costs time but changes no result.
    Strings are found by a 64-bit hash and then compared byte by byte, so two
    strings of the same hash never get each other's ids.
    """

    def __init__(self, encode: Encode, limit: int = 1_500_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._ids, self._bytes = _Store(np.int32), _Store(np.uint8)

    def _learn(self, keys: np.ndarray, strings: list[bytes]) -> None:
        """Add sorted new keys."""
        found = self._encode(strings)
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for one in found for i in one), np.int32, int(count.sum()))
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._ids.insert(place, ids, count)
        size = np.fromiter(map(len, strings), np.int64, len(strings))
        self._bytes.insert(place, np.frombuffer(b"".join(strings), np.uint8), size)

    def _differ(self, place: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which spans are not the string that is held at ``place``."""
        size = end - start
        wrong = self._bytes.count[place] != size
        right = np.flatnonzero(~wrong)
        size = size[right]
        held = self._bytes.values[arrays.gather(size, self._bytes.at[place[right]])]
        unlike = np.flatnonzero(held != data[arrays.gather(size, start[right])])
        wrong[right[np.searchsorted(np.cumsum(size), unlike, "right")]] = True
        return np.flatnonzero(wrong)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All spans' ids, one span after the other, and how many each has."""
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        hashes = arrays.Spans(arrays.BYTE_VALUES[data]).hash(start, end)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.isin(keys, self._keys, assume_unique=True)
        if not known.all():
            if len(self._keys) + int((~known).sum()) > self._limit:
                self._clear()
                known[:] = False
            new = first[~known]
            raw = data.tobytes()
            self._learn(keys[~known], [raw[s:e] for s, e in zip(start[new].tolist(), end[new].tolist())])
        place = np.searchsorted(self._keys, keys)[which]
        at, count, ids = self._ids.at[place], self._ids.count[place], self._ids.values
        if len(other := self._differ(place, data, start, end)):
            found = self._encode([data[start[i] : end[i]].tobytes() for i in other])
            count[other] = [len(one) for one in found]
            at[other] = len(ids) + np.cumsum(count[other]) - count[other]
            ids = np.concatenate([ids, *(np.asarray(one, np.int32) for one in found)])
        return ids[arrays.gather(count, at)], count
