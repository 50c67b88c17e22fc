"""Byte-level BPE over a table of merge ranks, encoding and decoding.

A pre-token that is in the vocabulary as a whole is found through a minimal
perfect hash: as many slots as tokens, one probe, no chains.  Any other is
merged pair by pair, with a heap of candidate merges over a linked list of its
bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.memo import Memo
from tarmac.llm.pretokens import pretokens

_U = np.uint64


def _hashes(strings: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(strings), np.uint8)
    end = np.cumsum([len(s) for s in strings])
    return arrays.Spans(arrays.BYTE_VALUES[data]).hash(np.concatenate([[0], end[:-1]]), end)


class PerfectHash:
    """Slots 0..n-1 for n distinct hashes, by hashing and displacing small buckets."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.shift = np.zeros(n // 4 + 1, np.int64)
        bucket = (hashes % _U(len(self.shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        taken = np.zeros(n, bool)
        self.slot_of = np.zeros(n, np.int64)
        groups.sort(key=len, reverse=True)
        alone = next((i for i, g in enumerate(groups) if len(g) == 1), len(groups))
        for own in groups[:alone]:
            tried, free = 0, np.zeros(0, np.int64)
            while not len(free):  # a few hundred displacements at a time
                shifts = np.arange(tried + 1, tried + 257)
                slots = self._displaced(hashes[own], shifts[:, None])
                apart = (np.diff(np.sort(slots, 1), axis=1) > 0).all(1)
                free = np.flatnonzero(apart & ~taken[slots].any(1))
                tried += len(shifts)
            slots, shift = slots[free[0]], int(shifts[free[0]])
            taken[slots] = True
            self.slot_of[own] = slots
            self.shift[bucket[own[0]]] = shift
        for own, slot in zip(groups[alone:], np.flatnonzero(~taken).tolist()):
            self.slot_of[own] = slot
            self.shift[bucket[own[0]]] = -slot - 1  # a lone key names its slot
        self.n = n

    def _displaced(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (arrays.mix(hashes + shift.astype(_U)) % _U(len(self.slot_of))).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        shift = self.shift[(hashes % _U(len(self.shift))).astype(np.int64)]
        return np.where(shift < 0, -shift - 1, self._displaced(hashes, shift))


class Vocabulary:
    """Tokens by merge rank; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = list(ranks)
        hashes = _hashes(tokens)
        self.hash = PerfectHash(hashes)
        self.tokens: list[bytes] = [b""] * len(tokens)
        for token, slot in zip(tokens, self.hash.slot_of.tolist()):
            self.tokens[slot] = token
        size = max(ranks.values()) + 1
        by_id = [b""] * size
        for token, i in ranks.items():
            by_id[i] = token
        self.spelling = np.frombuffer(b"".join(by_id), np.uint8)
        self.length = np.fromiter(map(len, by_id), np.int64, size)
        self.begin = np.cumsum(self.length) - self.length
        self.digest = hashlib.sha256(self.spelling.tobytes() + self.length.tobytes()).digest()

    @classmethod
    def from_lines(cls, lines: list[str]) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        pairs = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, strings: list[bytes]) -> list[list[int]]:
        """Ids of whole pre-tokens."""
        slots = self.hash.slots(_hashes(strings)).tolist()
        return [
            [self.ranks[s]] if self.tokens[slot] == s else self.merge(s)
            for s, slot in zip(strings, slots)
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        n, ranks = len(piece), self.ranks
        after = list(range(1, n + 2))  # a live part at i ends where the next begins
        before = list(range(-1, n))
        live = [True] * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not live[i] or middle >= n or after[middle] != end:
                continue  # one of the two parts has been merged since
            live[middle] = False
            after[i] = end
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            left = before[i]
            if left >= 0 and (r := ranks.get(piece[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        return [ranks[piece[i : after[i]]] for i in range(n) if live[i]]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' bytes, and each token's length."""
        length = self.length[ids]
        return self.spelling[arrays.gather(length, self.begin[ids])], length


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file (any path Spark reads) and send the vocabulary to the executors."""
    lines = [r[0] for r in spark.read.text(path).toLocalIterator()]
    return spark.sparkContext.broadcast(Vocabulary.from_lines(lines))


@functools.lru_cache(maxsize=2)
def _memo_of(digest: bytes) -> list[Memo]:
    """A place for the memo of one vocabulary, kept between a worker's tasks."""
    return []


def memo(vocabulary: Broadcast) -> Memo:
    held = _memo_of(vocabulary.value.digest)
    if not held:
        held.append(Memo(vocabulary.value.encode))
    return held[0]


Batches = Iterator[pa.RecordBatch]


def _encoder(vocabulary: Broadcast):
    def run(batches: Batches) -> Batches:
        known = memo(vocabulary)
        for batch in arrays.slices(batches):
            data, bounds = arrays.utf8(batch.column("text"))
            at, first = pretokens(data, bounds)
            ids, count = known.encode(data, at[:-1], at[1:])
            ends = np.concatenate([[0], np.cumsum(count)])[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                ["doc_id", "ids"],
            )

    return run


def _decoder(vocabulary: Broadcast):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column("ids")
            count = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, length = vocabulary.value.decode(ids.flatten().to_numpy(zero_copy_only=False))
            ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(count)])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, arrays.binary_column(data, ends)], [*batch.schema.names, "decoded"]
            )

    return run


def _texts(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"


def encode(
    docs: DataFrame, vocabulary: Broadcast, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, ids) of every row: the whole text's token ids.

    A null or empty text has an empty list.  Ids may be null or repeated; other
    columns are ignored.
    """
    rows, schema = _texts(docs, id_column, text_column)
    return rows.mapInArrow(_encoder(vocabulary), schema)


def decode(tokens: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes its ``ids`` stand for (null ids: none)."""
    tokens = tokens.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(_decoder(vocabulary), f"{schema}, decoded binary")


def round_trip(
    docs: DataFrame, vocabulary: Broadcast, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``decode(encode(docs))`` in one pass: (doc_id, ids, decoded)."""
    encoder, decoder = _encoder(vocabulary), _decoder(vocabulary)
    rows, schema = _texts(docs, id_column, text_column)
    return rows.mapInArrow(lambda batches: decoder(encoder(batches)), f"{schema}, decoded binary")
