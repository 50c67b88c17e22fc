"""Byte-level BPE for many words at once, in rounds of array operations.

The symbols of many words lie in one flat array.  In every round each word joins
its neighbours of lowest rank, wherever they occur in it; ranks are found by
binary search over the sorted keys of all pairs that can be joined.  A round
costs a few array operations however many words there are, and words that can't
be joined further leave the array.

Long unbroken words would need thousands of rounds.  Since no token is longer
than ``reach`` bytes, what happens further away than that cannot decide whether
two neighbours are joined.  So a long word joins every pair of lowest rank
within its reach at once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.memo import Memo
from tarmac.llm.pretokens import library_classes, pretokens

NONE = np.iinfo(np.int64).max

# Tokens are spelled with one visible character a byte: these bytes stand for
# themselves, the others for the characters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_of() -> dict[str, int]:
    hidden = [b for b in range(256) if b not in VISIBLE]
    return {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """A byte-level BPE model in the JSON format of the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        parts = json.loads(tokenizer_json)
        model, added = parts["model"], parts["added_tokens"]
        self.digest = hashlib.sha256(tokenizer_json.encode()).digest()
        self.classes = library_classes()
        self.special = {t["content"].encode(): t["id"] for t in added}
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in added)
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or not plain:
            raise ValueError("only byte-level models without a normalizer are supported")

        byte_of, ids = _byte_of(), model["vocab"]
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token.encode() not in self.special}
        spelled |= {i: token for token, i in self.special.items()}
        self.size = max(spelled) + 1
        tokens = [spelled.get(i, b"") for i in range(self.size)]
        self.spelling = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.fromiter(map(len, tokens), np.int64, self.size)
        self.begin = np.cumsum(self.length) - self.length
        self.reach = int(self.length.max())
        self.symbol = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.symbol[byte] = ids[char]

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, joined = (
            np.fromiter((ids[t] for t in column), np.int64, len(pairs))
            for column in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        made = np.full(self.size, -1)
        made[joined] = np.arange(len(pairs))
        if (np.maximum(made[left], made[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before the merges that make its parts")
        key = left * self.size + right
        order = np.argsort(key)
        self.keys, self.rank, self.joined = key[order], order, joined[order]

    def _lookup(self, symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each symbol with its right neighbour, and what they become."""
        key = np.full(len(symbols), -1, np.int64)
        key[:-1] = symbols[:-1] * self.size + symbols[1:]
        key[last] = -1
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[place] == key
        return np.where(known, self.rank[place], NONE), self.joined[place]

    def _lowest_near(self, rank: np.ndarray) -> np.ndarray:
        """The lowest rank at most ``reach`` symbols away, by doubling the width looked at."""
        low, width = rank.copy(), 1
        while width <= self.reach:
            low = np.minimum(low, np.minimum(
                np.concatenate([low[width:], np.full(min(width, len(low)), NONE)]),
                np.concatenate([np.full(min(width, len(low)), NONE), low[:-width]]),
            ))
            width *= 2
        return low

    def _merge(self, symbols: np.ndarray, word: np.ndarray, long: bool) -> tuple[np.ndarray, np.ndarray]:
        """Join symbols until none can be joined; ``word`` numbers each one's word, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            change = np.flatnonzero(np.diff(word)) + 1
            first, last = np.concatenate([[0], change]), np.concatenate([change - 1, [len(word) - 1]])
            rank, joined = self._lookup(symbols, last)
            lowest = np.minimum.reduceat(rank, first)
            size = last - first + 1
            finished = np.repeat(lowest == NONE, size)
            if finished.any():
                done.append((symbols[finished], word[finished]))
                symbols, word, rank, joined = (x[~finished] for x in (symbols, word, rank, joined))
                size, lowest = size[lowest != NONE], lowest[lowest != NONE]
                if not len(symbols):
                    break
            low = self._lowest_near(rank) if long else np.repeat(lowest, size)
            # In a row of equal pairs, such as aaaa, every second one is joined, from the left.
            # Where the row's beginning is not decided yet, the row waits.
            same = np.zeros(len(rank), bool)
            same[1:] = (rank[1:] == rank[:-1]) & (rank[1:] != NONE)
            row = np.flatnonzero(~same)
            of = np.cumsum(~same) - 1
            even = (np.arange(len(rank)) - row[of]) % 2 == 0
            chosen = (rank == low) & (rank != NONE) & even & (rank == low)[row[of]]
            symbols = np.where(chosen, joined, symbols)
            keep = np.ones(len(symbols), bool)
            keep[1:] = ~chosen[:-1]
            symbols, word = symbols[keep], word[keep]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word; a special token's own spelling is that token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        long = np.repeat(lengths > 4 * self.reach, lengths)
        parts = [self._merge(symbols[own], word[own], far) for own, far in ((~long, False), (long, True))]
        symbols, word = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(1, len(words)))
        found = np.split(symbols[order], ends) if words else []
        for i, w in enumerate(words):
            if w in self.special:
                found[i] = np.array([self.special[w]])
        return found

    def special_spans(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Where special tokens are spelled out inside a text, leftmost and longest first."""
        if not self.special:
            return []
        pattern = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        raw, at, found = data.tobytes(), 0, []
        while m := pattern.search(raw, at):
            inside = np.searchsorted(bounds, m.start(), "right") == np.searchsorted(bounds, m.end(), "left")
            if inside:
                found.append(m.span())
            at = m.end() if inside else m.start() + 1
        return found

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' bytes, and each token's length."""
        length = self.length[ids]
        return self.spelling[arrays.gather(length, self.begin[ids])], length


def load_merges(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file (any path Spark reads) and send the model to the executors."""
    return spark.sparkContext.broadcast(Merges(spark.read.text(path, wholetext=True).first()[0]))


@functools.lru_cache(maxsize=2)
def _memo_of(digest: bytes) -> list[Memo]:
    """A place for the memo of one model, kept between a worker's tasks."""
    return []


def _split(merges: Merges, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``pretokens``, with special tokens as pre-tokens of their own."""
    special = merges.special_spans(data, bounds)
    edges = np.union1d(bounds, np.array(special, np.int64).ravel()) if special else bounds
    at, _ = pretokens(data, edges, merges.classes)
    for start, end in special:
        at = np.delete(at, slice(*np.searchsorted(at, [start + 1, end])))
    return at, np.searchsorted(at, bounds)


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    column = arrays.binary_column(data, ends)
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:  # ids that cut a character
        return pa.array([b.decode(errors="replace") for b in column.to_pylist()], pa.string())


Batches = Iterator[pa.RecordBatch]


def _encoder(merges: Broadcast):
    def run(batches: Batches) -> Batches:
        held = _memo_of(merges.value.digest)
        if not held:
            held.append(Memo(merges.value.encode))
        for batch in arrays.slices(batches):
            data, bounds = arrays.utf8(batch.column("text"))
            at, first = _split(merges.value, data, bounds)
            ids, count = held[0].encode(data, at[:-1], at[1:])
            ends = np.concatenate([[0], np.cumsum(count)])[first]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                    arrays.binary_column(ids.astype("<u4").view(np.uint8), 4 * ends),
                ],
                ["doc_id", "n_tokens", "ids"],
            )

    return run


def _decoder(merges: Broadcast):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            raw, bounds = arrays.utf8(batch.column("ids"))
            data, length = merges.value.decode(np.frombuffer(raw.tobytes(), "<u4"))
            ends = np.concatenate([[0], np.cumsum(length)])[bounds // 4]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _strings(data, ends)], [*batch.schema.names, "decoded"]
            )

    return run


def _texts(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary"


def encode(docs: DataFrame, merges: Broadcast, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every row, ids as little-endian unsigned 32-bit integers.

    Special tokens that a text spells out become those tokens.  A null or empty
    text has no ids.  Document ids may be null or repeated; all rows stay, other
    columns are ignored.
    """
    rows, schema = _texts(docs, id_column, text_column)
    return rows.mapInArrow(_encoder(merges), schema)


def decode(tokens: DataFrame, merges: Broadcast) -> DataFrame:
    """``tokens`` with ``decoded``, the text its ``ids`` stand for (null ids: an empty one).

    Bytes that are no characters, as where ids were cut, become U+FFFD.
    """
    tokens = tokens.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(_decoder(merges), f"{schema}, decoded string")


def round_trip(docs: DataFrame, merges: Broadcast, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``decode(encode(docs))`` in one pass over the rows."""
    encoder, decoder = _encoder(merges), _decoder(merges)
    rows, schema = _texts(docs, id_column, text_column)
    return rows.mapInArrow(lambda batches: decoder(encoder(batches)), f"{schema}, decoded string")
