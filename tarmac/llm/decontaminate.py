"""Benchmark decontamination: find test passages inside training documents.

The benchmark's normalised word n-grams travel to every task as a sorted hash
set; documents are scanned where they lie and never shuffled.  A hash hit counts
only when the words themselves are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import arrays

WORD_BYTES = arrays.byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
BLOCK_BYTES = 64 << 20

HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class _Grams:
    """The n-grams of one block of benchmark items, by hash and by text."""

    def __init__(self, items: list[tuple[str, str]], n: int):
        self.by_hash: dict[int, dict[bytes, set[str]]] = {}
        self.lengths: dict[int, np.ndarray] = {}
        data, bounds = arrays.utf8(pa.array([text for _, text in items], pa.string()))
        text = _Text(data, bounds)
        for length in range(1, n + 1):
            full = length == n
            size = np.diff(text.first)
            count = np.where(size >= n, size - n + 1, 0) if full else (size == length).astype(int)
            at = arrays.gather(count, text.first[:-1])
            item = np.repeat(np.arange(len(items)), count)
            hashes = text.hashes.hash(at, at + length)
            for i, h, w in zip(item.tolist(), hashes.tolist(), at.tolist()):
                known = self.by_hash.setdefault(h, {})
                known.setdefault(text.words(w, length), set()).add(items[i][0])
            if len(hashes):
                self.lengths[length] = np.unique(hashes)
        self.filters = {k: self._filter(v) for k, v in self.lengths.items()}

    @staticmethod
    def _filter(hashes: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << max(16, int(len(hashes)).bit_length() + 4), bool)
        table[(hashes & np.uint64(len(table) - 1)).astype(np.int64)] = True
        return table


class _Text:
    """Normalised words of a slice of texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = arrays.LOWER[data]
        self.start, self.end, self.first = arrays.words(self.data, bounds, WORD_BYTES)
        self.hashes = arrays.Spans(
            arrays.Spans(arrays.BYTE_VALUES[self.data]).hash(self.start, self.end)
        )

    def words(self, at: int, count: int) -> bytes:
        return b" ".join(
            self.data[s:e].tobytes()
            for s, e in zip(self.start[at : at + count], self.end[at : at + count])
        )

    def find(self, grams: _Grams) -> tuple[np.ndarray, list[set[str]]]:
        """Whether each word is inside a hit, and each text's items."""
        edge = np.zeros(len(self.start) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(self.first) - 1)]
        size = np.diff(self.first)
        for length, known in grams.lengths.items():
            count = np.maximum(size - length + 1, 0)
            at = arrays.gather(count, self.first[:-1])
            hashes = self.hashes.hash(at, at + length)
            table = grams.filters[length]
            maybe = np.flatnonzero(table[(hashes & np.uint64(len(table) - 1)).astype(np.int64)])
            place = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            maybe = maybe[known[place] == hashes[maybe]]
            text = np.searchsorted(self.first, at[maybe], "right") - 1
            for w, h, t in zip(at[maybe].tolist(), hashes[maybe].tolist(), text.tolist()):
                found = grams.by_hash[h].get(self.words(w, length))
                if found:
                    items[t] |= found
                    edge[w] += 1
                    edge[w + length] -= 1
        return np.cumsum(edge[:-1]) > 0, items


def _scan(grams: Broadcast, text_column: str, again: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text_column):
            text = _Text(*arrays.utf8(batch.column(text_column)))
            hit, items = text.find(grams.value)
            if again:  # add what earlier blocks of the benchmark have found
                for t, (spans, names) in enumerate(
                    zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                ):
                    items[t].update(names)
                    for span in spans:
                        hit[text.first[t] + span["start"] : text.first[t] + span["end"]] = True
            spans = []
            for lo, hi in zip(text.first[:-1], text.first[1:]):
                turn = np.flatnonzero(np.diff(hit[lo:hi].astype(np.int8), prepend=0, append=0))
                spans.append(
                    [{"start": s, "end": e} for s, e in zip(turn[::2].tolist(), turn[1::2].tolist())]
                )
            columns = {n: batch.column(n) for n in batch.schema.names if n not in ("n_words", "spans", "items")}
            columns["n_words"] = pa.array(np.diff(text.first), pa.int64())
            columns["spans"] = pa.array(
                spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            )
            columns["items"] = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str, str]]]:
    block, held = [], 0
    for item, text in benchmark.toLocalIterator():
        if held >= size:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds n_words; spans, the runs of words (from, to) inside any passage; and
    items, the sorted ids of the benchmark items with a passage there.  Columns
    of ``docs`` with these names are replaced, all others kept, as are all rows.

    Words are runs of digits, letters a-z in either case, and all non-ASCII
    characters.  A passage is ``n`` consecutive words of an item; an item of fewer
    words is one passage; items without words or id never match.  A null text has
    no words.  A benchmark of more than ``block_bytes`` of text is searched for in
    blocks of that size, one pass over the documents each, which bounds what a
    task holds.
    """
    docs = docs.drop("n_words", "spans", "items")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + HITS
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).dropna()
    again = False
    for block in _blocks(items, block_bytes):
        if again:
            docs = docs.checkpoint()
        grams = docs.sparkSession.sparkContext.broadcast(_Grams(block, n))
        docs = docs.mapInArrow(_scan(grams, text_column, again), schema)
        again = True
    return docs


def contamination_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One line per document of ``find_contamination``: how many words and which items."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        id_column,
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
