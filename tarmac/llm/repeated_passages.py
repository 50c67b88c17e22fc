"""Substring de-duplication: remove passages that an earlier document already has.

A window is a fixed number of consecutive words.  Windows are compared where
their minimiser, the smallest hash of a short word run inside them, sends them.
Neighbouring windows mostly share it, so they travel as one packed string (a
super-k-mer).  In its bucket, sorting brings equal windows together.

Comparing works as a tournament.  Among equal windows only those of the smallest
document are still open; all others are settled where they met and go no
further.  It is played on every slice of documents first and in the buckets
then, in bounded portions, so a passage that a third of all documents share
leaves each slice once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.row_numbers import with_row_numbers

MINIMISER_WORDS = 2
BUCKET_BYTES = 4 << 20
PORTION_BYTES = 6 << 20
SLICE_BYTES = 2 << 20  # of documents; more settles more repeats before anything is shuffled

_U = np.uint64
_PACKED = "bucket long, part int, size int, packed binary"


class Runs:
    """Word runs of documents: text, document and the place of the first word there."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, doc: np.ndarray, place: np.ndarray):
        self.data, self.bounds, self.doc, self.place = data, bounds, doc, place

    @classmethod
    def joined(cls, parts: list[Runs]) -> Runs:
        shift = np.cumsum([0] + [len(p.data) for p in parts])
        return cls(
            np.concatenate([p.data for p in parts]),
            np.concatenate([[0]] + [p.bounds[1:] + s for p, s in zip(parts, shift)]),
            np.concatenate([p.doc for p in parts]),
            np.concatenate([p.place for p in parts]),
        )

    def pack(self, chosen: np.ndarray) -> bytes:
        """The chosen runs as one compressed string; numbers are stored as small differences."""
        length = np.diff(self.bounds)[chosen]
        text = self.data[arrays.gather(length, self.bounds[chosen])]
        doc = np.diff(self.doc[chosen], prepend=0)
        head = np.concatenate([[len(chosen)], length, self.place[chosen]]).astype(np.int32)
        return zstandard.compress(head.tobytes() + doc.astype(np.int64).tobytes() + text.tobytes(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> Runs:
        raw = zstandard.decompress(packed)
        n = int(np.frombuffer(raw, np.int32, 1)[0])
        length = np.frombuffer(raw, np.int32, n, 4)
        place = np.frombuffer(raw, np.int32, n, 4 + 4 * n)
        doc = np.cumsum(np.frombuffer(raw, np.int64, n, 4 + 8 * n))
        text = np.frombuffer(raw, np.uint8, -1, 4 + 16 * n)
        return cls(text, np.concatenate([[0], np.cumsum(length)]), doc, place.astype(np.int64))


def _settle(runs: Runs, words: int) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Settled word ranges (doc, from, to), and the runs of windows that are still open.

    Returns open super-k-mers, their minimisers and the ranges.
    """
    start, end, first = arrays.words(runs.data, runs.bounds)
    spans = arrays.Spans(arrays.Spans(arrays.BYTE_VALUES[runs.data]).hash(start, end))
    count = np.maximum(np.diff(first) - words + 1, 0)
    at = arrays.gather(count, first[:-1])  # each window's first word
    run = np.repeat(np.arange(len(count)), count)
    doc = runs.doc[run]
    hashes = spans.hash(at, at + words)

    order = np.argsort(hashes)
    fresh = np.ones(len(order), bool)
    fresh[1:] = hashes[order][1:] != hashes[order][:-1]
    group = np.cumsum(fresh) - 1
    smallest = np.minimum.reduceat(doc[order], np.flatnonzero(fresh)) if len(order) else doc
    lost = np.zeros(len(order), bool)
    lost[order] = doc[order] > smallest[group]

    def stretches(chosen: np.ndarray, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First and last of each row of neighbouring chosen windows (of one key)."""
        where = np.flatnonzero(chosen)
        if not len(where):
            return where, where
        cut = (np.diff(where) != 1) | (np.diff(run[where]) != 0)
        if key is not None:
            cut |= key[where][1:] != key[where][:-1]
        return where[np.concatenate([[True], cut])], where[np.concatenate([cut, [True]])]

    a, z = stretches(lost)
    from_word = runs.place[run[a]] + at[a] - first[run[a]]
    ranges = np.stack([doc[a], from_word, from_word + (z - a) + words], 1)

    # Short runs of short words are common everywhere: let them be minimisers last.
    short = min(MINIMISER_WORDS, words)
    i = np.arange(max(len(start) - short + 1, 0))
    order_key = spans.hash(i, i + short) >> _U(1)
    order_key |= ((end[i + short - 1] - start[i] < 5 * short).astype(_U)) << _U(63)
    left, reach = words - short + 1, 1
    while reach < left:
        step = min(reach, left - reach)
        order_key = np.minimum(order_key[:-step], order_key[step:]) if len(order_key) > step else order_key[:0]
        reach += step
    minimiser = order_key[at]
    a, z = stretches(~lost, minimiser)
    lo, hi = start[at[a]], end[at[z] + words - 1]
    text = runs.data[arrays.gather(hi - lo, lo)]
    bounds = np.concatenate([[0], np.cumsum(hi - lo)])
    place = runs.place[run[a]] + at[a] - first[run[a]]
    return Runs(text, bounds, doc[a], place), minimiser[a], ranges


def _normal(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with exactly one space between words, so that equal words are equal strings."""
    start, end, first = arrays.words(data, bounds)
    length = end - start + 1
    out = np.full(int(length.sum()), 32, np.uint8)
    to = np.cumsum(length) - length
    out[arrays.gather(length - 1, to)] = data[arrays.gather(length - 1, start)]
    return out, np.concatenate([to, [len(out)]])[first]


def _range_rows(ranges: list[np.ndarray], bucket: int) -> Iterator[dict]:
    found = np.concatenate(ranges) if ranges else np.zeros((0, 3), np.int64)
    if len(found):
        yield {"bucket": bucket, "part": 1, "size": 0, "packed": found.astype(np.int64).tobytes()}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        rows,
        pa.schema([("bucket", pa.int64()), ("part", pa.int32()), ("size", pa.int32()), ("packed", pa.binary())]),
    )


def _cut(words: int, buckets: int):
    """Settle each slice of documents and pack its open windows for their buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, size=SLICE_BYTES):
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)
            text, bounds = _normal(*arrays.utf8(batch.column("text")))
            still, minimiser, ranges = _settle(Runs(text, bounds, doc, np.zeros(len(doc), np.int64)), words)
            bucket = (arrays.mix(minimiser) % _U(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            rows = [
                {"bucket": int(bucket[own[0]]), "part": 0, "size": len(own), "packed": still.pack(own)}
                for own in np.split(order, cuts[1:]) if len(own)
            ]
            rows += _range_rows([ranges], int(doc[0]) % buckets)
            yield _batch(rows)

    return run


def _meet(words: int):
    """Play each bucket's windows against each other; hand on what is settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, size = None, [], 0

        def play() -> list[np.ndarray]:
            nonlocal held, size
            if not held:
                return []
            still, _, ranges = _settle(Runs.joined(held), words)
            held, size = [still], 0
            return [ranges]

        for batch in batches:
            ranges = []
            for bucket, part, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "part", "packed"))):
                if part:
                    ranges.append(np.frombuffer(packed, np.int64).reshape(-1, 3))
                    continue
                if bucket != now:
                    ranges += play()
                    now, held, size = bucket, [], 0
                held.append(Runs.unpack(packed))
                size += len(held[-1].data)
                if size >= PORTION_BYTES:
                    ranges += play()
            if ranges:
                yield _ranges(np.concatenate(ranges))
        yield _ranges(np.concatenate(play() or [np.zeros((0, 3), np.int64)]))

    return run


def _ranges(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(found[:, 0]), pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 2].astype(np.int32))],
        ["doc_id", "from_word", "to_word"],
    )


def repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Word ranges (doc_id, from_word, to_word) that also begin in a smaller document.

    Words end at ASCII white space and count from 0; ranges of a document may
    overlap.  A window is ``words`` consecutive words, so shorter texts, empty
    texts and nulls have none.  Rows with a null id take no part, and no id may
    repeat.  Equal windows are told by a 64-bit hash of their words.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    ).where("doc_id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // bucket_bytes
    packed = texts.mapInArrow(_cut(words, buckets), _PACKED)
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_meet(words), "doc_id long, from_word int, to_word int")
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches):
        data, bounds = _normal(*arrays.utf8(batch.column("text")))
        start, end, first = arrays.words(data, bounds)
        covered = np.zeros(len(start) + 1, np.int64)
        for text, ranges in enumerate(batch.column("ranges").to_pylist()):
            for r in ranges or ():
                covered[first[text] + r["from_word"]] += 1
                covered[first[text] + r["to_word"]] -= 1
        gone = np.cumsum(covered[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])[first]
        kept = np.flatnonzero(~gone)
        data = data[arrays.gather((end - start + 1)[kept], start[kept])]
        length = np.concatenate([[0], np.cumsum((end - start + 1)[kept])])
        at = length[np.searchsorted(kept, first)]
        texts = [data[lo : max(lo, hi - 1)].tobytes() for lo, hi in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(first), pa.int64()),
                pa.array(np.diff(removed), pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 13
) -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one
    space.  All rows stay: a null text gives an empty one, and a row with a null
    id keeps all words.  Rows that repeat an id are documents of their own, in the
    order of their texts.  What is repeated is judged on the input, not on what is
    left.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts, _ = with_row_numbers(texts)
    ranges = (
        repeated_passages(texts, "row", "text", words)
        .groupBy(F.col("doc_id").alias("row"))
        .agg(F.collect_list(F.struct("from_word", "to_word")).alias("ranges"))
    )
    return texts.join(ranges, "row", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string"
    )
