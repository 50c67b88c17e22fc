"""Draw the documents of a corpus that look most like a target collection.

A document's features are its runs of words, hashed into buckets by CRC-32.  A
feature that is more frequent in the target than in the corpus raises the
document's weight, one that is rarer lowers it.  Documents are drawn without
replacement in proportion to their weights: each gets the logarithm of its weight
plus Gumbel noise from its id, and the highest sums win.

Features are never spelled out.  The texts of a slice, words joined by single
spaces, are scanned once for the CRC of every prefix.  CRCs are linear over
GF(2): the CRC of any stretch is that of the prefix up to its end, with the
prefix up to its start, moved on by the stretch's length, taken away.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.storage import stored

WORD = arrays.byte_set(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))  # after lower-casing
POLYNOMIAL = 0xEDB88320  # CRC-32, lowest bit first
ONES = np.uint32(0xFFFFFFFF)
ROW = 256  # bytes that are scanned one after the other; rows are scanned side by side

_U = np.uint32


# ------------------------------------------------------------------- checksums


@functools.cache
def _steps() -> np.ndarray:
    """What each byte value adds to a CRC that it enters."""
    table = np.arange(256, dtype=_U)
    for _ in range(8):
        table = (table >> _U(1)) ^ np.where(table & _U(1), _U(POLYNOMIAL), _U(0))
    return table


def _apply(operator: np.ndarray, x: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by its values for every byte in each of four places."""
    return functools.reduce(
        np.bitwise_xor, (operator[..., place, (x >> _U(8 * place)) & _U(255)] for place in range(4))
    )


@functools.cache
def _shifts() -> list[np.ndarray]:
    """Level k, entry d: moving a CRC on by d * 256**k zero bytes, as a linear map."""
    every = np.arange(256, dtype=_U) << (_U(8) * np.arange(4, dtype=_U)[:, None])
    one = _steps()[every & _U(255)] ^ (every >> _U(8))
    levels = []
    for _ in range(4):
        level = [every]
        for _ in range(256):
            level.append(_apply(one, level[-1]))
        levels.append(np.stack(level[:256]))
        one = level[256]
    return levels


def _moved(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each CRC as it is after ``size`` more zero bytes."""
    crc = crc.copy()
    for k, level in enumerate(_shifts()):
        digit = (size >> (8 * k)) & 255
        if len(some := np.flatnonzero(digit)):
            x, d = crc[some], digit[some]
            crc[some] = functools.reduce(
                np.bitwise_xor, (level[d, place, (x >> _U(8 * place)) & _U(255)] for place in range(4))
            )
    return crc


class PrefixChecksums:
    """CRC-32 of any stretch of a byte array, from one scan."""

    def __init__(self, data: np.ndarray):
        rows = len(data) // ROW + 1
        columns = np.zeros(rows * ROW, np.uint8)
        columns[: len(data)] = data
        columns = np.ascontiguousarray(columns.reshape(rows, ROW).T)
        self._within = np.zeros((ROW + 1, rows), _U)  # CRC of a row's first bytes
        steps, now = _steps(), self._within[0]
        for i, column in enumerate(columns):
            now = steps[(now ^ column) & _U(255)] ^ (now >> _U(8))
            self._within[i + 1] = now
        # All rows up to each one, by doubling the number of rows taken together.
        total, width = now.copy(), 1
        while width < rows:
            total[width:] ^= _moved(total[:-width], np.full(rows - width, ROW * width))
            width *= 2
        self._before = np.concatenate([np.zeros(1, _U), total[:-1]])

    def _prefix(self, at: np.ndarray) -> np.ndarray:
        row, column = np.divmod(at, ROW)
        return self._within[column, row] ^ _moved(self._before[row], column)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        # CRC-32 starts with all bits set and flips them at the end.
        return self._prefix(end) ^ _moved(self._prefix(start) ^ ONES, end - start) ^ ONES


# -------------------------------------------------------------------- features


def _features(
    texts: pa.Array, max_words: int, buckets: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text; and for runs of 1, 2, ... words their buckets, and each text's first."""
    data, bounds = arrays.utf8(texts)
    data = arrays.LOWER[data]
    start, end, first = arrays.words(data, bounds, WORD)
    size = end - start
    at = np.cumsum(size + 1) - size - 1
    spaced = np.full(int(size.sum()) + len(size), 32, np.uint8)
    spaced[arrays.gather(size, at)] = data[arrays.gather(size, start)]
    checksums, count, found = PrefixChecksums(spaced), np.diff(first), []
    for n in range(1, max_words + 1):
        runs = np.maximum(count - n + 1, 0)
        begin = arrays.gather(runs, first[:-1])
        last = begin + n - 1
        bucket = checksums.of(at[begin], at[last] + size[last]) % _U(buckets)
        found.append((bucket.astype(np.int64), np.concatenate([[0], np.cumsum(runs)])))
    return count, found


def feature_counts(texts: DataFrame, text_column: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in arrays.slices(batches):
            for bucket, _ in _features(batch.column("text"), max_words, buckets)[1]:
                total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.select(F.col(text_column).cast("string").alias("text"))
    found = rows.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # at most one row for each bucket
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the logarithm of its share in the target over that in the corpus, rounded down."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _noise(id_column: Column, seed: int) -> Column:
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((number + 0.5) / F.lit(4294967296.0))))


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, buckets: int = 10_000,
    min_words: int = 20, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Weigh every document against ``target`` and draw ``percent`` of those with ``min_words`` words.

    Words are runs of 0-9, a-z (A-Z lower-cased) and characters beyond ASCII;
    features are all runs of up to ``max_words`` of them.  Returns doc_id,
    n_words, n_features, weight, score and rank: 1, 2, ... for the drawn ones by
    falling score, ties by id, and null for the others.  A null text counts as
    empty.  All rows stay; rows that repeat an id are weighed by their own texts
    and share its noise.
    """
    own, wanted = (feature_counts(d, text_column, max_words, buckets) for d in (docs, target))
    gain = docs.sparkSession.sparkContext.broadcast(gains(own, wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            words, found = _features(batch.column("text"), max_words, buckets)
            features, weight = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for bucket, ends in found:
                features += np.diff(ends)
                weight += np.diff(np.concatenate([[0], np.cumsum(gain.value[bucket])])[ends])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "weights")
    drawn = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    return _numbered(scored, [F.desc(F.col("n_words") >= min_words), F.desc("score"), F.asc("doc_id")]).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))
    )


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their place in the whole table's order, without one task that sees them all."""
    # The id holds the partition above bit 33 and the row's place in the partition below.
    place = F.monotonically_increasing_id()
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", place), "ranking")
    part = F.shiftrightunsigned("_at", 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
    # One row for each partition: the rows of all partitions before it.
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
        .withColumn("rank", F.col("_before") + F.col("_at") - F.shiftleft("_part", 33) + 1)
        .drop("_part", "_at", "_before")
    )
