"""Token ids of a whole corpus as compact files, and reading them back.

Ids are replaced by their frequency rank, so most need one byte.  Ranks are
stored in as few whole bytes as they need; two bits each in separate control
bytes say how many.  A reader turns control bytes into lengths, and ranks into
ids, by table lookup.

Files hold a row for each document (doc_id, start, n_tokens, control, data).
Folders shard=0, 1, ... and the rows inside them ascend by doc_id; ``start``
counts the ids of all documents before.  The folder ``ranks`` has the id of
every rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.memo import Memo

SHARD_TOKENS = 16 << 20

# How many bytes each of a control byte's four ranks has, lowest bits first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1

_PUNCTUATION = arrays.byte_set(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
_ALPHANUMERIC = arrays.byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_memos: dict[int, Memo] = {}


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, cut again between ASCII letters or digits and ASCII punctuation.

    The tokenizer never joins characters across these cuts, so the pieces can be
    encoded one by one; there are far fewer different pieces than words.
    """
    letter, sign = _ALPHANUMERIC[data], _PUNCTUATION[data]
    cut = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
    start, end, _ = arrays.words(data, np.union1d(bounds, cut) if len(data) else bounds)
    return start, end, np.searchsorted(start, bounds)


def _memo(tokenizer_json: str) -> Memo:
    """The memo of one tokenizer, kept between a worker's tasks."""
    key = hash(tokenizer_json)
    if key not in _memos:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        _memos[key] = Memo(
            lambda strings: [
                e.ids
                for e in tokenizer.encode_batch_fast([s.decode() for s in strings], add_special_tokens=False)
            ]
        )
    return _memos[key]


def encode(
    docs: DataFrame, tokenizer: Broadcast, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_tokens, ids) with each text's ids and the end id, little-endian 32-bit.

    ``tokenizer`` is the broadcast text of a tokenizer file whose pre-tokens end
    at white space and between letters and punctuation.
    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _memo(tokenizer.value)
        for batch in arrays.slices(batches):
            data, bounds = arrays.utf8(batch.column("text"))
            start, end, first = _pieces(data, bounds)
            ids, count = known.encode(data, start, end)
            ends = np.concatenate([[0], np.cumsum(count)])[first]
            with_end = np.insert(ids, ends[1:], end_id).astype("<u4")
            ends = ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(ends), pa.int64()),
                    arrays.binary_column(with_end.view(np.uint8), ends * 4),
                ],
                ["doc_id", "n_tokens", "ids"],
            )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.utf8(column)
    size = np.dtype(kind).itemsize
    return np.frombuffer(data.tobytes(), kind), bounds // size


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        ids, _ = _numbers(batch.column("ids"), "<u4")
        new = np.bincount(ids, minlength=len(total))
        new[: len(total)] += total
        total = new
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["id", "n"])


def pack(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of every document, each with its bounds."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(size)])
    data = ranks.astype("<u4").view(np.uint8)[arrays.gather(size, 4 * np.arange(len(ranks)))]
    count = np.diff(bounds)
    groups = np.concatenate([[0], np.cumsum((count + 3) // 4)])
    slot = arrays.gather(count, 4 * groups[:-1])
    codes = np.zeros(4 * groups[-1], np.uint8)
    codes[slot] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control, groups, data, at[bounds]


def unpack(control: np.ndarray, groups: np.ndarray, data: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ranks of all documents, one after the other."""
    size = LENGTHS[control].ravel()[arrays.gather(count, 4 * groups[:-1])]
    at = np.cumsum(size) - size
    ranks = np.zeros(len(size), np.uint32)
    for byte in range(int(size.max(initial=0))):
        has = size > byte
        ranks[has] |= data[at[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def write(encoded: DataFrame, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the rows of ``encode`` as token files under ``path``, a new folder.

    ``encoded`` is read several times, so store it first.  Rows with a null id
    come first, rows that repeat an id next to each other.
    """
    spark = encoded.sparkSession
    counts = encoded.select("ids").mapInArrow(_count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each token of the vocabulary, so a single task can number them.
    ranked = counts.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"))
    ranked.write.parquet(f"{path}/ranks")
    table = spark.read.parquet(f"{path}/ranks").toPandas()
    rank_of = np.zeros(int(table["id"].max() if len(table) else 0) + 1, np.uint32)
    rank_of[table["id"]] = table["rank"]
    rank_table = spark.sparkContext.broadcast(rank_of)

    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    parts = 1 + total // shard_tokens
    shares = [i / parts for i in range(1, parts)]
    cuts = encoded.approxQuantile("doc_id", shares, 0.2 / parts) if shares else []
    cuts = np.unique(np.array(cuts, np.int64))

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "ids"):
            ids, bounds = _numbers(batch.column("ids"), "<u4")
            control, groups, data, at = pack(rank_table.value[ids], bounds)
            doc = batch.column("doc_id")
            of = np.searchsorted(cuts, doc.fill_null(-(1 << 63)).to_numpy(), "right")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(of, pa.int32()), doc, batch.column("n_tokens"),
                    arrays.binary_column(control, groups), arrays.binary_column(data, at),
                ],
                ["shard", "doc_id", "n_tokens", "control", "data"],
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = None, 0
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            n = batch.column("n_tokens").to_numpy()
            start = np.zeros(len(n), np.int64)
            for own in np.split(np.arange(len(n)), np.flatnonzero(np.diff(shards)) + 1):
                if len(own):
                    if shards[own[0]] != now:
                        now, before = shards[own[0]], 0
                    start[own] = before + np.cumsum(n[own]) - n[own]
                    before += int(n[own].sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(start)], [*batch.schema.names, "start"]
            )

    columns = "shard int, doc_id long, n_tokens long, control binary, data binary"
    rows = encoded.mapInArrow(recode, columns)
    (
        rows.repartition("shard")
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(number, columns + ", start long")
        .write.partitionBy("shard")
        .parquet(f"{path}/documents")
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in token files.

    ``ids`` are little-endian 32-bit integers.
    """
    table = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)
    id_table = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "data"):
            control, groups = arrays.utf8(batch.column("control"))
            data, _ = arrays.utf8(batch.column("data"))
            n = batch.column("n_tokens").to_numpy()
            ids = id_table.value[unpack(control, groups, data, n)].astype("<u4")
            ends = np.concatenate([[0], np.cumsum(n)]) * 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), arrays.binary_column(ids.view(np.uint8), ends)],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    files = spark.read.parquet(f"{path}/documents")
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # A row for each shard: the ids of all shards before it.
    before = totals.select(
        "shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    rows = files.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before"))
    return rows.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )
