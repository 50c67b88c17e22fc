"""How far the sources of a corpus differ in their words, language by language.

Counting terms is the work that grows with the corpus.  A slice's terms are
packed by length: up to eight bytes into one 64-bit word, up to sixteen into two.
Packed terms are put in order by radix sort, 16 bits at a time, and each run of
equal ones is counted; longer terms go through the same count in buckets of their
own, as byte strings.  Sorting is stable, so the occurrences of a term stay in
the order of groups and documents, and one pass over the runs gives both counts.

A term's weight in a group is its smoothed share there, in billionths, and all
arithmetic is exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.storage import stored

LETTERS = arrays.byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
SLICE_BYTES = 4 << 20
SCALE = 1_000_000_000
SMOOTHING = 2
BLOCK_CELLS = 1 << 21  # terms x sources that a task compares at once

_U = np.uint64


# ------------------------------------------------------------------ counting


def _pack(data: np.ndarray, start: np.ndarray, size: np.ndarray, words: int) -> list[np.ndarray]:
    """Terms as ``words`` 64-bit words each, first byte highest, zeros after the end."""
    packed = []
    for first in range(0, 8 * words, 8):
        word = np.zeros(len(start), _U)
        for i in range(first, first + 8):
            has = np.flatnonzero(size > i)
            word[has] |= data[start[has] + i].astype(_U) << _U(8 * (first + 7 - i))
        packed.append(word)
    return packed


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of packed terms; NumPy sorts 16-bit numbers by radix."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> _U(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _unpack(words: list[np.ndarray]) -> pa.Array:
    raw = np.stack(words, 1).astype(">u8").view(np.uint8)
    used = raw != 0
    return arrays.binary_column(raw[used], np.concatenate([[0], np.cumsum(used.sum(1))]))


def _long_terms(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    width = int(size.max())
    raw = np.zeros((len(start), width), np.uint8)
    raw[np.repeat(np.arange(len(start)), size), arrays.gather(size, np.zeros(len(size), np.int64))] = data[
        arrays.gather(size, start)
    ]
    return raw.view(f"S{width}").ravel()


def count_terms(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, group: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, group, occurrences, documents), one entry for each term and group of a length bucket.

    Terms are the byte spans from ``start`` to ``end``; ``doc`` and ``group``
    belong to each and ascend, and they hold no zero byte.
    """
    size = end - start
    low, high = 0, 8
    while low < size.max(initial=0):
        own = np.flatnonzero((size > low) & (size <= high))
        if len(own):
            if high <= 16:
                columns = _pack(data, start[own], size[own], high // 8)
                order = _radix_order(columns)
            else:
                columns = [_long_terms(data, start[own], size[own])]
                order = np.argsort(columns[0], kind="stable")
            columns = [c[order] for c in columns]
            of, text = group[own][order], doc[own][order]
            new = np.ones(len(order), bool)
            new[1:] = of[1:] != of[:-1]
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            first = np.flatnonzero(new)
            new[1:] |= text[1:] != text[:-1]
            terms = [c[first] for c in columns]
            yield (
                _unpack(terms) if high <= 16 else pa.array(terms[0].tolist(), pa.binary()),
                of[first],
                np.diff(np.append(first, len(order))),
                np.add.reduceat(new.astype(np.int64), first),
            )
        low, high = high, 2 * high


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    for batch in arrays.slices(batches, size=SLICE_BYTES):
        codes = [batch.column(c).dictionary_encode() for c in names[:2]]
        lang, source = (c.indices.to_numpy().astype(np.int64) for c in codes)
        group = lang * max(1, len(codes[1].dictionary)) + source
        batch = batch.take(pa.array(np.argsort(group, kind="stable")))
        group = np.sort(group)
        data, bounds = arrays.utf8(batch.column("text"))
        data = arrays.LOWER[data]
        start, end, first = arrays.words(data, bounds, LETTERS)
        doc = np.repeat(np.arange(len(batch)), np.diff(first))
        for term, of, n, docs in count_terms(data, start, end, doc, group[doc]):
            lang, source = np.divmod(of, max(1, len(codes[1].dictionary)))
            yield pa.RecordBatch.from_arrays(
                [
                    codes[0].dictionary.take(pa.array(lang)), codes[1].dictionary.take(pa.array(source)),
                    term.cast(pa.string()), pa.array(n), pa.array(docs),
                ],
                names,
            )


# ------------------------------------------------------------------- weights


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), by long division so that nothing overflows."""
    whole = total + SMOOTHING * terms
    rest, value = count + SMOOTHING, F.lit(0)
    for _ in range(3):  # SCALE is 1000 ** 3
        value = value * 1000 + F.call_function("div", rest * 1000, whole)
        rest = (rest * 1000) % whole
    return value + 1


def _share_array(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """The same for arrays."""
    whole, rest, value = total + SMOOTHING * terms, count + SMOOTHING, 0
    for _ in range(3):
        value, rest = value * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return value + 1


def _block_sums(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Every source against every other of its language, summed over a block of terms."""
    names = groups.column("source").to_pylist()
    total = groups.column("total").to_numpy()
    vocabulary = groups.column("terms")[0].as_py()
    at = {name: i for i, name in enumerate(names)}
    counts = terms.column("counts").combine_chunks()
    flat, sizes = counts.flatten(), counts.value_lengths().to_numpy()
    grid = np.zeros((len(names), len(terms)), np.int64)
    where = np.fromiter((at[s] for s in flat.field("source").to_pylist()), np.int64, len(flat))
    grid[where, np.repeat(np.arange(len(sizes)), sizes)] = flat.field("n").to_numpy()
    share = _share_array(grid, total[:, None], vocabulary)
    sums = [((own - share) ** 2 // (own + share)).sum(1) for own in share]
    n = len(names)
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()] * (n * n), pa.string()),
            "source": pa.array(np.repeat(np.arange(n), n)).cast(pa.int32()),
            "item": pa.array(np.tile(np.arange(n), n)).cast(pa.int32()),
            "value": np.concatenate(sums) if sums else np.zeros(0, np.int64),
        }
    )


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Sources compared pairwise, and the terms that set each source apart.

    ``docs`` has text, lang and source; nulls count as empty strings.  Terms are
    runs of letters A-Z, lower-cased, and of characters beyond ASCII.  A language
    keeps the terms of at least ``min_docs`` of its rows.  Returns (lang, source,
    part, item, value, rank).  Part ``pair`` has every other source of the
    language as item, with the summed difference of all kept terms.  Part
    ``term`` has the ``top_terms`` kept terms that are most over-represented in
    the source against its whole language.  Ranks go by value, ties by item.
    A source without any kept term still takes part; an empty table gives no rows.
    """
    text, *names = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    rows = docs.select(text, *names)
    counts = (
        rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    # Rows of a term here are one for each source that has it, not for each document.
    kept = stored(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        "kept-terms",
    )
    by_source = kept.select("lang", "term", F.col("n").alias("n_lang"), F.inline("counts"))
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        rows.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"]),
        "sources",
    )
    return _pairs(kept, groups).unionByName(_terms(by_source, groups, top_terms))


def _rank(value: str, item: str) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc(value), item))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    # A block of terms meets all sources of its language; blocks are cut so that both stay small.
    sized = groups.groupBy("lang").agg(
        F.ceil(F.max("terms") * F.count("*") / BLOCK_CELLS).cast("int").alias("blocks")
    )
    terms = kept.join(sized, "lang").select(
        "lang", F.pmod(F.hash("term"), F.col("blocks")).alias("block"), "counts"
    )
    place = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")
    numbered = groups.select("lang", "source", "total", "terms", place)
    everywhere = numbered.join(sized, "lang").where("blocks > 0").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    sums = (
        everywhere.groupBy("lang", "block").cogroup(terms.groupBy("lang", "block"))
        .applyInArrow(
            lambda key, sources, block: _block_sums(key, block, sources.sort_by("place")),
            "lang string, source int, item int, value long",
        )
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    a = numbered.select("lang", "source", F.col("place").alias("a"))
    b = numbered.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    found = sums.select("lang", F.col("source").alias("a"), F.col("item").alias("b"), "value")
    return (
        a.join(b, "lang").where("a != b").join(found, ["lang", "a", "b"], "left").na.fill(0, ["value"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", _rank("value", "item").alias("rank"))
    )


def _terms(by_source: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    own = _share(F.col("n"), F.col("total"), F.col("terms"))
    whole = _share(F.col("n_lang"), F.col("lang_total"), F.col("terms"))
    shares = by_source.join(groups, ["lang", "source"]).select("lang", "source", "term", own.alias("p"), whole.alias("q"))
    value = F.expr("((p - q) * (p - q)) div (p + q)")
    return (
        shares.where("p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
        .withColumn("rank", _rank("value", "item")).where(F.col("rank") <= top)
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    )
