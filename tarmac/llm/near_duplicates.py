"""Near-duplicate documents by one-permutation MinHash.

Each document's word shingles are hashed once.  The hash picks a bin and the
smallest hash of every bin is kept; an empty bin borrows from a filled one that
a fixed random probe order names (optimal densification), so short texts have
full signatures too.  Bands of bins put similar documents into common buckets.
A bucket proposes a star of links, not all pairs, and a link counts only after
the full shingle sets have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import arrays
from tarmac.llm.components import components
from tarmac.llm.row_numbers import with_row_numbers
from tarmac.llm.storage import stored

BANDS = 40
BAND_BINS = 6
BLOCK_DOCS = 200

_U = np.uint64


def shingle_sets(
    data: np.ndarray, bounds: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and where each text's begin.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer words
    has its whole sequence as one shingle; a text without words has none.
    """
    data = arrays.LOWER[data]
    start, end, first = arrays.words(data, bounds)
    spans = arrays.Spans(arrays.Spans(arrays.BYTE_VALUES[data]).hash(start, end))
    count = np.diff(first)
    per_text = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = arrays.gather(per_text, first[:-1])
    text = np.repeat(np.arange(len(count)), per_text)
    hashes = spans.hash(at, np.minimum(at + words, first[1:][text]))
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(count) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for every text that has shingles."""
    filled_texts = np.flatnonzero(np.diff(bounds))
    row = np.repeat(np.arange(len(filled_texts)), np.diff(bounds)[filled_texts])
    cell = row * bins + ((hashes >> _U(32)) * _U(bins) >> _U(32)).astype(np.int64)
    lowest = np.ones(len(cell), bool)
    lowest[1:] = cell[1:] != cell[:-1]  # hashes are sorted, so a bin's first is its smallest
    out = np.zeros(len(filled_texts) * bins, _U)
    known = np.zeros(len(out), bool)
    out[cell[lowest]] = arrays.mix(hashes[lowest])
    known[cell[lowest]] = True
    empty, attempt = np.flatnonzero(~known), 0
    while len(empty):
        attempt += 1
        own = empty % bins
        probe = arrays.mix((own * 1_000_003 + attempt).astype(_U)) % _U(bins)
        source = empty - own + probe.astype(np.int64)
        found = known[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(-1, bins)


def _sketch(id_column: str, text_column: str, words: int, bands: int, band_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text_column):
            hashes, bounds = shingle_sets(*arrays.utf8(batch.column(text_column)), words)
            size = np.diff(bounds)
            rows = signatures(hashes, bounds, bands * band_bins).reshape(-1, band_bins)
            keys = arrays.Spans(rows.ravel()).hash(
                np.arange(0, rows.size, band_bins), np.arange(band_bins, rows.size + 1, band_bins)
            )
            sums = [np.zeros(len(hashes) + 1, _U) for _ in range(2)]
            np.cumsum(hashes, out=sums[0][1:])
            np.cumsum(arrays.mix(hashes), out=sums[1][1:])
            digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_column).cast(pa.int64()),
                    pa.array(size, pa.int64()),
                    arrays.binary_column(digest.view(np.uint8).ravel(), np.arange(len(batch) + 1) * 16),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum((size > 0) * bands)]), pa.int32()),
                        pa.array(keys.view(np.int64)),
                    ),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _shingles(words: int):
    """One row for each distinct shingle of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            hashes, bounds = shingle_sets(*arrays.utf8(batch.column("text")), words)
            doc = np.repeat(batch.column("doc_id").to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(hashes.view(np.int64))], ["doc_id", "shingle"])

    return run


def _confirm(words: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(arrays.slices(batches, "text_a"), "text_b"):
            sets = [shingle_sets(*arrays.utf8(batch.column(c)), words) for c in ("text_a", "text_b")]
            pair = [np.repeat(np.arange(len(batch)), np.diff(bounds)) for _, bounds in sets]
            hashes = np.concatenate([sets[0][0], sets[1][0]])
            pair = np.concatenate(pair)
            order = np.argsort(hashes)
            order = order[np.argsort(pair[order], kind="stable")]
            hashes, pair = hashes[order], pair[order]
            common = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
            shared = np.bincount(pair[1:][common], minlength=len(batch))
            union = np.bincount(pair, minlength=len(batch)) - shared
            similar = pa.array((100 * shared >= percent * union) & (union > 0))
            yield batch.select(["a", "b"]).filter(similar)

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among ``pairs`` (a, b).  Texts, not shingle sets, travel: they are smaller."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(words, percent), "a long, b long"
    )


def _compare_block(words: int, percent: int):
    """Links between a block's asking texts and all its texts."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        texts = block.column("text").combine_chunks()
        hashes, bounds = shingle_sets(*arrays.utf8(texts), words)
        doc = block.column("doc_id").to_numpy()
        size = np.diff(bounds)
        distinct, which = np.unique(hashes, return_inverse=True)
        links = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(block.column("asks").to_numpy(zero_copy_only=False)):
            own = np.zeros(len(distinct), np.int64)
            own[which[bounds[i] : bounds[i + 1]]] = 1
            common = np.diff(np.concatenate([[0], np.cumsum(own[which])])[bounds])
            similar = 100 * common >= percent * (size + size[i] - common)
            found = doc[similar & (size > 0) & (doc != doc[i])]
            links.append(np.stack([np.minimum(found, doc[i]), np.maximum(found, doc[i])], 1))
        pairs = np.concatenate(links)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _compared_in_blocks(
    outside: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links of documents left outside a group with its members and with each other.

    ``outside`` has (largest, doc_id): a group and a document to compare with it.
    Both sides are cut into blocks, and every block of one meets every block of the
    other, so a text travels once for each block it meets, not for each text.
    """
    asked = outside.select("largest").distinct()
    members = (
        groups.where("node != component")
        .select(F.col("component").alias("largest"), F.col("node").alias("doc_id"))
        .join(asked, "largest", "left_semi")
        .union(asked.select("largest", "largest"))  # a group has the id of one of its members
    )
    both = outside.withColumn("asks", F.lit(True)).unionByName(members.withColumn("asks", F.lit(False)))
    blocks = both.groupBy("largest").agg(
        (1 + F.count_if("asks") / BLOCK_DOCS).cast("int").alias("asking"),
        (1 + F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("asked"),
    )
    # Asking documents are asked too: two of them can be linked with each other.
    everyone = outside.withColumn("asks", F.lit(False)).unionByName(both)
    place = F.xxhash64("doc_id")
    row = F.when(F.col("asks"), F.array(F.pmod(place, "asking"))).otherwise(
        F.sequence(F.lit(0), F.col("asking") - 1).cast("array<bigint>")
    )
    column = F.when(~F.col("asks"), F.array(F.pmod(place, "asked"))).otherwise(
        F.sequence(F.lit(0), F.col("asked") - 1).cast("array<bigint>")
    )
    return (
        everyone.join(blocks, "largest")
        .join(texts, "doc_id")
        .withColumn("row", F.explode(row))
        .withColumn("column", F.explode(column))
        .select("largest", "row", "column", "doc_id", "asks", "text")
        .groupBy("largest", "row", "column")
        .applyInArrow(_compare_block(words, percent), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent``.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links) and kept (true for one document per group).  Null and wordless texts
    have no shingles, link with nothing and are kept.  Rows with a null id are
    left out.  Rows that repeat an id are documents of their own: each has a row in
    the result, and at most one of a group is kept.  Other columns are ignored.

    Documents with equal shingle sets are first folded into one, so thousands
    of exact copies cost one row.  Then every bucket links its members to one
    centre.  Members that stay outside their bucket's largest group are finally
    compared with all of that group and with each other, in blocks, unless the
    shingles they share with anyone are too few for a link.  So no link between
    two texts that share a bucket is lost.  With the default bands
    two documents at a similarity of 0.8 share none in about 5 of a million
    cases.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    ).where("doc_id is not null")
    texts, repeat = with_row_numbers(texts)
    found = _groups(texts.select(F.col("row").alias("doc_id"), "text"), words, percent, bands, band_bins)
    if not repeat:
        return found
    ids = texts.select("row", F.col("doc_id").alias("id"))
    first = ids.toDF("component_id", "first_id")
    return (
        found.join(ids.withColumnRenamed("row", "doc_id"), "doc_id")
        .join(first, "component_id")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.col("first_id").alias("component_id"), "kept")
    )


def _groups(texts: DataFrame, words: int, percent: int, bands: int, band_bins: int) -> DataFrame:
    """:func:`near_duplicates` of texts whose ids are unique and not null."""
    sketches = texts.mapInArrow(
        _sketch("doc_id", "text", words, bands, band_bins),
        "doc_id long, n_shingles long, set_key binary, bands array<long>",
    ).checkpoint()

    sets = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select("set_key", "n_shingles", F.col("first.doc_id").alias("rep"), "first.bands")
    )
    members = (
        sets.select("rep", "n_shingles", F.posexplode("bands").alias("band", "key"))
        .withColumn("key", F.xxhash64("band", "key"))
        .select("key", "rep", "n_shingles")
    )
    # A bucket with one member proposes nothing, and most have one: they go before anything else.
    crowded = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    members = members.join(crowded, "key", "left_semi").checkpoint()
    # The centre differs between buckets.
    centres = members.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("rep", F.pmod("key", F.lit(3))), "rep", "n_shingles")).alias("centre")
    )
    buckets = members.join(centres, "key").select(
        "key", "rep", "n_shingles", F.col("centre.rep").alias("centre"),
        F.col("centre.n_shingles").alias("centre_shingles"),
    ).checkpoint()

    # Only documents in some bucket are ever compared; their texts are gathered once.
    texts = stored(texts.join(buckets.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi"), "near")

    def possible(n: str, m: str, common: F.Column) -> F.Column:
        """Whether sets of n and m shingles with at most ``common`` in common can be linked."""
        return common * 100 >= (F.col(n) + F.col(m) - common) * percent

    stars = (
        buckets.where(F.col("rep") != F.col("centre"))
        .where(possible("n_shingles", "centre_shingles", F.least("n_shingles", "centre_shingles")))
        .select(F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b"))
        .distinct()
    )
    links = _confirmed(stars, texts, words, percent).checkpoint()
    groups = components(links)

    # What the stars left apart: members outside their bucket's largest group.
    placed = buckets.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "key", "rep", "n_shingles", F.coalesce("component", "rep").alias("component")
    )
    per_group = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    split = (
        per_group.groupBy("key")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select("key", F.col("largest.component").alias("largest"))
    )
    apart = placed.join(split, "key").select("rep", "n_shingles", "component", "largest").distinct().checkpoint()
    # Shingles that no other of these documents has can't be common to two of them.
    own = apart.select(F.col("rep").alias("doc_id")).distinct()
    lone = (
        texts.join(own, "doc_id", "left_semi")
        .mapInArrow(_shingles(words), "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("docs"))
        .where("docs = 1")
        .groupBy("rep")
        .agg(F.count(F.lit(1)).alias("lone"))
    )
    shared = F.col("n_shingles") - F.coalesce("lone", F.lit(0))
    outside = (
        apart.where("component != largest")
        .join(lone, "rep", "left")
        .where(shared * 100 >= F.col("n_shingles") * percent)
        .select("largest", F.col("rep").alias("doc_id"))
        .distinct()
        .checkpoint()
    )
    late = _compared_in_blocks(outside, groups, texts, words, percent).checkpoint()
    if not late.isEmpty():
        groups = components(links.union(late))

    of_set = sets.select("set_key", "n_shingles", "rep").join(
        groups.withColumnRenamed("node", "rep"), "rep", "left"
    ).select("set_key", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(of_set, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
