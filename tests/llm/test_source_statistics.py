"""Source divergence against reference SQL; sampling toward a target against plain Python."""

from __future__ import annotations

import functools
import hashlib
import math
import re
import zlib
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import queries
from tarmac.llm.source_divergence import source_divergence
from tarmac.llm.target_sampling import PrefixChecksums, draw_like_target

DIVERGENCE_SQL = (resources.files("tarmac.llm") / "sql" / "source_divergence.sql").read_text()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_source_divergence_equals_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir}/documents.parquet')")
    got = Counter(map(tuple, queries.differing_sources(spark, tables_dir).collect()))
    assert got == Counter(con.execute(DIVERGENCE_SQL).fetchall())


def test_source_divergence_of_odd_rows(spark):
    long = "a" * 8 + " " + "b" * 9 + " " + "c" * 16 + " " + "d" * 17 + " " + "é" * 3_000
    rows = [("Aé b " * 5, None, None), (None, "xx", "only"), ("", "xx", "b"), (long, "zz", "s1"), ("x y", None, "s"), (long, "zz", "s2")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows * 11], "text string, lang string, source string, term string")
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    assert Counter(map(tuple, source_divergence(docs).collect())) == Counter(con.execute(DIVERGENCE_SQL).fetchall())
    assert source_divergence(docs.limit(0)).collect() == []


def test_checksums_of_stretches_equal_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 200_000).astype(np.uint8)
    start = rng.integers(0, len(data), 2_000)
    end = np.minimum(start + rng.choice([0, 1, 5, 255, 256, 257, 70_000], 2_000), len(data))
    want = [zlib.crc32(data[s:e].tobytes()) for s, e in zip(start, end)]
    assert PrefixChecksums(data).of(start, end).tolist() == want


def _drawn(docs: list[tuple], target: list, max_words: int) -> Counter:
    """(doc_id, n_features, weight, score, rank) of every document."""

    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def buckets(text):
        w = words(text)
        runs = (w[i : i + n] for n in range(1, max_words + 1) for i in range(len(w) - n + 1))
        return [zlib.crc32(" ".join(run).encode()) % 10_000 for run in runs]

    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))

    @functools.cache
    def gain(b):
        share = (wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))
        return math.floor(1000 * math.log(share))

    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found = buckets(text)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((len(words(text)) >= 20, score, i, len(found), weight))
    rows.sort(key=lambda r: (not r[0], -r[1], -1 if r[2] is None else r[2]))
    n = 10 * sum(r[0] for r in rows) // 100
    return Counter((r[2], r[3], r[4], r[1], k + 1 if k < n else None) for k, r in enumerate(rows))


@pytest.mark.parametrize("max_words", [1, 3])
def test_sampling_equals_plain_python(spark, odd_dir, max_words):
    documents, benchmark = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    docs = documents.select("doc_id", "text").union(
        spark.createDataFrame([(None, "no id " * 40), (1, "id again " * 40), (1, None)], "doc_id long, text string")
    ).withColumn("score", F.lit("clash"))
    drawn = draw_like_target(docs, benchmark, max_words=max_words)
    got = Counter(map(tuple, drawn.select("doc_id", "n_features", "weight", "score", "rank").collect()))
    pairs = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert got == _drawn(pairs, [r["text"] for r in benchmark.collect()], max_words)


def test_sampling_without_rows(spark, odd_dir):
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert draw_like_target(docs.limit(0), benchmark).collect() == []
    assert {r["rank"] for r in draw_like_target(docs.limit(9), benchmark.limit(0)).collect()} == {None}
