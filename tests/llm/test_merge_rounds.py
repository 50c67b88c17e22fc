"""Tokenizing in merge rounds against the tokenizer library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tarmac.llm import merge_rounds, queries
from tarmac.llm.memo import Memo

PARTS = ["a", "b", "the", "ing", " ", "  ", "\n", "é", "中", "1", "!", "aaaa", "'s", "<|endoftext|>", "<|endof", "text|>", "՘"]


@pytest.fixture(scope="module")
def library(spark):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path(None, queries.BYTE_TOKENIZER)
    return Tokenizer.from_str(spark.read.text(path, wholetext=True).first()[0])


@pytest.fixture(scope="module")
def merges(spark):
    return merge_rounds.load_merges(spark, queries.tokenizer_path(None, queries.BYTE_TOKENIZER))


def test_ids_and_decoded_texts_equal_the_library(spark, library, merges):
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(500))]
    # Long unbroken words: merges far apart happen in the same round.
    texts += ["".join(rng.choices(letters, k=5_000)) for letters in ("ab", "aeiouthrs", "a", "-=", "中国人的")]
    texts += ["b" * 3_001 + "y" + "a" * 3_000, "x" + "a" * 4_000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = merge_rounds.round_trip(docs.coalesce(1), merges).collect()
    assert len(rows) == len(texts)
    for i, (row, text) in enumerate(zip(rows, texts)):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) == (i // 2, ids)
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_cut_characters_decode_as_in_the_library(spark, library, merges):
    ids = library.encode("中é", add_special_tokens=False).ids[:-1]
    tokens = spark.createDataFrame([(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary")
    got = [r["decoded"] for r in merge_rounds.decode(tokens, merges).collect()]
    assert got == [library.decode(ids, skip_special_tokens=False), ""]


def test_digests_over_a_folder_of_tables(spark, library, odd_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for row in queries.merged_tokens(spark, odd_dir).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        digests = (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False).encode())
        want = (len(ids), *(hashlib.sha256(d).hexdigest() for d in digests))
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == want


def test_a_memo_tells_strings_of_the_same_hash_apart():
    # Sums of these two strings' letters cancel out in any polynomial hash modulo 2**64.
    signs = np.array([bin(i).count("1") % 2 for i in range(1024)])
    one, other = (bytes(np.where(signs == s, 97, 98).astype(np.uint8)) for s in (0, 1))
    data = np.frombuffer(one + other + one, np.uint8)
    bounds = np.array([0, 1024, 2048, 3072])
    memo = Memo(lambda strings: [[s[0], len(s), s[-1]] for s in strings])
    for _ in range(2):
        ids, count = memo.encode(data, bounds[:-1], bounds[1:])
        assert count.tolist() == [3, 3, 3]
        assert ids.tolist() == [97, 1024, one[-1], 98, 1024, other[-1], 97, 1024, one[-1]]
