"""The corpus pipeline's stages, on repeated ids and on columns named like the operators' own."""

from __future__ import annotations

import random
import re
import time

import pytest

import corpus_pipeline
from tarmac.llm import near_duplicates, repeated_passages, secret_scan

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, n_words string, spans string, row string"


@pytest.fixture(scope="module")
def passage():
    rng = random.Random(4)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, passage):
    """Made-up documents, in which id 2 and a whole row repeat, and a benchmark of one item."""
    folder = tmp_path_factory.mktemp("corpus")
    item = "what is the answer to the great question of life the universe and everything"
    texts = [
        (1, passage), (2, "intro words " + passage), (2, "only four words here"), (2, "only four words here"),
        (3, "Quiz: " + item), (4, None), (5, "12 + 30 = 42"), (6, "my password = hunter2hunter2 is made up"),
    ]
    rows = [(i, t, "en", len(t or ""), "a", "b", "c", "d") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_clean_rows_and_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def left(name, docs):
        kept = stages[name](spark, docs, tables)
        assert kept.columns == docs.columns
        assert all(tuple(r)[4:] == ("a", "b", "c", "d") for r in kept.collect())
        return kept, sorted((r["doc_id"], (r["text"] or "")[:5]) for r in kept.collect())

    _, ids = left("language", docs)
    assert [i for i, _ in ids] == [1, 2, 2, 2, 3, 6]
    _, ids = left("near duplicates", docs)
    assert [i for i, _ in ids] == [1, 2, 3, 4, 5, 6] and (2, "only ") in ids
    _, ids = left("benchmark", docs)
    assert [i for i, _ in ids] == [1, 2, 2, 2, 4, 5, 6]
    clean, ids = left("secrets", docs)
    assert len(ids) == 8
    [hidden] = [r for r in clean.collect() if r["doc_id"] == 6]
    assert hidden["text"] == "my <secret> is made up" and hidden["n_chars"] == len(hidden["text"])


def test_whole_pipeline_ends_in_token_ids(spark, tables):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(rows) == [1, 2, 6]
    assert rows[2]["text"] == "only four words here" and rows[2]["n_tokens"] == len(rows[2]["ids"])


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark, passage):
    docs = spark.createDataFrame(
        [(1, passage), (2, "intro words " + passage), (2, "only four words here"), (None, passage)],
        "doc_id long, text string",
    )
    removed = {(r["doc_id"], r["n_words"]): r["n_removed"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert removed == {(1, 40): 0, (2, 42): 40, (2, 4): 0, (None, 40): 0}
    groups = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in groups) == [
        (1, 1, True), (2, 1, False), (2, 2, True),
    ]


def test_fixed_shapes_equal_a_plain_search(spark):
    # Credentials made up for this test, from pieces that often nearly match.
    rng = random.Random(8)
    pieces = [
        "password", "Token", "api_key", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "\n", "é", "abcdefgh", "AKIA",
        "A1B2C3D4E5F6", "0123456789abcdef", "deadbeef", "-", "x",
    ]
    texts = {i: "".join(rng.choices(pieces, k=rng.randint(1, 40))) for i in range(800)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(text):
        found = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[1]) >= 8]
        found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        order = ["assign", "access", "hex"]
        return [f"{k}:{s}:{e}" for s, e, k in sorted(found, key=lambda f: (f[0], order.index(f[2])))]

    report = secret_scan.secret_report(secret_scan.find_secrets(docs)).collect()
    got = {r["doc_id"]: [s for s in r["spans"].split(",") if s and not s.startswith("entropy")] for r in report}
    assert got == {i: plain(t) for i, t in texts.items()}
    assert sum(map(len, got.values())) > 200


def test_one_long_run_of_characters_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "=" * 500_000)], "doc_id long, text string")
    begin = time.monotonic()
    assert secret_scan.find_secrets(docs).first()["secrets"] == []
    assert time.monotonic() - begin < 60
