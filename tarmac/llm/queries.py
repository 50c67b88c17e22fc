"""Named queries over a folder of tables, each applying one operator to a whole table.

The folder holds ``documents``, ``benchmark`` and ``labels``, each as
``<name>.parquet``.  Queries that tokenize take the folder of the tokenizer files,
by default the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_bpe, decontaminate, language, licenses, merge_rounds, near_duplicates, quality,
    repeated_passages, secret_scan, source_divergence, target_sampling, token_counts, token_files,
)
from tarmac.llm.storage import new_folder, stored

E_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(\.[A-Za-z0-9-]{1,63}){1,8}"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer file as a path for Spark; a plain one is on this machine."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    return path if "://" in path else f"file://{os.path.abspath(path)}"


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and read them: per document, place, length and checksum."""
    lines = spark.read.text(tokenizer_path(tokenizer_dir, WORD_TOKENIZER), wholetext=True)
    tokenizer = spark.sparkContext.broadcast(lines.first()[0])
    encoded = token_files.encode(_table(spark, tables_dir, "documents"), tokenizer, END_OF_DOCUMENT)
    path = new_folder(spark, "token-files")
    token_files.write(stored(encoded, "token-ids"), path)
    return token_files.read(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its near-duplicate group by two-word shingles, and whether it stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def masked_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens before and after e-mail addresses are masked."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    found = F.when(text.contains("@"), secret_scan.matches(text, E_MAIL)).otherwise(none)
    edits = F.transform(found, lambda m: m.withField("text", F.lit("<e-mail>")))
    vocabulary = byte_bpe.load_vocabulary(spark, tokenizer_path(tokenizer_dir, BYTE_RANKS))
    docs = _table(spark, tables_dir, "documents").withColumn("edits", edits)
    return token_counts.count_and_edit(docs, vocabulary).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_edited"),
        F.col("n_pretokens_before").alias("n_pretokens"),
        "n_encoded_again",
    )


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: byte-level BPE ids, and what they decode to, as digests."""
    vocabulary = byte_bpe.load_vocabulary(spark, tokenizer_path(tokenizer_dir, BYTE_RANKS))
    return byte_bpe.round_trip(_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, tables_dir, "documents")
    return licenses.find_licences(docs, licenses.fit(docs))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by kind, and where they are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_scan.secret_report(secret_scan.find_secrets(docs))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text statistics, and whether fixed and learned rules let it stay."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.fit_rules(docs, _table(spark, tables_dir, "labels"))
    return quality.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.base_failed().alias("base_failed"),
        (~quality.base_failed() & quality.passes(rules)).alias("kept"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language, learned from three quarters of the labelled documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = _table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out))
    return language.detect(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, and a digest of the items they come from."""
    found = decontaminate.find_contamination(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
    )
    return decontaminate.contamination_report(found)


def differing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: how far its sources differ in their words, and the words that set each apart."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def merged_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: ids of a byte-level tokenizer file, and what they decode to, as digests."""
    merges = merge_rounds.load_merges(spark, tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    return merge_rounds.round_trip(_table(spark, tables_dir, "documents"), merges).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight against the benchmark's words, and the tenth drawn by it."""
    documents, benchmark = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return target_sampling.draw_like_target(documents, benchmark).select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long")
    )
