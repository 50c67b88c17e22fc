"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents so far and the folder of tables.  All
but the last return the columns of ``documents``.  ``run`` writes every stage's
result to the shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe, decontaminate, language, near_duplicates, secret_scan
from tarmac.llm.queries import BYTE_RANKS, tokenizer_path
from tarmac.llm.row_numbers import with_row_numbers
from tarmac.llm.storage import stored


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` under names that no operator's own columns have."""
    return docs.toDF(*(f"in_{c}" for c in docs.columns))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what an operator made of ``_set_aside(docs)``."""
    return found.select(*(F.col(f"`in_{c}`").alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter."""
    model = language.fit(docs)
    if not model.languages:  # without labels, a letter is all that can be asked for
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.detect(_set_aside(docs), model, "in_text")
    return _restored(found.where(F.col("lang_pred") != language.UNKNOWN), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; of equal rows, one stays."""
    rows, _ = with_row_numbers(_set_aside(docs), "in_doc_id", "in_text")
    found = near_duplicates.near_duplicates(rows, "row", "in_text")
    repeated = found.where(~F.col("kept")).select(F.col("doc_id").alias("row"))
    return _restored(rows.join(repeated, "row", "left_anti"), docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(_set_aside(docs), benchmark, text_column="in_text")
    return _restored(found.where(F.size("spans") == 0), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew; every document stays."""
    clean = secret_scan.redact(secret_scan.find_secrets(_set_aside(docs), "in_text"), "in_text")
    return _restored(clean.withColumn("in_n_chars", F.length("in_text").cast("long")), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text they decode to."""
    vocabulary = byte_bpe.load_vocabulary(spark, tokenizer_path(None, BYTE_RANKS))
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
