"""From raw documents to token ids: one pass over a corpus in five stages.

Each stage is a function ``(spark, docs, folder)`` that returns a DataFrame; :func:`run` writes it as
Parquet and reads it back as the next stage's ``docs``, so a stage that fails or loses executors is
repeated on its own.  All stages but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import chunked_bpe, decontaminate, jaccard, outliers, secret_scan
from larkspur.llm.expressions import materialise
from larkspur.llm.jobs import tokenizer_path
from larkspur.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return outliers.drop_poor_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_of_each(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontaminate.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a digest of the bytes that they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    return chunked_bpe.decode_documents(chunked_bpe.encode_documents(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_test_items),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
