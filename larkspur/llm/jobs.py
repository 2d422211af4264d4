"""One function per job over the named tables below a folder: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import (chunked_bpe, decontaminate, jaccard, lattice_lm, lexical_search, outliers, secret_scan,
                          sharding, token_files, url_rules, vector_search)
from larkspur.session import new_work_dir
from larkspur.sources.tables import read_table

# The standing rules for crawled URLs: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards with equal numbers of rows."""
    return (sharding.assign_shards(read_table(spark, folder, "documents"), shards=16)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return outliers.quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standing URL rules for every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names, at the same path on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to searchable files and describe what they hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path,
                                  tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = chunked_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return chunked_bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in documents."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return lattice_lm.score_documents(read_table(spark, folder, "documents"),
                                      tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth id."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each test item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"), k=20)
