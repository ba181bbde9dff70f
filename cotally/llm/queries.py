"""The operators applied to the shared document tables, with production settings.

Every function takes ``(spark, tables_folder)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm import decontaminate, language, toxicity
from cotally.llm.byte_pairs import decode_texts, encode_texts
from cotally.llm.exact_dedup import group_exact_copies
from cotally.llm.jaccard import link_similar
from cotally.llm.license_scan import scan_licenses
from cotally.llm.packing import pack_sequences
from cotally.llm.secret_scan import scan_secrets
from cotally.llm.substring_dedup import remove_repeated_passages
from cotally.llm.suffix_dedup import remove_repeated_bytes
from cotally.sources.tables import read_table


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(read_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of credentials in every document."""
    return scan_secrets(read_table(spark, tables, "documents"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return group_exact_copies(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables, "documents")
    return language.identify_languages(docs, language.train(docs))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, read_table(spark, tables, "labels")))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1024."""
    return pack_sequences(read_table(spark, tables, "documents"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.benchmark_overlap(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are at least 85% similar."""
    return link_similar(read_table(spark, tables, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = remove_repeated_passages(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    kept = remove_repeated_bytes(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def encoded_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = decode_texts(encode_texts(read_table(spark, tables, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
