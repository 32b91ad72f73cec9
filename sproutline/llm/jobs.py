"""Corpus jobs over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.llm import (byte_passages, clustering, decontamination, encoding, exact_dedup, languages, main_text, personal_data,
                            resampling, secrets, similarity, token_files, word_windows)
from sproutline.llm.scratch import read_documents, scratch_folder
from sproutline.sources.tables import table_path

END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_exact_copies(read_documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, and terms that disclose it."""
    return personal_data.span_report(read_documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets and linked credential parts of every document."""
    return secrets.scan_secrets(read_documents(spark, root))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    folder = scratch_folder(spark, "token-files")
    index = token_files.write_token_files(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"),
                                          END_OF_DOCUMENT, folder)
    return token_files.read_token_digests(index, folder)


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without strings of 200 bytes or more that also stand elsewhere."""
    found = byte_passages.remove_repeated_bytes(read_documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 35 words or more that also stand elsewhere."""
    found = word_windows.remove_repeated_words(read_documents(spark, root), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their four-word shingles."""
    return similarity.link_similar(read_documents(spark, root), size=4, least=Fraction(85, 100))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.find_contamination(read_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encoding.encoding_digests(read_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled
    ones; ``held_out`` marks the quarter by ``crc32(doc_id)`` that taught nothing."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.learn_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    return resampling.resample(read_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")), longest=1)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = clustering.cluster_vectors(spark.read.parquet(table_path(root, "embeddings")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(spark.read.parquet(table_path(root, "pages")))
