"""From crawled documents to training tokens, one written table per stage.

Each stage takes ``(spark, docs, root)`` and returns a table with the columns of
``documents``; the last returns token ids. Every stage sees all that the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.llm import decontamination, encoding, exact_dedup, languages, similarity
from sproutline.llm.jobs import tokenizer_file
from sproutline.llm.scratch import materialise, read_documents
from sproutline.sources.tables import table_path


def identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language."""
    return languages.keep_identified(docs).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_exact_copies(docs).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents that share most of their word shingles."""
    return similarity.keep_one_of_each(docs).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encoding.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "ids")


STAGES = [
    ("language", identified_languages),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), f"stage-{name}")
    return docs
