"""Encoding and decoding of documents with a word tokenizer, as Spark jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sproutline.llm.tokenizing import word_codec

ROWS = 200  # texts whose tokens are held at once


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; it travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids array<int>``: the tokens of each whole text.

    A null or empty text has no tokens. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [np.frombuffer(codec.encode(text.as_py() or ""), np.int32) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each
    whole text, encoded and decoded again; only the digests leave the task."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(shared.value)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for text in batch.column("text"):
                n, id_text, words = codec.round_trip(text.as_py() or "")
                counts.append(n)
                ids.append(hashlib.sha256(id_text.encode()).hexdigest())
                decoded.append(hashlib.sha256(words.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
