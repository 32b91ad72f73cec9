"""Removal of repeated passages of words by level-wise doubling.

Short windows that occur once cannot be part of a longer repetition. So windows
of a quarter of the length are looked at first, at positions that equal passages
choose alike; those that repeat are extended to twice the length, and those that
still repeat to the full length. Only there is every window compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.hashing import covered, local_minima, window_hashes, word_hashes
from sproutline.llm.repeated import document_key, keep_repeated
from sproutline.llm.scratch import materialise

WINDOW = 35


def split_words(text: pa.Scalar) -> list[bytes]:
    """Words between ASCII white space; none if the text is null."""
    return (text.as_py() or "").encode("utf-8").split()


def first_level(docs: DataFrame, window: int) -> DataFrame:
    """``document, position, short, after, before``: chosen windows of a quarter of
    the length, and the windows of twice that length that start and end with them."""
    short = (window + 3) // 4

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                words = word_hashes(split_words(text))
                if len(words) < window:
                    continue
                hashes, twice = window_hashes(words, short), window_hashes(words, 2 * short)
                at = local_minima(hashes, window - short + 1)
                after = pa.array(twice[np.minimum(at, len(twice) - 1)].view(np.int64), mask=at >= len(twice))
                before = pa.array(twice[np.maximum(at - short, 0)].view(np.int64), mask=at < short)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), batch.column("document")[row].as_py(), np.int64)), pa.array(at.astype(np.int32)),
                     pa.array(hashes[at].view(np.int64)), after, before], ["document", "position", "short", "after", "before"])

    return docs.mapInArrow(merged(choose), "document bigint, position int, short bigint, after bigint, before bigint")


def merged(make, rows: int = 100_000):
    """``make`` with its many small batches put together."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in make(source):
            waiting.append(batch)
            count += batch.num_rows
            if count >= rows:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, count = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
    return batches


def full_level(docs: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """``document, start, full``: every full window around the candidate positions."""
    reach = window - (window + 3) // 4

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                hashes = window_hashes(word_hashes(split_words(text)), window)
                at = np.sort(np.array(batch.column("positions")[row].values, np.int64))
                near = np.flatnonzero(covered(at, reach + 1, len(hashes) + 2 * reach + window)[reach:reach + len(hashes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), batch.column("document")[row].as_py(), np.int64)),
                     pa.array(near.astype(np.int32)), pa.array(hashes[near].view(np.int64))], ["document", "start", "full"])

    positions = candidates.groupBy("document").agg(F.collect_set("position").alias("positions"))
    return (docs.join(positions.hint("shuffle_hash"), "document").select("document", "text", "positions")
            .mapInArrow(merged(extend), "document bigint, start int, full bigint"))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``document, starts``: where windows begin whose words also stand elsewhere."""
    short = materialise(first_level(docs, window), "short-windows")
    twice = keep_repeated(short, "short").select(
        "document", "position", F.explode(F.array("after", "before")).alias("twice")).where(F.col("twice").isNotNull())
    twice = materialise(twice, "doubled-windows")
    full = materialise(full_level(docs, keep_repeated(twice, "twice"), window), "full-windows")
    return keep_repeated(full, "full").groupBy("document").agg(F.collect_set("start").alias("starts"))


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: each whole text without the words of
    any window of ``window`` words that also begins elsewhere, in this or another document.

    All copies go, judged on the input. Kept words are joined by one space. A
    null, empty or short text has no window and stays; repeated rows repeat all
    their windows.
    """
    docs = docs.select("doc_id", document_key().alias("document"), "text")
    starts = materialise(repeated_windows(docs.select("document", "text"), window), "repeated-windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for row, text in enumerate(batch.column("text")):
                words = split_words(text)
                found = batch.column("starts")[row]
                n_words.append(len(words))
                if found.is_valid:
                    gone = covered(np.array(found.values, np.int64), window, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.join(starts.hint("shuffle_hash"), "document", "left").select("doc_id", "text", "starts")
            .mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))
