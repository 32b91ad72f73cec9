"""Importance resampling: documents that look like a target collection.

Features (runs of words) are hashed into buckets. How much more common a bucket
is in the target than in the corpus is its gain; a document weighs the sum of
its features' gains. With Gumbel noise added, the highest scores are a weighted
sample without replacement.

The score that just makes the sample is found without sorting the corpus: each
chunk of rows names the median of its remaining keys, and the median of those
medians, weighted by how many keys stand behind each, splits off a guaranteed
share of the keys in every pass. Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.llm.scratch import materialise
from sproutline.operators.rolling import global_positions

# Lower-cases A-Z and blanks all ASCII characters but letters and digits; others belong to words.
WORD_BYTES = bytes(b if chr(b).isdigit() or b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
TEXT_BYTES = 1 << 20  # of a text, cut into words at once
ROWS = 500  # documents whose buckets are held at once
CHUNK = 1 << 20  # keys that name a median together
LAST_ID = (1 << 63) - 1  # a null id ranks as this one


def features(text: str | None, longest: int) -> Iterator[list[bytes]]:
    """All runs of one to ``longest`` consecutive words, some at a time."""
    data, start, before = (text or "").encode("utf-8").translate(WORD_BYTES), 0, []
    while start < len(data):
        end = data.find(b" ", start + TEXT_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        yield words
        for size in range(2, longest + 1):
            run = before[-(size - 1):] + words
            yield [b" ".join(run[i:i + size]) for i in range(len(run) - size + 1)]
        before, start = (before + words)[-(longest - 1):] if longest > 1 else [], end


def feature_buckets(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``doc_id, n_words, features array<int>``: the bucket of every feature of each whole text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = lru_cache(1 << 18)(lambda feature: zlib.crc32(feature) % buckets)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part, counts, found = batch.slice(start, ROWS), [], []
                for text in part.column("text"):
                    runs = [np.fromiter(map(bucket, run), np.int32, len(run)) for run in features(text.as_py(), longest)]
                    counts.append(sum(map(len, runs[::longest])))
                    found.append(np.concatenate(runs) if runs else np.empty(0, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                    ["doc_id", "n_words", "features"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id bigint, n_words bigint, features array<int>")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket; each task sums its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = hashed.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate that belongs to a document."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def scored(hashed: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])]).astype(np.int64)
            weights = sums[ends[1:]] - sums[ends[:-1]]
            draws = np.array([noise(seed, doc_id) for doc_id in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends)), pa.array(weights), pa.array(weights + draws)],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    return hashed.mapInArrow(score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def weighted_median(medians: Iterable[tuple[int, int, int]]) -> tuple[int, int]:
    """Of ``(score, doc_id, keys behind it)``, the key at which half of all keys are passed."""
    ordered = sorted(medians)
    passed, half = 0, sum(n for *_, n in ordered) / 2
    for score, doc_id, n in ordered:
        passed += n
        if passed >= half:
            break
    return score, doc_id


def sides_of(pivot: tuple[int, int], keys: DataFrame) -> dict[int, list[tuple[int, int, int]]]:
    """Keys before (-1), at (0) and after (1) the pivot: every chunk's median there and how many it has."""
    def halves(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        scores, ids = (np.concatenate([b.column(c).to_numpy() for b in waiting]) for c in ("score", "doc_id"))
        before = (scores < pivot[0]) | ((scores == pivot[0]) & (ids < pivot[1]))
        same = (scores == pivot[0]) & (ids == pivot[1])
        rows = []
        for side, which in ((-1, before), (0, same), (1, ~before & ~same)):
            own = np.flatnonzero(which)
            if len(own):
                middle = own[np.lexsort((ids[own], scores[own]))[(len(own) - 1) // 2]]
                rows.append((side, int(scores[middle]), int(ids[middle]), len(own)))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["side", "score", "doc_id", "n"])

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows
            if rows >= CHUNK:
                yield halves(waiting)
                waiting, rows = [], 0
        if waiting:
            yield halves(waiting)

    found = keys.mapInArrow(medians, "side long, score long, doc_id long, n long").collect()
    return {side: [(r.score, r.doc_id, r.n) for r in found if r.side == side] for side in (-1, 0, 1)}


def key_column(score, doc_id) -> Column:
    return F.struct(*(F.lit(part).cast("long").alias(name) for part, name in ((score, "score"), (doc_id, "doc_id"))))


def cutoff_key(keys: DataFrame, draws: int) -> tuple[int, int]:
    """The ``draws``-th smallest of ``keys (score, doc_id)``, where 1 <= draws <= their number.

    The side of the pivot that holds it is searched on from its weighted median
    of medians, which leaves at most three quarters of its keys. The driver sees
    up to three rows per ``CHUNK`` keys and task.
    """
    pivot, remaining = (0, 0), keys
    while True:
        sides = sides_of(pivot, remaining)
        before, same = (sum(n for *_, n in sides[side]) for side in (-1, 0))
        if before < draws <= before + same:
            return pivot
        key, at = key_column(F.col("score"), F.col("doc_id")), key_column(*pivot)
        remaining = remaining.where(key < at if draws <= before else key > at)
        pivot, draws = weighted_median(sides[-1 if draws <= before else 1]), draws if draws <= before else draws - before - same


def resample(docs: DataFrame, target: DataFrame, share: Fraction = Fraction(10, 100), seed: int = 2024, buckets: int = 10_000,
             longest: int = 2, least_words: int = 20) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``rank`` is 1, 2, 3... for the drawn documents, best score first, and null
    for the others. ``share`` of the documents with at least ``least_words``
    words is drawn, rounded down; of equal scores the smaller ``doc_id`` goes
    first, null ids last. Null and empty texts have no features and weigh 0.
    Repeated rows are documents of their own, with the same score.
    """
    hashed = materialise(feature_buckets(docs, buckets, longest), "feature-buckets")
    wanted = feature_buckets(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets, longest)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    scores = materialise(scored(hashed, gains, seed), "scores")

    eligible = F.col("n_words") >= least_words
    draws = scores.where(eligible).count() * share.numerator // share.denominator
    columns = ("doc_id", "n_features", "weight", "score")
    if not draws:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = key_column(-F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID)))
    cutoff = cutoff_key(scores.where(eligible).select(F.inline(F.array(order))), draws)
    drawn = eligible & (order <= key_column(*cutoff))
    winners = global_positions(scores.where(drawn).withColumn("order", order), ["order"])
    # Rows that repeat the cutoff key can be more than are to be drawn.
    ranked = winners.select(*columns, F.when(F.col("_pos") < draws, F.col("_pos") + 1).alias("rank"))
    return ranked.unionByName(scores.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
