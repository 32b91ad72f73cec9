"""Language identification by the nearest centroid.

Texts become TF-IDF vectors of hashed letter trigrams. Each language is learned
as several centroids (spherical k-means), since one language holds several kinds
of text. A text takes the language of the centroid with the largest cosine; it
is rejected when it is further from it than nearly all learned texts of its
length were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096  # hashed trigrams
PER_LANGUAGE = 300  # labelled texts that a language is learned from, at most
CENTROIDS = 4  # per language
LENGTHS = tuple(4 << i for i in range(11))  # characters of the excerpts that show how close texts of a length are
LOW = 0.01  # quantile of the excerpts' cosines
SLACK = 0.45  # a text may have this share of that quantile, as texts that taught nothing are further away
SLICE = 1 << 20  # bytes counted at once
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    weights: np.ndarray  # inverse document frequency of each bucket
    centroids: np.ndarray  # unit vectors, one row each
    lengths: np.ndarray  # trigrams
    least_cosines: np.ndarray  # of texts of these lengths


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed trigrams of each whole text, one row per text.

    Everything but letters counts as a word boundary; runs of boundaries count once.
    """
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
        for start in range(0, len(data), SLICE):
            part = data[max(0, start - 2):start + SLICE]
            part = np.where((part >= 97) & (part <= 122) | (part >= 128), part, 32).astype(np.uint32)
            part = part[(part != 32) | (np.roll(part, 1) != 32)]
            codes = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(20)
            counts[row] += np.bincount(codes, minlength=BUCKETS)
    return counts


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * weights)


def clustered(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of spherical k-means, started from points far from each other."""
    chosen = points[:1]
    while len(chosen) < min(k, len(points)):
        chosen = np.vstack([chosen, points[np.argmin((points @ chosen.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (points @ chosen.T).argmax(axis=1)
        chosen = unit_rows(np.vstack([points[nearest == i].sum(axis=0) if (nearest == i).any() else chosen[i]
                                      for i in range(len(chosen))]))
    return chosen


def least_cosines(excerpts: list[str], weights: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths in trigrams, and the least cosine of a text of each length.

    The bounds come from the beginnings of the excerpts. A text without trigrams
    cannot be judged, so the bounds start from 0.
    """
    lengths, least = [0.0], [0.0]
    for length in LENGTHS:
        parts, sizes, cosines = [e[:length] for e in excerpts if len(e) >= length], [], []
        for start in range(0, len(parts), 256):
            counts = trigram_counts(parts[start:start + 256])
            counts = counts[counts.sum(axis=1) > 0]
            sizes.append(counts.sum(axis=1))
            cosines.append((vectors(counts, weights) @ centroids.T).max(axis=1))
        if sum(map(len, sizes)) and (size := float(np.median(np.concatenate(sizes)))) > lengths[-1]:
            lengths.append(size)
            least.append(SLACK * float(np.quantile(np.concatenate(cosines), LOW)))
    return np.array(lengths), np.array(least)


def learn_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample: the ``per_language``
    labelled texts of each language whose ids come first by hash. Rows without a
    label, or whose text has no letter, teach nothing."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language).select("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                excerpts = [t[max(0, len(t) - LENGTHS[-1]) // 2:][:LENGTHS[-1]] for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([r.tobytes() for r in trigram_counts(texts)], pa.binary()), pa.array(excerpts, pa.string())],
                    ["lang", "counts", "excerpt"])

    rows = (docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id", "left_semi")
            .select("lang", "text").mapInArrow(count, "lang string, counts binary, excerpt string").toPandas())
    counts = np.array([np.frombuffer(c, np.float32) for c in rows["counts"]]).reshape(-1, BUCKETS)
    langs, useful = rows["lang"].to_numpy(), counts.sum(axis=1) > 0
    counts, langs = counts[useful], langs[useful]
    order = np.lexsort((counts @ np.arange(BUCKETS), langs))  # the same model however the rows arrive
    counts, langs = counts[order], langs[order]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    points = vectors(counts, weights)
    names, found = [], [np.zeros((0, BUCKETS), np.float32)]
    for lang in sorted(set(langs)):
        own = clustered(points[langs == lang], centroids)
        names += [lang] * len(own)
        found.append(own)
    matrix = np.vstack(found).astype(np.float32)
    return LanguageModel(names, weights, matrix, *least_cosines(rows["excerpt"].tolist() if names else [], weights, matrix))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every whole text.

    ``lang_pred`` is the language of the nearest centroid and ``score`` the
    cosine to it; ``accepted`` is false for texts too far from every centroid.
    A text that is null, has no letter, or meets an empty model is ``und`` with
    score 0 and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column("text").to_pylist()
                counts = trigram_counts(texts)
                if model.languages:
                    cosines = vectors(counts, model.weights) @ model.centroids.T
                    best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
                else:
                    best, score = np.full(len(texts), -1), np.zeros(len(texts))
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
                best, score = np.where(lettered, best, -1), np.where(lettered, score, 0.0)
                least = np.interp(counts.sum(axis=1), model.lengths, model.least_cosines)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                     pa.array((best >= 0) & (score >= least), pa.bool_())],
                    ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in none of the languages learned from them."""
    rejected = identify_languages(docs, learn_languages(docs)).where(~F.col("accepted")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
