"""Clustering of vectors around centroids, with exact integer arithmetic.

Components become integers, and each of their binary digits is a plane: 64
components fill one 64-bit word. The dot product of a vector and a centroid is
then the number of components in which both have a digit set, summed over all
pairs of planes with their weights. Distances, sums and centroids are exact, so
the result does not depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.scratch import materialise

COMPONENTS = 64  # of a vector, as many as a word has bits
SCALE = 1024  # steps between two integers in a component
PLANES = 28  # digits kept of a component, the last one for its sign
LARGEST = (1 << PLANES - 1) / SCALE  # from here on squared distances may not fit into 64 bits


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """The ``PLANES`` binary digits (two's complement) of rows of 64 integers, a word for each."""
    planes = [np.packbits((numbers >> digit & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for digit in range(PLANES)]
    return np.concatenate(planes, axis=1)


def used_planes(numbers: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Planes that are needed for numbers of this size, and their weights; the sign's is negative."""
    digits = max(int((numbers ^ (numbers >> 31)).max(initial=0)).bit_length(), 1)
    weights = 1 << np.arange(digits + 1, dtype=np.int64)
    weights[-1] *= -1
    return [*range(digits), PLANES - 1], weights


def nearest_centroids(planes: np.ndarray, numbers: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones) and its squared distance."""
    chosen, weights = used_planes(numbers)
    own = np.ascontiguousarray(planes[:, chosen].T)
    norms = np.einsum("ij,ij->i", numbers, numbers, dtype=np.int64)
    best, nearest = np.full(len(numbers), np.iinfo(np.int64).max), np.zeros(len(numbers), np.int32)
    for cluster, centroid in enumerate(centroids):
        theirs, their_weights = used_planes(centroid)
        words = bit_planes(centroid[None, :])[0]
        dot = np.zeros(len(numbers), np.int64)
        for plane, weight in zip(own, weights.tolist()):
            for word, their_weight in zip(words[theirs], their_weights.tolist()):
                dot += np.bitwise_count(plane & word) * np.int64(weight * their_weight)
        distance = norms - 2 * dot + int((centroid * centroid).sum())
        nearer = distance < best
        best[nearer], nearest[nearer] = distance[nearer], cluster
    return nearest, best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, numbers, planes`` of the usable vectors, as little-endian integers."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            numbers = np.floor(values.astype(np.float64) * SCALE).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), *(pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(a.strides[0]), len(a), [None, pa.py_buffer(np.ascontiguousarray(a))]).cast(pa.binary())
                    for a in (numbers, bit_planes(numbers)))], ["vec_id", "numbers", "planes"])

    usable = (F.size("embedding") == COMPONENTS) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(usable).select("vec_id", "embedding").mapInArrow(packed, "vec_id bigint, numbers binary, planes binary")


def read_binary(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and component sums of each cluster that has vectors; each task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            numbers = read_binary(batch.column("numbers"), "<i4")
            nearest, _ = nearest_centroids(read_binary(batch.column("planes"), "<u8"), numbers, centroids)
            sizes += np.bincount(nearest, minlength=len(centroids))
            for cluster in np.unique(nearest):
                sums[cluster] += numbers[nearest == cluster].sum(axis=0, dtype=np.int64)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sizes[used]), *(pa.array(c) for c in sums[used].T)],
                                         ["cluster", "size", *names])

    names = [f"c{i}" for i in range(COMPONENTS)]
    parts = vectors.select("numbers", "planes").mapInArrow(add, f"cluster int, size bigint, {', '.join(f'{c} bigint' for c in names)}")
    rows = parts.groupBy("cluster").agg(*(F.sum(F.col(c).cast("decimal(38,0)")) for c in ("size", *names))).collect()
    return {cluster: (int(size), [int(total) for total in totals]) for cluster, size, *totals in rows}


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = nearest_centroids(read_binary(batch.column("planes"), "<u8"),
                                                  read_binary(batch.column("numbers"), "<i4"), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid``: every vector's cluster.

    ``embedding`` must have 64 components; vectors with others, with null or
    infinite ones, or with any of 131,072 or more are left out. The first
    centroids are the vectors with the smallest hashes of ``seed`` and id (null
    ids are never among them). Each round moves every centroid that has vectors
    to their mean, rounded down. Repeated rows count each. ``clusters`` is small:
    the driver and every task hold all centroids.
    """
    packed = materialise(whole_vectors(vectors), "vectors")
    first = (packed.where("vec_id is not null").select("numbers", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"))
             .orderBy("hash", "numbers").limit(clusters).collect())
    if not first:  # no vectors, or none with an id
        first = packed.select("numbers").orderBy("numbers").limit(1).collect()
    centroids = np.array([np.frombuffer(row.numbers, "<i4") for row in first], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds):
        for cluster, (size, totals) in cluster_sums(packed, centroids).items():
            centroids[cluster] = [total // size for total in totals]
    found = materialise(assigned(packed, centroids), "clusters")
    distances = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    summary = vectors.sparkSession.createDataFrame(
        [(cluster, int(distances[cluster]), int(sum(distances.values())), centroids[cluster].tolist()) for cluster in distances],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
