"""Exact clustering of integer vectors, against plain Python integers."""

import hashlib
import math
import random

import numpy as np

from sproutline.llm.clustering import cluster_vectors, nearest_centroids, bit_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(vectors, clusters, rounds):
    kept = {}
    for vec_id, values, _ in vectors:
        if values is not None and len(values) == 64 and all(x is not None and math.isfinite(x) for x in values):
            kept[vec_id] = [math.floor(1024 * float(np.float32(x))) for x in values]
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            own = [kept[i] for i, (_, cluster) in nearest.items() if cluster == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    nearest = assign()
    inertia = [sum(d for d, cluster in nearest.values() if cluster == n) for n in range(len(centroids))]
    return sorted((i, n, d, inertia[n], sum(inertia), centroids[n]) for i, (d, n) in nearest.items())


def test_clusters_match_plain_arithmetic(spark):
    r = random.Random(2)
    centres = [[r.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    vectors = [(i, [c + r.gauss(0, 0.3) for c in r.choice(centres)], "x") for i in range(300)]
    vectors += [(400 + i, vectors[0][1], None) for i in range(40)]  # equal vectors
    vectors += [(500, [90_000.0] * 64, ""), (501, None, ""), (502, [0.1] * 63, ""), (503, [None] + [0.1] * 63, ""),
                (504, [float("nan")] + [0.1] * 63, ""), (505, [float("inf")] + [0.1] * 63, ""), (506, [], "")]
    found = cluster_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(5), clusters=6, rounds=4)
    assert sorted(map(tuple, found.collect())) == expected(vectors, 6, 4)


def test_fewer_vectors_than_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64, None), (1, [0.5] * 64, None), (None, [0.25] * 64, None)], SCHEMA)
    assert cluster_vectors(few, rounds=2).count() == 3


def test_distances_of_extreme_numbers():
    r = np.random.default_rng(0)
    for size in (1, 2, 1000, 1 << 27):
        numbers, centroids = (r.integers(-size, size, (n, 64)) for n in (50, 4))
        numbers[0], centroids[0] = -size, size - 1
        nearest, distance = nearest_centroids(bit_planes(numbers.astype("<i4")), numbers.astype("<i4"), centroids)
        plain = ((numbers[:, None].astype(object) - centroids[None].astype(object)) ** 2).sum(axis=2)
        assert distance.tolist() == plain.min(axis=1).tolist()
        assert nearest.tolist() == [row.tolist().index(min(row)) for row in plain]
