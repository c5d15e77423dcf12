"""Clusters against plain k-means in whole numbers, and the bound on moved centroids. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from tablelab.llm.centroid_clusters import cluster_vectors, clustered_embeddings, loosening, whole_vectors


def plain(rows, clusters=8, rounds=10, seed=3):
    """k-means that compares every vector with every centroid in each round."""
    start = sorted(rows, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [list(vector) for _, vector in start[:clusters]]

    def nearest(vector):
        return min((sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True)), at) for at, centroid in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else old for own, old in zip(members, centroids, strict=True)]
    return sorted((vec_id, nearest(vector)[1], nearest(vector)[0]) for vec_id, vector in rows), centroids


@pytest.mark.parametrize(("size", "spread", "count"), [(2, 6, 400), (5, 1_000, 600), (3, 2, 100), (64, 200, 300), (4, 1 << 26, 60)])
def test_equals_plain_clustering(spark, size, spread, count):
    chance = np.random.default_rng(size)
    centres = chance.integers(-spread, spread, (6, size))
    values = centres[chance.integers(0, 6, count)] + chance.integers(-spread // 2, spread // 2 + 1, (count, size))
    rows = [(at, [int(x) for x in vector]) for at, vector in enumerate(values)] + [(7, [int(x) for x in values[7]])] * 2
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(3))
    wanted, centroids = plain(rows)
    assert sorted(map(tuple, found.assigned.collect())) == wanted
    assert found.centroids.tolist() == centroids


def test_bound_holds_over_the_sphere_and_is_below_the_way():
    chance = np.random.default_rng(4)
    tighter = 0
    for _ in range(300):
        old = chance.integers(-100, 100, (4, 3))
        new = old + chance.integers(-30, 30, (4, 3))
        radii = chance.uniform(0, 80, 4)
        bounds = loosening(old, new, radii)
        ways = np.linalg.norm(new - old, axis=1)
        for own in range(4):
            others = [at for at in range(4) if at != own]
            points = chance.normal(size=(200, 3))
            points *= (radii[own] * chance.uniform(0, 1, (200, 1)) ** 0.2) / np.linalg.norm(points, axis=1, keepdims=True)
            points += old[own]
            nearer = [np.linalg.norm(points - old[at], axis=1) - np.linalg.norm(points - new[at], axis=1) for at in others]
            assert np.max(nearer) <= bounds[own] + 1e-9
            assert bounds[own] <= max(ways[others]) + 1e-9
            tighter += bounds[own] < 0.9 * max(ways[others])
    assert tighter > 300


def test_unusable_vectors_and_few_rows(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    good = [[0.5] * 64, [-0.0001] * 64]
    rows = [(1, good[0]), (2, good[1]), (3, None), (4, []), (5, [0.5] * 63), (6, [0.5] * 65), (7, [None] + [0.5] * 63)]
    rows += [(8, [nan] + [0.5] * 63), (9, [inf] + [0.5] * 63), (10, [-inf] + [0.5] * 63), (11, [1e30] + [0.5] * 63)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, vector int")
    kept = {row.vec_id: row.vector for row in whole_vectors(table).collect()}
    assert kept == {1: [512] * 64, 2: [-1] * 64}
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = clustered_embeddings(spark, str(tmp_path)).collect()
    assert {(row.vec_id, row.distance, row.cluster_inertia, row.inertia) for row in found} == {(1, 0, 0, 0), (2, 0, 0, 0)}
    assert {row.centroid_sha256 for row in found} == {hashlib.sha256(",".join([str(x)] * 64).encode()).hexdigest() for x in (512, -1)}
    table.limit(0).write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
    assert clustered_embeddings(spark, str(tmp_path)).count() == 0
