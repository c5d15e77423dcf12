"""k-means over whole-number vectors, where bounds on distances spare most comparisons and the result is still exact.

Each vector keeps an upper bound on the distance to its own centroid and a lower bound on the distance to all others.
When centroids move, the upper bound grows by its centroid's way. The lower bound would shrink by the longest way of the
others, but all vectors of a cluster lie in a sphere around its old centroid. In the plane of that centre and another
centroid's way, the smallest angle between the way and any point of the sphere tells how much nearer the centroid can have
come, which is less than the way itself unless it heads into the sphere. Vectors whose bounds overlap after that are
compared with all centroids in whole numbers.

The vectors stay cached with their bounds from round to round. Besides them a task returns only sums over the vectors that
changed clusters, so the driver holds one centroid's worth of numbers for each cluster, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tablelab.context import read_table, scratch_path

CLUSTERS = 8
ROUNDS = 10
SEED = 3
SIZE = 64
SCALE = 1024
LARGEST = 1 << 27
SLACK = 1e-4
STATE = ["vec_id", "vector", "cluster", "upper", "lower", "change"]


class Clustering(NamedTuple):
    """The table (vec_id, cluster, distance), distances being squared, and the final centroids by number."""

    assigned: DataFrame
    centroids: np.ndarray


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, by how much another centroid can have come nearer to a vector within `radii` of the old centroid.

    A centroid that moves by w comes nearer to a point by at most |w| times the cosine of the angle, seen from where it
    started, between w and the point. Over a sphere, the smallest such angle is the centre's less half the sphere's width.
    """
    way = (new - old).astype(float)
    length = np.linalg.norm(way, axis=1)
    sight = (old[:, None] - old[None]).astype(float)
    distance = np.linalg.norm(sight, axis=2)
    outside = (distance > radii[:, None]) & (length > 0)
    safe = np.where(outside, distance, 1.0)
    cosine = np.einsum("ijk,jk->ij", sight, way) / (safe * np.where(length > 0, length, 1.0))
    half = np.arcsin(np.clip(radii[:, None] / safe, 0, 1))
    angle = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - half, 0)
    nearer = np.where(outside, length * np.cos(angle), length)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(axis=1)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gaps = vectors - centroids
    return np.einsum("ij,ij->i", gaps, gaps)


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smallest number among equals, and the distances to it and to the next one."""
    squares = np.stack([_squared(vectors, centroid) for centroid in centroids], axis=1)
    cluster = squares.argmin(axis=1)
    nearest = np.sqrt(squares[np.arange(len(vectors)), cluster])
    squares[np.arange(len(vectors)), cluster] = np.iinfo(np.int64).max
    return cluster, nearest, np.sqrt(squares.min(axis=1))


class Move(NamedTuple):
    """Centroids before and after a round, and the furthest that a vector of each cluster was from the old one."""

    old: np.ndarray | None
    new: np.ndarray
    radii: np.ndarray | None


def reassign(move: Move, vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cluster and bounds of each vector after the centroids moved."""
    if move.old is None:
        return _scan(vectors, move.new)
    upper = upper + np.linalg.norm((move.new - move.old).astype(float), axis=1)[cluster]
    lower = lower - loosening(move.old, move.new, move.radii)[cluster]
    close = np.flatnonzero(upper + SLACK >= lower)
    upper[close] = np.sqrt(_squared(vectors[close], move.new[cluster[close]]))
    open_ = close[upper[close] + SLACK >= lower[close]]
    cluster = cluster.copy()
    cluster[open_], upper[open_], lower[open_] = _scan(vectors[open_], move.new)
    return cluster, upper, lower


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _round(move: Move):
    """Reassign the vectors of each batch and add a row with what changed: sums, counts and radius for each cluster."""
    count, size = move.new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if move.old is not None:
                batch = batch.filter(batch.column(1).is_valid())
            if not batch.num_rows:
                continue
            vectors = _vectors(batch)
            before, upper, lower = (batch.column(at).to_numpy() for at in (2, 3, 4))
            cluster, upper, lower = reassign(move, vectors, before, upper, lower)
            change = np.zeros((count, size + 2), np.int64)
            moved = np.flatnonzero(cluster != before)
            for sign, place in ((1, cluster[moved]), (-1, before[moved])):
                known = place >= 0
                np.add.at(change, (place[known], slice(0, size)), sign * vectors[moved][known])
                np.add.at(change, (place[known], size), sign)
            np.maximum.at(change, (cluster, size + 1), np.ceil(upper).astype(np.int64) + 1)
            kinds = [column.type for column in batch.columns[:2]]
            own = [*batch.columns[:2], pa.array(cluster.astype(np.int32)), pa.array(upper), pa.array(lower)]
            yield pa.RecordBatch.from_arrays([*own, pa.nulls(len(cluster), pa.list_(pa.int64()))], names=STATE)
            empty = [pa.nulls(1, kind) for kind in [*kinds, pa.int32(), pa.float64(), pa.float64()]]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([change.ravel()], pa.list_(pa.int64()))], names=STATE)

    return run


def _final(move: Move):
    """Reassign the vectors once more, and return the squared distance of each to its centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(1).is_valid())
            if batch.num_rows:
                vectors = _vectors(batch)
                cluster = reassign(move, vectors, *(batch.column(at).to_numpy() for at in (2, 3, 4)))[0]
                distance = _squared(vectors, move.new[cluster])
                columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def whole_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x of `embedding` as floor(scale * x).

    Left out are vectors that are null, of another size than `size`, or with a component that is null, not finite, or
    2^27 or more once scaled, for which squared distances would not fit 64 bits.
    """
    values = F.col("embedding").cast("array<double>")
    fits = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("int"))
    return vectors.where((F.size(values) == size) & fits).select("vec_id", whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> Clustering:
    """Assign every row of `vectors` (vec_id, vector) to one of `clusters` centroids; all vectors are of one size.

    The first centroids are the vectors with the smallest SHA-256 of `seed:vec_id`. Each round gives every vector to its
    nearest centroid, the smaller number among equals, and moves every centroid to the rounded-down mean of its vectors;
    a centroid without vectors stays. After the last round vectors are assigned once more. Repeated rows each count. With
    fewer rows than clusters, each row starts a cluster. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return Clustering(vectors.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"), np.zeros((0, 0), np.int64))
    centroids = np.array([row.vector for row in first], np.int64)
    count, size = centroids.shape
    totals = np.zeros((count, size + 1), object)
    schema = f"vec_id {kind}, vector array<int>, cluster int, upper double, lower double, change array<bigint>"
    state = vectors.select("vec_id", "vector", F.lit(-1).alias("cluster"), *[F.lit(0.0).alias(name) for name in ("upper", "lower")])
    move = Move(None, centroids, None)
    held = None
    for _ in range(rounds):
        state = state.mapInArrow(_round(move), schema).persist(StorageLevel.MEMORY_AND_DISK)
        changes = state.where("change is not null").select(F.posexplode("change").alias("place", "value"))
        summed = changes.groupBy("place").agg(F.sum("value").alias("total"), F.max("value").alias("most")).collect()
        if held is not None:
            held.unpersist()
        held = state
        radii = np.zeros(count)
        for place, total, most in summed:
            cluster, at = divmod(place, size + 2)
            if at > size:
                radii[cluster] = most
            else:
                totals[cluster, at] += total
        moved = [[total // own[-1] for total in own[:-1]] if own[-1] else old.tolist() for own, old in zip(totals, centroids, strict=True)]
        move = Move(centroids, np.array(moved, np.int64), radii)
        centroids = move.new
    path = scratch_path(spark, "clusters")
    state.mapInArrow(_final(move), f"vec_id {kind}, cluster int, distance bigint").write.parquet(path)
    if held is not None:
        held.unpersist()
    return Clustering(spark.read.parquet(path), centroids)


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every usable row of `embeddings`, with the squared distances to the centroid and summed over cluster and table.

    `centroid_sha256` identifies the final centroid by its components, joined by commas.
    """
    assigned, centroids = cluster_vectors(whole_vectors(read_table(spark, base_dir, "embeddings")))
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    rows = [(at, sums.get(at, 0), sum(sums.values()), name) for at, name in enumerate(names)]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each centroid.
    joined = assigned.join(F.broadcast(described), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
