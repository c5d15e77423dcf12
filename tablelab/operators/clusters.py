"""k-means over numbers and one-hot categories, where some categories grow with the data.

A one-hot code has a single 1, so the distance from a row to a centre needs only the centre's share of that one value. The
shares of a growing column form a table that is joined to the rows by value. The driver holds the numeric means and the
shares of the other columns, whose width the caller vouches for, so its memory does not depend on the growing columns.

With one growing column, as usual, the rows are laid out by its values once. Then each task counts the values of its own
rows, and no round shuffles or joins anything. Only a value at the edge of a partition can have rows in others too; the
driver adds up the counts of those, so a value with very many rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from tablelab.context import cut_lineage, scratch_path
from tablelab.operators import features as feat
from tablelab.operators import models


BLOCK_ROWS = 20_000
REACH = 10.0
CLOSE_POINTS = 200_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).flatten().to_numpy().tobytes()], pa.binary())], names=["block"])


def _nearest_sums(centres: np.ndarray, margin: float, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """First the count and sums by centre of the points nearer to it by more than ``margin``, then the other points."""
    k, width = centres.shape
    sums, close = np.zeros((k, width + 1)), []
    for block in blocks:
        for begin in range(0, len(block), BLOCK_ROWS):
            points = block[begin : begin + BLOCK_ROWS]
            distances = np.zeros((k, len(points)))
            for at in range(width):
                distances += (points[:, at] - centres[:, at, None]) ** 2
            nearest = distances.argmin(axis=0)
            if margin >= 0:
                least = np.sqrt(distances[nearest, np.arange(len(points))])
                distances[nearest, np.arange(len(points))] = np.inf
                open_ = np.sqrt(distances.min(axis=0)) - least <= margin
                close.append(points[open_])
                points, nearest = points[~open_], nearest[~open_]
            sums[:, 0] += np.bincount(nearest, minlength=k)
            for at in range(width):
                sums[:, at + 1] += np.bincount(nearest, points[:, at], k)
    yield sums
    if close:
        yield np.concatenate(close)


def settled_centres(points: DataFrame, features: str, start: np.ndarray, tol: float = 1e-6) -> np.ndarray:
    """Repeat the k-means step from the centres ``start`` until none moves by more than ``tol``.

    Late steps move centres very little, and then only points about as near to a second centre can change sides. So a pass
    over all points sums up those that stay with their centre while no centre moves farther than a given reach, and the
    steps within that reach read only the other points, on the driver once they are at most ``CLOSE_POINTS``. The outcome is
    that of reading every point in every step.
    """
    spark = points.sparkSession
    width = start.shape[1]
    arrays = points.select(vector_to_array(F.col(features)).alias("point")).mapInArrow(_blocks, "block binary")
    blocks = arrays.rdd.map(lambda row: np.frombuffer(row[0]).reshape(-1, width)).persist(StorageLevel.MEMORY_AND_DISK)

    def step(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float]:
        means = np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centres)
        return means, float(np.sqrt(((means - centres) ** 2).sum(axis=1)).max())

    def total(rows: RDD, centres: np.ndarray) -> np.ndarray:
        return sum(rows.mapPartitions(lambda own: _nearest_sums(centres, -1.0, own)).collect())

    centres, moved = step(start, total(blocks, start))
    while moved > tol:
        origin, first, reach = centres, moved, REACH * moved
        parts = blocks.mapPartitions(lambda own: [list(_nearest_sums(origin, 2.0 * reach, own))]).persist(StorageLevel.MEMORY_AND_DISK)
        found = parts.map(lambda part: (part[0], sum(map(len, part[1:])))).collect()
        settled = sum(sums for sums, _ in found)
        close = parts.flatMap(lambda part: part[1:])
        few = sum(size for _, size in found) <= CLOSE_POINTS
        points_left = close.collect() if few else None
        # A little less than the reach, so that rounding cannot matter. Smaller steps leave fewer close points to read.
        while moved > tol and (few or moved > first / 4) and np.sqrt(((centres - origin) ** 2).sum(axis=1)).max() < 0.999 * reach:
            sums = next(_nearest_sums(centres, -1.0, iter(points_left))) if few else total(close, centres)
            centres, moved = step(centres, settled + sums)
        parts.unpersist()
    blocks.unpersist()
    return centres


def nearest_centre(features: str, centres: np.ndarray) -> Column:
    """The number of the nearest centre, the smallest among equals, and the centre, as a struct (cluster, centre)."""
    point = vector_to_array(F.col(features))
    distances = [
        F.struct(
            reduce(add, [(F.get(point, F.lit(at)) - x) * (F.get(point, F.lit(at)) - x) for at, x in enumerate(centre)]).alias("distance"),
            F.lit(number).alias("cluster"),
            F.array(*[F.lit(x) for x in centre]).alias("centre"),
        )
        for number, centre in enumerate(centres.tolist())
    ]
    return F.least(*distances)


class Centres(NamedTuple):
    """By cluster: squared length (infinite without rows) and numeric means. By column: shares of each value code by cluster."""

    lengths: list[float]
    means: list[list[float]]
    shares: dict[str, list[list[float]]]
    growing: dict[str, DataFrame]


def _nearest(numeric: Sequence[str], centres: Centres, growing: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {c: np.array(own).T for c, own in centres.shares.items()}
        for batch in batches:
            numbers = np.stack([batch[c].cast(pa.float64()).to_numpy(zero_copy_only=False) for c in numeric], axis=1)
            along = numbers @ np.array(centres.means).T
            for c, table in tables.items():
                along += table[batch[c].to_numpy(zero_copy_only=False).astype(np.int64)]
            for c in growing:
                own = batch[f"_shares_{c}"]
                along[own.is_valid().to_numpy(zero_copy_only=False)] += own.flatten().to_numpy().reshape(-1, len(centres.lengths))
            distances = np.array(centres.lengths) - 2 * along
            cluster = distances.argmin(axis=1)
            cost = (numbers**2).sum(axis=1) + len(tables) + len(growing) + distances[np.arange(len(cluster)), cluster]
            held = batch.select([c for c in batch.schema.names if c not in {f"_shares_{c}" for c in growing}])
            yield pa.RecordBatch.from_arrays(
                [*held.columns, pa.array(cluster, pa.int32()), pa.array(cost)], names=[*held.schema.names, "cluster", "cost"]
            )

    return run


def _assign(rows: DataFrame, numeric: Sequence[str], centres: Centres) -> DataFrame:
    """Add the nearest centre's number as `cluster`, the smallest among equals, and the squared distance as `cost`."""
    schema = T.StructType([*rows.schema.fields, T.StructField("cluster", T.IntegerType()), T.StructField("cost", T.DoubleType())])
    joined, columns = rows, rows.columns
    for c, table in centres.growing.items():
        joined = joined.join(table, c, "left")
    joined = joined.select(*columns, *[f"_shares_{c}" for c in centres.growing])
    return joined.mapInArrow(_nearest(numeric, centres._replace(growing={}), list(centres.growing)), schema)


def _centres(assigned: DataFrame, numeric: Sequence[str], sizes: dict[str, int], growing: Sequence[str], k: int) -> tuple[Centres, float]:
    """The means of the assigned rows, and the sum of their costs.

    One pass counts rows by cluster and by cluster and value of each column; those counts are the only thing shuffled.
    """
    codes = [*sizes, *growing]
    path = scratch_path(assigned.sparkSession, "cluster-totals")
    totals = assigned.groupingSets([["cluster"], *[["cluster", c] for c in codes]], "cluster", *codes)
    totals.agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost"), *[F.avg(c).alias(f"_mean_{c}") for c in numeric]).write.parquet(path)
    totals = assigned.sparkSession.read.parquet(path)
    rows, cost = [0] * k, 0.0
    means = [[0.0] * len(numeric) for _ in range(k)]
    shares = {c: [[0.0] * size for _ in range(k)] for c, size in sizes.items()}
    held = totals.where(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in growing], F.lit(True))).collect()
    for row in held:
        if all(row[c] is None for c in codes):
            rows[row.cluster], means[row.cluster] = row.rows, [row[f"_mean_{c}"] for c in numeric]
            cost += row.cost
    for row in held:
        for c in sizes:
            if row[c] is not None:
                shares[c][row.cluster][int(row[c])] = row.rows / rows[row.cluster]
    lengths = [sum(x * x for x in [*means[at], *[x for own in shares.values() for x in own[at]]]) for at in range(k)]
    tables = {}
    for c in growing:
        own = totals.where(F.col(c).isNotNull())
        for cluster, squares in own.groupBy("cluster").agg(F.sum(F.col("rows").cast("double") * F.col("rows"))).collect():
            lengths[cluster] += squares / rows[cluster] ** 2
        share = [F.coalesce(F.sum(F.when(F.col("cluster") == at, F.col("rows") / max(rows[at], 1))), F.lit(0.0)) for at in range(k)]
        tables[c] = own.groupBy(c).agg(F.array(*share).alias(f"_shares_{c}"))
    lengths = [length if count else float("inf") for length, count in zip(lengths, rows, strict=True)]
    return Centres(lengths, means, shares, tables), cost


class Part(NamedTuple):
    """One partition's rows in the order of the growing column: numbers, places of the fixed codes, growing codes, clusters and summed cost."""

    numbers: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    cluster: np.ndarray
    cost: float


class Totals(NamedTuple):
    """By cluster: rows, sums of the numbers, rows of each fixed code, and squared counts of the growing values that lie in one
    partition. ``edges`` has the counts of the others."""

    rows: np.ndarray
    sums: np.ndarray
    codes: np.ndarray
    squares: np.ndarray
    edges: dict[int, np.ndarray]
    cost: float


def _buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [c.flatten() if pa.types.is_list(c.type) else c for c in batch.columns]
        yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in columns], names=batch.schema.names)


def _part(width: int, fixed: int):
    def run(buffers: Iterator[Sequence[bytes]]) -> Iterator[Part]:
        held = list(buffers)
        if held:
            numbers, codes, values, cluster = (
                np.frombuffer(b"".join(own), kind) for own, kind in zip(zip(*held, strict=True), (np.float64, np.int32, np.int64, np.int32), strict=True)
            )
            yield Part(numbers.reshape(-1, width), codes.reshape(len(values), fixed), values, cluster, 0.0)

    return run


def _value_counts(part: Part, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct growing values, their rows by cluster, and each row's place among them."""
    new = np.append(True, part.values[1:] != part.values[:-1])
    place = np.cumsum(new) - 1
    return part.values[new], np.bincount(place * k + part.cluster, minlength=(place[-1] + 1) * k).reshape(-1, k), place


def _part_totals(part: Part, k: int, codes: int) -> Totals:
    values, counts, _ = _value_counts(part, k)
    sums = np.stack([np.bincount(part.cluster, own, k) for own in part.numbers.T], axis=1)
    held = sum((np.bincount(part.cluster * codes + own, minlength=k * codes) for own in part.codes.T), np.zeros(k * codes, np.int64))
    edges = {int(values[at]): counts[at] for at in (0, -1)}
    squares = (counts[1:-1].astype(float) ** 2).sum(axis=0)
    return Totals(np.bincount(part.cluster, minlength=k), sums, held.reshape(k, codes), squares, edges, part.cost)


def _all_totals(parts: RDD, k: int, codes: int) -> Totals:
    found = parts.map(lambda part: _part_totals(part, k, codes)).collect()
    edges: dict[int, np.ndarray] = {}
    for own in found:
        for value, counts in own.edges.items():
            edges[value] = edges.get(value, 0) + counts
    rows, sums, held, squares = (sum(getattr(own, field) for own in found) for field in Totals._fields[:4])
    squares = squares + sum(counts.astype(float) ** 2 for counts in edges.values())
    return Totals(rows, sums, held, squares, edges, sum(own.cost for own in found))


def _value_shares(part: Part, totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct growing values, their share of each cluster's rows, and each row's place among them."""
    values, counts, place = _value_counts(part, len(totals.rows))
    for at in (0, -1):
        counts[at] = totals.edges[int(values[at])]
    return values, counts / np.maximum(totals.rows, 1), place


def _lengths(totals: Totals) -> np.ndarray:
    """Squared lengths of the centres, infinite without rows."""
    rows = np.maximum(totals.rows, 1)
    squares = (totals.sums**2).sum(axis=1) + (totals.codes.astype(float) ** 2).sum(axis=1) + totals.squares
    return np.where(totals.rows > 0, squares / rows.astype(float) ** 2, np.inf)


def _moved(part: Part, totals: Totals) -> Part:
    """The part with every row in the cluster of the nearest mean."""
    _, shares, place = _value_shares(part, totals)
    rows = np.maximum(totals.rows, 1)
    along = part.numbers @ (totals.sums / rows[:, None]).T + shares[place]
    for own in part.codes.T:
        along += (totals.codes / rows[:, None]).T[own]
    distances = _lengths(totals) - 2 * along
    cluster = distances.argmin(axis=1).astype(np.int32)
    own = (part.numbers**2).sum(axis=1) + part.codes.shape[1] + 1
    return part._replace(cluster=cluster, cost=float((own + distances[np.arange(len(cluster)), cluster]).sum()))


def _settled_by_value(
    assigned: DataFrame, numeric: Sequence[str], fixed: dict[str, int], growing: str, k: int, max_iter: int, tol: float
) -> Centres:
    """The centres after the last round, from rows with first clusters and one growing column."""
    spark = assigned.sparkSession
    starts = np.cumsum([0, *fixed.values()]).tolist()
    codes = [(F.col(c) + start).cast("int") for c, start in zip(fixed, starts[:-1], strict=True)]
    laid_out = assigned.select(
        F.array(*[F.col(c).cast("double") for c in numeric]).alias("numbers"), F.array(*codes).cast("array<int>").alias("codes"),
        F.col(growing).cast("long").alias("value"), F.col("cluster").cast("int").alias("cluster"),
    )
    # The hash lets the rows of one value fill several partitions.
    partitions = models.LEAST_PARTITIONS + assigned.count() // models.PARTITION_ROWS
    laid_out = laid_out.repartitionByRange(partitions, "value", F.xxhash64("numbers", "codes")).sortWithinPartitions("value")
    buffers = laid_out.mapInArrow(_buffers, "numbers binary, codes binary, value binary, cluster binary")
    parts = buffers.rdd.mapPartitions(_part(len(numeric), len(fixed))).persist(StorageLevel.MEMORY_AND_DISK)
    totals, before = _all_totals(parts, k, starts[-1]), None
    for _ in range(max_iter):
        moved = parts.map(lambda part, means=totals: _moved(part, means)).persist(StorageLevel.MEMORY_AND_DISK)
        totals = _all_totals(moved, k, starts[-1])
        parts.unpersist()
        parts = moved
        if before and before - totals.cost <= tol * before:
            break
        before = totals.cost

    def inner_shares(part: Part) -> Iterator[tuple[int, list[float]]]:
        values, shares, _ = _value_shares(part, totals)
        return zip(values[1:-1].tolist(), shares[1:-1].tolist(), strict=True)

    rows = np.maximum(totals.rows, 1)
    ddl = f"`{growing}` LONG, `_shares_{growing}` ARRAY<DOUBLE>"
    edges = spark.createDataFrame([(value, (counts / rows).tolist()) for value, counts in totals.edges.items()], ddl)
    table = cut_lineage(spark.createDataFrame(parts.flatMap(inner_shares), ddl, verifySchema=False).unionByName(edges))
    parts.unpersist()
    shares = totals.codes / rows[:, None]
    by_column = {c: shares[:, start : start + size].tolist() for (c, size), start in zip(fixed.items(), starts[:-1], strict=True)}
    return Centres(_lengths(totals).tolist(), (totals.sums / rows[:, None]).tolist(), by_column, {growing: table})


def cluster_rows(
    rows: DataFrame,
    numeric: Sequence[str],
    fixed: dict[str, int],
    growing: Sequence[str],
    k: int = 10,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> DataFrame:
    """Add the column `cluster`, 0 to ``k - 1``, to every row.

    ``numeric`` columns have no nulls. The other columns hold value codes from 0 on; ``fixed`` gives the number of codes of
    each column with few values, ``growing`` names the rest. k-means over the numbers alone gives the first clusters; then
    rounds over all columns follow, until the summed squared distance falls by less than ``tol`` of itself or after
    ``max_iter`` rounds. Rows with equal columns share a cluster. The rows are read once a round, so persist them. No rows
    give no rows.
    """
    if rows.isEmpty():
        return rows.withColumn("cluster", F.lit(0))
    start = feat.assemble(numeric, "_numbers", "keep").transform(rows)
    model = models.kmeans(k, seed, max_iter, tol).setFeaturesCol("_numbers").fit(start)
    assigned = model.transform(start).drop("_numbers").withColumn("cost", F.lit(0.0))
    if len(growing) == 1:
        return _assign(rows, numeric, _settled_by_value(assigned, numeric, fixed, growing[0], k, max_iter, tol)).drop("cost")
    before = None
    for _ in range(max_iter + 1):
        centres, cost = _centres(assigned, numeric, fixed, growing, k)
        assigned = _assign(rows, numeric, centres)
        # The first costs are not measured, as the first clusters come from the numbers alone.
        if before and before - cost <= tol * before:
            break
        before = cost
    return assigned.drop("cost")
