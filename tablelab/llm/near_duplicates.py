"""Near-duplicate documents: circulant MinHash signatures, banding, and exact Jaccard confirmation.

A document is the set of its distinct word runs (shingles), A-Z read as a-z. Two fixed permutations make
a whole signature: the first scatters the shingles over a ring of 2^32 places, the second ranks the
places, and coordinate k is the lowest rank after turning the ring by k places. Documents that agree on
a band of coordinates are compared on their full sets.

Documents with equal sets are one class and only one of them is compared, so copies cost nothing. In
each bucket of a band, every class is compared with the bucket's smallest id. Classes that this leaves outside
their group's largest component are then compared with the whole group, in blocks, so that no link is lost in a large
group of near copies, a few looser copies cost little, and no group has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import cut_lineage, read_table
from tablelab.llm.components import connected_components
from tablelab.llm.words import list_column, mix, pieces, shingle_sets

SHINGLE_WORDS = 5
BAND_ROWS = 5
MISS_RATE = 1e-5
BLOCK = 256
FILTER_SLOTS = 1 << 25


def bands_needed(percent: int, rows: int = BAND_ROWS, miss: float = MISS_RATE) -> int:
    """Bands after which a pair exactly at the threshold goes unseen with probability `miss` at most."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def _scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def circulant_signature(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """`size` MinHash coordinates for each non-empty set, as an array of (coordinate, set)."""
    places = _scatter((hashes >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    return np.stack([np.minimum.reduceat(_scatter(places + np.uint32(turn)), offsets) for turn in range(size)])


def _signatures(bands: int, rows: int):
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, cuts = shingle_sets(batch.column(1), SHINGLE_WORDS)
            size = np.diff(cuts)
            full = np.flatnonzero(size)
            keys = np.zeros((2, len(size)), np.uint64)
            buckets = np.zeros((0, bands), np.uint64)
            if len(full):
                starts = cuts[:-1][full]
                keys[0, full] = np.add.reduceat(mix(hashes), starts)
                keys[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0xD6E8FEB86659FD93)), starts)
                signature = circulant_signature(hashes, starts, bands * rows).astype(np.uint64)
                total = np.arange(bands, dtype=np.uint64)[:, None] + np.zeros(len(full), np.uint64)
                for row in range(rows):
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + signature[row::rows])
                buckets = np.ascontiguousarray(total.T)
            ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), *(pa.array(k.view(np.int64)) for k in keys), list_column(buckets.ravel(), ends)],
                schema=schema,
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column(0), list_column(*shingle_sets(batch.column(1), SHINGLE_WORDS))], names=["id", "shingles"])


def _block_links(percent: int):
    """Links from the rows that ask to those that are asked, in one pair of blocks, as few as join what can be joined."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        rows = rows.sort_values(["id", "asks"], ignore_index=True)
        groups = pd.factorize(rows["component"])[0]
        asks = rows["asks"].to_numpy(bool)
        sizes = rows["shingles"].map(len).to_numpy()
        flat = pd.factorize(np.concatenate(rows["shingles"].to_numpy()))[0]
        owner = np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        first = np.searchsorted(flat, np.arange(flat[-1] + 2))
        own = np.concatenate([[0], np.cumsum(sizes)])
        shingle_at = np.empty(len(order), np.int64)
        shingle_at[order] = flat
        for row in np.flatnonzero(asks).tolist():
            mine = shingle_at[own[row] : own[row + 1]]
            lengths = first[mine + 1] - first[mine]
            at = np.arange(lengths.sum()) + np.repeat(first[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
            common = np.bincount(owner[at], minlength=len(rows))
            linked = ~asks & (100 * common >= percent * (sizes + sizes[row] - common))
            for other in np.flatnonzero(linked & (groups != groups[row])).tolist():
                if groups[other] != groups[row]:
                    found.append((int(rows["id"][row]), int(rows["id"][other])))
                    groups[groups == groups[other]] = groups[row]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose `id` may be in `wanted`: all that are, and few others while `wanted` is far below FILTER_SLOTS.

    The ids are marked in bitmaps of 4 MB in all, whatever their number, so that they can be broadcast.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS)) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks")
    )
    at = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, at % 8) == 1
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("part")).where(marked).select(*rows.columns)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` or more of their union, directly or through others.

    `docs` needs `doc_id` (integer) and `text`; other columns are ignored. Returns one row per input row:
    `doc_id`, `n_shingles`, `component_id` (smallest id in the group) and `kept` (the row's id names its group).
    Null, empty and blank texts have no shingles and stand alone. Rows that repeat an id are one document for
    linking, and each keeps its row. A row without an id takes part through its text: it is kept only if no row with an id has the
    same set. An empty table gives an empty result.
    """
    bands = bands_needed(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_signatures(bands, BAND_ROWS), "id long, size long, set_a long, set_b long, bands array<long>")
    )
    key = ["size", "set_a", "set_b"]
    classes = signed.where("size > 0 AND id IS NOT NULL").groupBy(*key).agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    buckets = classes.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    pivots = cut_lineage(
        buckets.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").drop("last")
    )
    pairs = cut_lineage(buckets.join(pivots, "bucket").where("id <> pivot").select("pivot", "id").distinct())

    wanted = pairs.select(F.explode(F.array("pivot", "id")).alias("id")).distinct()
    sets = cut_lineage(
        _likely(texts, wanted)
        .mapInArrow(_sets, "id long, shingles array<long>")
        .join(wanted, "id", "left_semi")
        .dropDuplicates(["id"])
    )
    left = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    union = F.size("shingles") + F.size("pivot_shingles") - common
    links = cut_lineage(
        pairs.join(sets, "id").join(left, "pivot").where(100 * common >= percent * union).select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    )
    found = connected_components(links)

    # Members of one pivot's buckets that are still apart may be linked to each other.
    apart = cut_lineage(
        pairs.join(found, F.col("id") == F.col("node"), "left").select("pivot", "id", F.coalesce("component", "id").alias("component"))
    )
    counted = apart.groupBy("pivot", "component").agg(F.count("*").alias("size"))
    main = F.max(F.struct("size", F.col("component").alias("main")))
    groups = cut_lineage(counted.groupBy("pivot").agg(F.sum("size").alias("members"), main.alias("largest")).where("largest.size < members"))
    spread = apart.join(groups, "pivot").select(
        "pivot", "id", "component", (F.col("component") != F.col("largest.main")).alias("outside"),
        F.ceil((F.col("members") - F.col("largest.size")) / BLOCK).alias("askers"), F.ceil(F.col("members") / BLOCK).alias("asked"),
    )
    place = F.xxhash64("id")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    own = ["pivot", "id", "component"]
    asking = spread.where("outside").select(*own, F.lit(True).alias("asks"), F.pmod(place, "askers").alias("one"), every("asked").alias("two"))
    asked = spread.select(*own, F.lit(False).alias("asks"), every("askers").alias("one"), F.pmod(place, "asked").alias("two"))
    members = asking.unionAll(asked)
    more = members.join(sets, "id").groupBy("pivot", "one", "two").applyInPandas(_block_links(percent), "a long, b long")
    found = connected_components(links.union(more))

    named = cut_lineage(
        classes.join(found, F.col("first") == F.col("node"), "left").select(*key, F.coalesce("component", "first").alias("component_id"))
    )
    return (
        signed.join(named, key, "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
        )
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the whole `documents` table at 85 per cent overlap; one row per document."""
    return near_duplicates(read_table(spark, base_dir, "documents"), percent=85)
