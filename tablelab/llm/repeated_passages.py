"""Removal of passages that repeat across or within documents, by seed and extend.

Every run of `length` words has one seed: the five-word run inside it with the smallest hash. Equal runs
choose equal seeds, so documents that share a passage meet on its seeds, and only about one word in
eight begins a seed. A match is then extended both ways in two steps:

1. Where the whole stretch that runs around a seed can reach agrees with an earlier place, every run
   around the seed repeats, and nothing more has to be compared.
2. Where places share a seed but their surroundings differ, for instance next to an edit, the runs
   around the seed are compared one by one.

Overlapping repeated runs join into maximal repeats, which are removed. Each task first settles its own
repeats and passes on one place for each surrounding, so a passage that stands in a third of all documents
sends no more rows to one key than there are tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.words import Words, gram_hashes, mix, pieces, split_words

LENGTH = 20
SEED_WORDS = 5
HELD_ROWS = 4_000_000

_PLACES = pa.schema([("seed", pa.int64()), ("around", pa.int64()), ("doc", pa.int64()), ("at", pa.int32()), ("later", pa.bool_())])
_PLACES_DDL = "seed long, around long, doc long, at int, later boolean"


def run_seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of `length` words, and of its seed: the leftmost smallest five-word hash."""
    hashes, at = gram_hashes(words, SEED_WORDS)
    span = length - SEED_WORDS + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    best, where, reach = hashes, np.arange(len(hashes)), 1
    while reach < span:
        step = min(reach, span - reach)
        left, right = best[: len(best) - step], best[step:]
        take = right < left
        where = np.where(take, where[step:], where[: len(where) - step])
        best = np.where(take, right, left)
        reach += step
    inside = words.row[at[: len(where)]] == words.row[at[span - 1 :]]
    return at[: len(where)][inside], at[where[inside]]


def _places(seed: np.ndarray, around: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Mark places that repeat an earlier one of the same batch; these need no partner and get a key of their own."""
    order = np.lexsort((at, doc))
    order = order[np.argsort(mix(seed ^ mix(around))[order], kind="stable")]
    seed, around, doc, at = seed[order], around[order], doc[order], at[order]
    later = np.zeros(len(seed), bool)
    later[1:] = (seed[1:] == seed[:-1]) & (around[1:] == around[:-1])
    seed = np.where(later, mix(mix(doc.view(np.uint64)) + at.astype(np.uint64)), seed)
    return pa.RecordBatch.from_arrays(
        [pa.array(seed.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc), pa.array(at.astype(np.int32)), pa.array(later)],
        schema=_PLACES,
    )


def _settled(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Gather places up to a bound on memory before settling them."""
    held: list[tuple[np.ndarray, ...]] = []
    count = 0
    for places in found:
        held.append(places)
        count += len(places[0])
        if count >= HELD_ROWS:
            yield _places(*map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    if count:
        yield _places(*map(np.concatenate, zip(*held, strict=True)))


def _seed_places(length: int):
    """Each seed of each text, with a hash of all words that runs around the seed can reach."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        up = np.cumprod(np.full(2 * length, 0x9E3779B97F4A7C15, np.uint64))
        for batch in pieces(batches, "text"):
            words = split_words(batch.column(1))
            at = np.unique(run_seeds(words, length)[1])
            row = words.row[at]
            low = np.maximum(at - (length - SEED_WORDS), words.first[row])
            high = np.minimum(at + length, words.first[row + 1])
            around = mix((at - low).astype(np.uint64))
            hashes = np.append(words.hashes, np.zeros(2 * length, np.uint64))
            for step in range(2 * length - SEED_WORDS):
                around += np.where(low + step < high, hashes[low + step] * up[step], np.uint64(0))
            seed = gram_hashes_at(words, at)
            yield seed, mix(around), batch.column(0).to_numpy(zero_copy_only=False)[row], at - words.first[row]

    return lambda batches: _settled(found(batches))


def gram_hashes_at(words: Words, at: np.ndarray) -> np.ndarray:
    """Hash of the five-word run that begins at each given word."""
    hashes, starts = gram_hashes(words, SEED_WORDS)
    return hashes[np.searchsorted(starts, at)]


def _run_places(length: int):
    """Each run around the listed seeds of a text, with two hashes of its words."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column(1))
            starts, seeds = run_seeds(words, length)
            listed = batch.column(2)
            chosen = np.zeros(len(words.row) + 1, bool)
            rows = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            chosen[words.first[rows] + listed.flatten().to_numpy(zero_copy_only=False)] = True
            wanted = starts[chosen[seeds]]
            one, at = gram_hashes(words, length)
            two, _ = gram_hashes(words._replace(hashes=mix(words.hashes)), length)
            place = np.searchsorted(at, wanted)
            row = words.row[wanted]
            yield one[place], two[place], batch.column(0).to_numpy(zero_copy_only=False)[row], wanted - words.first[row]

    return lambda batches: _settled(found(batches))


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        kept, sizes, removed = [], [], []
        for text, begins, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            words = (text or "").encode().split()
            sizes.append(len(words))
            if begins:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, np.maximum(begins, 0), 1)
                np.add.at(depth, np.minimum(ends, len(words)), -1)
                words = list(compress(words, np.cumsum(depth[:-1]) == 0))
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def _later() -> Column:
    """True where an equal place stands earlier: in a smaller document id, or further up in the same document."""
    order = Window.partitionBy("seed").orderBy("around", "doc", "at")
    return F.col("later") | F.lag("around").over(order).eqNullSafe(F.col("around"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every word inside a run of `length` words that also begins earlier in the collection.

    `docs` needs `doc_id` (integer) and `text`; other columns are ignored. Earlier means a smaller `doc_id`, or
    further up in the same text; runs are judged on the input, not on what is left of it. Returns one row per
    `doc_id`: `n_words`, `n_removed` and the kept words joined by single spaces as `text`. Null and empty texts have
    no words. Rows that repeat an id are one document with the smallest of their texts, and rows without
    an id are one document that comes first. An empty table gives an empty result.
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be {SEED_WORDS} or more")
    first = -(2**63)
    texts = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(first)).alias("doc"), F.col("text").cast("string").alias("text"))
        .groupBy("doc")
        .agg(F.min("text").alias("text"))
    )
    whole = Window.partitionBy("seed")
    seeds = texts.mapInArrow(_seed_places(length), _PLACES_DDL).select(
        "doc", "at", _later().alias("later"), (F.min("around").over(whole) != F.max("around").over(whole)).alias("varied")
    ).where("later OR varied")
    listed = seeds.groupBy("doc").agg(
        F.collect_list(F.when(F.col("later"), F.col("at"))).alias("settled"), F.collect_list(F.when(~F.col("later"), F.col("at"))).alias("open")
    )
    marked = texts.join(listed, "doc")
    runs = (
        marked.where(F.size("open") > 0)
        .select("doc", "text", "open")
        .mapInArrow(_run_places(length), _PLACES_DDL)
        .select("doc", "at", _later().alias("later"))
        .where("later")
    )
    around = length - SEED_WORDS
    spans = (
        seeds.where("later").select("doc", (F.col("at") - around).alias("begin"), (F.col("at") + length).alias("end"))
        .union(runs.select("doc", "at", F.col("at") + length))
        .groupBy("doc")
        .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    )
    kept = texts.join(spans, "doc", "left").mapInArrow(_kept_text, "doc_id long, n_words long, n_removed long, text string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != first, F.col("doc_id")))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of each text of `documents` without 20-word repeats."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
