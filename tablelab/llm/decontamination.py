"""Documents that hold passages of a benchmark, copied or edited.

Three-word runs of the test items are the seeds. How often each occurs in the collection is counted first, and
each stretch of an item keeps its rarest run, so that any eight words copied without an edit contain a seed while common phrases
match little. Where a document has a seed, the words around it are aligned with the item by Smith-Waterman,
which tolerates changed, inserted and dropped words; the score is the share of the best possible one.

Items are taken in blocks of bounded size, and each block meets every document where it lies: no text is
shuffled, and a passage that many documents share costs each of them the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.words import Words, gram_hashes, pieces, split_words

SEED_WORDS = 3
STRETCH_WORDS = 8
MIN_SCORE = 0.5
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1


class Items(NamedTuple):
    """Test items of one block: ids, word hashes with each item's first place, and seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def item_runs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the items, and hash and first word of each three-word run."""
    words = split_words(texts, fold_case=True)
    return words, *gram_hashes(words, SEED_WORDS)


def run_counts(runs: np.ndarray, texts: pa.Array) -> np.ndarray:
    """How often each of the sorted `runs` occurs in the texts."""
    hashes, _ = gram_hashes(split_words(texts, fold_case=True), SEED_WORDS)
    at = np.minimum(np.searchsorted(runs, hashes), len(runs) - 1)
    return np.bincount(at[runs[at] == hashes], minlength=len(runs))


def choose_seeds(ids: np.ndarray, texts: pa.Array, runs: np.ndarray, counts: np.ndarray) -> Items:
    """Keep each stretch's rarest run: the smallest count, then the smallest hash."""
    words, hashes, at = item_runs(texts)
    order = np.lexsort((hashes, counts[np.searchsorted(runs, hashes)]))
    rank = np.empty(len(hashes), np.int64)
    rank[order] = np.arange(len(hashes))
    chosen = np.zeros(len(hashes), bool)
    row = words.row[at]
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        width = min(STRETCH_WORDS - SEED_WORDS + 1, end - begin)
        if width:
            windows = np.lib.stride_tricks.sliding_window_view(rank[begin:end], width)
            chosen[begin + np.arange(len(windows)) + windows.argmin(axis=1)] = True
    kept = np.flatnonzero(chosen)
    kept = kept[np.argsort(hashes[kept], kind="stable")]
    return Items(ids, words.hashes, words.first, hashes[kept], row[kept], at[kept] - words.first[row[kept]])


def align(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs of word rows, padded with 0 and 1, and the region word where each best alignment ends."""
    steps = np.arange(regions.shape[1], dtype=np.int32) * -GAP
    scores = np.zeros((len(regions), regions.shape[1] + 1), np.int32)
    best, ends = np.zeros(len(regions), np.int32), np.zeros(len(regions), np.int64)
    for column in range(items.shape[1]):
        matched = np.where(items[:, column : column + 1] == regions, np.int32(MATCH), np.int32(MISMATCH))
        row = np.maximum(np.maximum(scores[:, :-1] + matched, scores[:, 1:] + GAP), 0)
        scores[:, 1:] = np.maximum.accumulate(row + steps, axis=1) - steps
        last = scores[:, 1:].argmax(axis=1)
        top = scores[np.arange(len(scores)), last + 1]
        ends = np.where(top > best, last, ends)
        best = np.maximum(best, top)
    return best, ends


def find_passages(items: Items, texts: pa.Array, min_score: float) -> tuple[np.ndarray, ...]:
    """Text, item, score and last word of each aligned passage that scores `min_score` or more; one for each text and item."""
    words = split_words(texts, fold_case=True)
    hashes, at = gram_hashes(words, SEED_WORDS)
    low = np.searchsorted(items.seeds, hashes)
    hit = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == hashes)
    low = low[hit]
    counts = np.searchsorted(items.seeds, hashes[hit], "right") - low
    seed = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    place, item = np.repeat(at[hit], counts), items.seed_item[seed]
    row = words.row[place]
    length = np.diff(items.first)
    slack = np.maximum(length[item] // 4, STRETCH_WORDS)
    shift = (place - words.first[row] - items.seed_at[seed]) // slack
    keys = np.unique(np.stack([row, item, shift]), axis=1) if len(row) else np.zeros((3, 0), np.int64)
    row, item, shift = keys
    slack = np.maximum(length[item] // 4, STRETCH_WORDS)
    begin = words.first[row] + np.maximum((shift - 1) * slack, 0)
    end = np.minimum(words.first[row] + (shift + 2) * slack + length[item], words.first[row + 1])
    score, last = np.zeros(len(row)), np.zeros(len(row), np.int64)
    sizes = np.frexp(length[item].astype(float))[1] if len(row) else np.zeros(0, int)
    for size in np.unique(sizes):
        group = np.flatnonzero(sizes == size)
        for part in np.array_split(group, len(group) * (1 << int(size)) // 2_000_000 + 1):
            own = _padded(items.words, items.first[item[part]], items.first[item[part] + 1], 0)
            found, ends = align(own, _padded(words.hashes, begin[part], end[part], 1))
            score[part] = found / (MATCH * length[item[part]])
            last[part] = begin[part] + ends - words.first[row[part]]
    order = np.lexsort((last, -score, item, row))
    order = order[score[order] >= min_score]
    new = np.ones(len(order), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (item[order][1:] != item[order][:-1])
    order = order[new]
    return row[order], item[order], score[order], last[order]


def _padded(values: np.ndarray, begin: np.ndarray, end: np.ndarray, pad: int) -> np.ndarray:
    place = begin[:, None] + np.arange((end - begin).max())
    return np.where(place < end[:, None], values[np.minimum(place, len(values) - 1)], np.uint64(pad))


def _block_passages(docs: DataFrame, ids: np.ndarray, texts: pa.Array, min_score: float) -> DataFrame:
    """Passages of one block of items in all documents."""
    runs = np.unique(item_runs(texts)[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(runs), np.int64)
        for batch in pieces(batches, "text"):
            total += run_counts(runs, batch.column(1))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["run", "count"])

    counts = np.zeros(len(runs), np.int64)
    if len(runs):
        for row in docs.mapInArrow(count, "run long, count long").groupBy("run").agg(F.sum("count").alias("count")).toLocalIterator():
            counts[row["run"]] = row["count"]
    items = choose_seeds(ids, texts, runs, counts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if len(items.seeds):
                row, item, score, last = find_passages(items, batch.column(1), min_score)
                columns = [batch.column(0).take(pa.array(row)), pa.array(items.ids[item]), pa.array(score), pa.array(last)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "score", "last_word"])

    return docs.mapInArrow(search, "doc_id long, item_id long, score double, last_word long")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Find documents that hold a copy of a test item, whole or in large part, with or without edits.

    `docs` needs `doc_id` and `text`, `benchmark` needs `item_id` and `text` (ids are integers); other columns are ignored. Returns one row
    per input row of `docs` and item that align: `doc_id`, `item_id`, `score` (1 for an exact copy) and `last_word`, the
    place of the passage's last word in the text, from 0. Documents without such a passage have no row. Null and
    empty texts match nothing, and so do items under three words. Empty tables give an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tests = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = part["item_id"].fill_null(-1).to_numpy().astype(np.int64)
        found.append(_block_passages(texts, ids, pa.array(part["text"].to_pylist(), pa.string()), min_score))
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of `documents` that hold passages of `benchmark`, with the items."""
    return benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
