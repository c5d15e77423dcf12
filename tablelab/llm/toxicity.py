"""Toxicity scores from the nearest labelled examples by TF-IDF cosine, found with a block-max index.

The vector of a text holds all its words that any example has, weighted by how rare they are in the whole collection and
by how far toxic texts prevail among the examples with the word. No word is left out, so a rare insult counts as soon as one
example has it. Examples with equal vectors are one entry of the index with a share of toxic votes, so ties cannot favour
a label. Each word has a list of the entries that hold it. Entries lie in blocks, and words with long lists also have their largest
weight in each block: with what the short lists add up to, these bound the cosine to anything in a block. Only blocks
that can hold one of the nearest entries are worked out in full, so the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.held_out import held_out
from tablelab.llm.words import mix, pieces, split_words

TOXIC_EXAMPLES = 3000
CLEAN_EXAMPLES = 15000
NEIGHBOURS = 15
BLOCK_ENTRIES = 32
COMMON_SHARE = 1 / 16
GROUP_TEXTS = 256
LEAST_WEIGHT = 0.02
USUAL_VOTES = 2.0
TOXIC_FROM = 0.3

#: Everything in ASCII but letters separates terms.
_BREAKS = bytes(code for code in range(128) if not chr(code).isalpha())


class Vectors(NamedTuple):
    """Sparse vectors, one value after another: the text's row in rising order, the term's place among the index terms, and the value."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray


class ExampleIndex(NamedTuple):
    """Sorted hashes of the terms and their weights, each term's list of entries and values, and each entry's toxic and total votes
    and an example's id; `share` is the toxic share of all labels."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    entries: np.ndarray
    values: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    examples: np.ndarray
    share: float


class CommonTerms(NamedTuple):
    """Terms with long lists as a table (term, entry) with each block's largest values; `place` is a term's row in it, or -1."""

    place: np.ndarray
    table: np.ndarray
    largest: np.ndarray


def term_counts(hashes: np.ndarray, texts: pa.Array) -> Vectors:
    """How often each text has each of the terms, given as sorted hashes."""
    words = split_words(texts, fold_case=True, breaks=_BREAKS)
    if not len(hashes) or not len(words.row):
        return Vectors(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
    hit = hashes[at] == words.hashes
    pairs, counts = np.unique(words.row[hit] * np.int64(len(hashes)) + at[hit], return_counts=True)
    return Vectors(*np.divmod(pairs, len(hashes)), counts)


def unit_vectors(counts: Vectors, weights: np.ndarray, texts: int) -> Vectors:
    """TF-IDF vectors of length 1."""
    values = np.log1p(counts.value) * weights[counts.term]
    lengths = np.sqrt(np.bincount(counts.row, values**2, texts))
    return counts._replace(value=(values / lengths[counts.row]).astype(np.float32))


def common_terms(index: ExampleIndex) -> CommonTerms:
    """Spread the lists of terms that more than `COMMON_SHARE` of the entries hold.

    A text meets every row of the table but only the lists of its own terms, so a row pays off only for a term that many entries hold.
    """
    sizes = np.diff(index.starts)
    common = np.flatnonzero(sizes > len(index.votes) * COMMON_SHARE)
    place = np.full(len(sizes), -1)
    place[common] = np.arange(len(common))
    table = np.zeros((len(common), len(index.votes)), np.float32)
    listed = np.repeat(place, sizes)
    table[listed[listed >= 0], index.entries[listed >= 0]] = index.values[listed >= 0]
    return CommonTerms(place, table, np.maximum.reduceat(table, np.arange(0, len(index.votes), BLOCK_ENTRIES), axis=1))


def add_short_lists(index: ExampleIndex, vectors: Vectors, texts: int) -> np.ndarray:
    """What the given terms add to the cosine of each text and entry, one text at a time so that little memory is needed."""
    cosines = np.zeros((texts, len(index.votes)), np.float32)
    begins, lengths = index.starts[vectors.term], np.diff(index.starts)[vectors.term]
    cuts = np.searchsorted(vectors.row, np.arange(texts + 1)).tolist()
    for row, own in enumerate(map(slice, cuts, cuts[1:])):
        sizes = lengths[own]
        listed = np.arange(sizes.sum()) + np.repeat(begins[own] - np.cumsum(sizes) + sizes, sizes)
        added = np.repeat(vectors.value[own], sizes) * index.values[listed]
        cosines[row] = np.bincount(index.entries[listed], added, len(index.votes))
    return cosines


def block_floor(cosines: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest cosine in each block, and for each text a value that at least `count` entries reach: 0 with fewer blocks."""
    largest = np.maximum.reduceat(cosines, np.arange(0, cosines.shape[1], BLOCK_ENTRIES), axis=1)
    if largest.shape[1] < count:
        return largest, np.zeros(len(cosines), np.float32)
    return largest, np.partition(largest, -count, axis=1)[:, -count]


def nearest(index: ExampleIndex, common: CommonTerms, vectors: Vectors, texts: int, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Cosines and entries of the `count` nearest entries of each text, nearest first; entry -1 where there are fewer.

    Of equally near entries the first in the index come first.
    """
    size = len(index.votes)
    count = min(count, size)
    place = common.place[vectors.term]
    cosines = add_short_lists(index, Vectors(*(part[place < 0] for part in vectors)), texts)

    # What the short lists add up to is never more than the cosine, so their floor holds for the neighbours too.
    largest, floor = block_floor(cosines, count)
    dense = np.zeros((texts, len(common.table)), np.float32)
    dense[vectors.row[place >= 0], place[place >= 0]] = vectors.value[place >= 0]
    open_ = (dense @ common.largest + largest) * 1.0001 >= floor[:, None]
    for block in np.flatnonzero(open_.any(axis=0)).tolist():
        rows, inside = np.flatnonzero(open_[:, block]), slice(block * BLOCK_ENTRIES, (block + 1) * BLOCK_ENTRIES)
        cosines[rows, inside] += dense[rows] @ common.table[:, inside]

    _, floor = block_floor(cosines, count)
    row, entry = np.divmod(np.flatnonzero((cosines >= floor[:, None]) & (cosines > 0)), size)
    order = np.lexsort((entry, -cosines[row, entry], row))
    row, entry = row[order], entry[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, entry, rank = (part[rank < count] for part in (row, entry, rank))
    found, entries = np.zeros((texts, count), np.float32), np.full((texts, count), -1)
    found[row, rank], entries[row, rank] = cosines[row, entry], entry
    return found, entries


def vote(index: ExampleIndex, cosines: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Share of toxic votes, each weighted by closeness, with `USUAL_VOTES` more at the share of all labels."""
    close = np.where(entries >= 0, cosines / (1.1 - cosines), 0) ** 2
    toxic = (close * index.toxic[entries]).sum(axis=1) + index.share * USUAL_VOTES
    return toxic / ((close * index.votes[entries]).sum(axis=1) + USUAL_VOTES)


def _document_frequencies(hashes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes), np.int64)
        for batch in pieces(batches, "text"):
            total += np.bincount(term_counts(hashes, batch.column(0)).term, minlength=len(hashes))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "documents"])

    return run


def _score(index: ExampleIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = common_terms(index) if len(index.votes) else None
        for piece in pieces(batches, "text"):
            for begin in range(0, piece.num_rows, GROUP_TEXTS):
                batch = piece.slice(begin, GROUP_TEXTS)
                scores = np.full(batch.num_rows, index.share)
                evidence: list[list[int]] = [[] for _ in scores]
                if common:
                    vectors = unit_vectors(term_counts(index.hashes, batch.column(1)), index.weights, batch.num_rows)
                    cosines, entries = nearest(index, common, vectors, batch.num_rows)
                    scores = vote(index, cosines, entries)
                    evidence = [index.examples[found[found >= 0]].tolist() for found in entries[:, :3]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.clip(scores, 0, 1), pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                    names=["doc_id", "score", "evidence"],
                )

    return run


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each example's distinct terms and how often it has them."""
    for batch in pieces(batches, "text"):
        hashes = np.unique(split_words(batch.column(2), fold_case=True, breaks=_BREAKS).hashes)
        counts = term_counts(hashes, batch.column(2))
        offsets = pa.array(np.searchsorted(counts.row, np.arange(batch.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (hashes[counts.term].view(np.int64), counts.value.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=["doc_id", "toxic", "terms", "counts"])


def fit_examples(
    docs: DataFrame, labels: DataFrame, toxic_examples: int = TOXIC_EXAMPLES, clean_examples: int = CLEAN_EXAMPLES
) -> ExampleIndex:
    """Build the index from at most `toxic_examples` and `clean_examples` rows of `labels` (doc_id, toxic 1 or 0).

    Examples are chosen by a hash of `doc_id`, and votes are weighted back to the labels' true shares. Term weights come
    from all of `docs`. Rows with a null label or text are left out; without any, every score is 0.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ticket = [F.xxhash64("doc_id"), F.col("doc_id")]
    clean, toxic = (
        usable.where(F.col("toxic") == label).orderBy(*ticket).limit(size) for label, size in enumerate((clean_examples, toxic_examples))
    )
    sizes = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    examples = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(clean.union(toxic)), "doc_id")
    sample = (
        examples.select(F.col("doc_id").cast("long"), "toxic", F.col("text").cast("string"))
        .mapInArrow(_example_terms, "doc_id long, toxic int, terms array<long>, counts array<int>")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    labelled = sample["toxic"].to_numpy()
    held = np.maximum(np.bincount(labelled, minlength=2), 1)
    votes = np.array([sizes.get(label, 0) / held[label] for label in (0, 1)])[labelled]
    lists = sample["terms"].combine_chunks()
    hashes, term = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    row = np.repeat(np.arange(len(sample)), lists.value_lengths().to_numpy())
    counts = Vectors(row, term, sample["counts"].combine_chunks().flatten().to_numpy())

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_document_frequencies(hashes), "term long, documents long")
    totals = found.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    frequency = np.ones(len(hashes))
    frequency[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return _indexed(hashes, np.log1p(docs.count() / frequency), counts, labelled * votes, votes, sample["doc_id"].to_numpy())


def _indexed(hashes: np.ndarray, rarity: np.ndarray, counts: Vectors, toxic: np.ndarray, votes: np.ndarray, examples: np.ndarray) -> ExampleIndex:
    share = float(toxic.sum() / max(votes.sum(), 1e-9))
    yes, every = (np.bincount(counts.term, own[counts.row], len(hashes)) for own in (toxic, votes))
    # Two more texts with the usual share keep words of few examples from counting as certain.
    excess = np.maximum((yes + 2 * share) / (every + 2) - share, 0) / max(1 - share, 1e-9)
    weights = (rarity * (excess**3 + LEAST_WEIGHT)).astype(np.float32)
    vectors = unit_vectors(counts, weights, len(votes))

    codes = np.zeros(len(votes), np.uint64)
    np.add.at(codes, counts.row, mix(hashes[counts.term] ^ mix(counts.value.astype(np.uint64))))
    heaviest = np.zeros(len(votes), np.int64)
    rising = np.argsort(vectors.value, kind="stable")
    heaviest[vectors.row[rising]] = vectors.term[rising]
    _, first, which = np.unique(codes, return_index=True, return_inverse=True)
    # Entries with the same heaviest term share blocks, which keeps a block's bound close to its best cosine.
    order = np.lexsort((first, heaviest[first]))
    entry = np.full(len(votes), -1)
    entry[first[order]] = np.arange(len(order))
    sums = [np.bincount(which, own, len(first))[order] for own in (toxic, votes)]
    kept = entry[vectors.row] >= 0
    term, listed, values = vectors.term[kept], entry[vectors.row[kept]].astype(np.int32), vectors.value[kept]
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(len(hashes) + 1))
    return ExampleIndex(hashes, weights, starts, listed[by_term], values[by_term], *sums, examples[first][order], share)


def score_toxicity(index: ExampleIndex, docs: DataFrame) -> DataFrame:
    """Score every whole text of `docs` (`doc_id` integer, `text`; other columns are ignored) from 0 to 1.

    Returns one row per input row: `doc_id`, `score` and `evidence`, the ids of up to three nearest examples. Null and empty
    texts, and texts without any word of an example, get the toxic share of all labels. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_score(index), "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every text of `documents`, learnt from the labels outside the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(fit_examples(docs, labels), docs)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )
