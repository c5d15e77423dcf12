"""Passages that several documents share, from a sparse suffix array over the whole collection.

Only suffixes at content-selected places are kept: every run of `length` words has one, where its smallest five-word
hash stands, so equal passages keep equal suffixes. Suffixes whose first five words no other document has are dropped. The
rest are sorted by their words, and each is compared with its neighbours from other documents: the match is
extended right along the suffix and left through the words before it. Long repeats are found at
several places, and their matches join into one passage.

Where more suffixes begin with the same five words than are compared, the best match may stand further away, as its
common words can lie before the place. There every run of `length` words around the place is looked up by its hash instead,
so no passage is missed, however common the words at its place are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.context import cut_lineage, read_table
from tablelab.llm.repeated_passages import SEED_WORDS, gram_hashes_at, run_seeds
from tablelab.llm.words import gram_hashes, mix, pieces, split_words

LENGTH = 50
NEIGHBOURS = 3

_FOUND = pa.schema([("doc", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("other", pa.int64())])
_FOUND_DDL = "doc long, begin int, end int, other long"


def _suffix_places(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column(1))
            at = np.unique(run_seeds(words, length)[1])
            row = words.row[at]
            columns = [pa.array(gram_hashes_at(words, at).view(np.int64)), batch.column(0).take(pa.array(row)), pa.array((at - words.first[row]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["start", "doc", "at"])

    return run


def _suffixes(length: int):
    """Each listed suffix as bytes: 32-bit hashes of the `length` words from its place on, then of those before it, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.concatenate([np.arange(length), -np.arange(1, length + 1)])
        for batch in pieces(batches, "text"):
            words = split_words(batch.column(1))
            listed = batch.column(2)
            row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            at = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            place = (words.first[row] + at)[:, None] + steps
            inside = (place >= words.first[row][:, None]) & (place < words.first[row + 1][:, None])
            codes = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            keys = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], np.uint32(0)).astype(">u4")
            offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * (8 * length)).buffers()[1]
            suffix = pa.Array.from_buffers(pa.binary(), len(keys), [None, offsets, pa.py_buffer(keys.tobytes())])
            yield pa.RecordBatch.from_arrays([suffix, batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32))], names=["suffix", "doc", "at"])

    return run


def _runs(length: int):
    """Each run of `length` words around the places in the last column, with two hashes of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column(1))
            starts, seeds = run_seeds(words, length)
            listed = batch.column(3)
            row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            chosen = np.zeros(len(words.row) + 1, bool)
            chosen[words.first[row] + listed.flatten().to_numpy(zero_copy_only=False)] = True
            wanted = starts[chosen[seeds]]
            one, at = gram_hashes(words, length)
            two, _ = gram_hashes(words._replace(hashes=mix(words.hashes)), length)
            place, row = np.searchsorted(at, wanted), words.row[wanted]
            columns = [pa.array(one[place].view(np.int64)), pa.array(two[place].view(np.int64)), batch.column(0).take(pa.array(row))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array((wanted - words.first[row]).astype(np.int32))], names=["one", "two", "doc", "begin"])

    return run


def _common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many leading words two arrays of rows share; 0 marks the end of a text."""
    differ = (one != two) | (one == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def _compare(length: int):
    """Matches of sorted suffixes with their neighbours from other documents."""

    def matches(keys: np.ndarray, doc: np.ndarray, at: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
        right = _common(keys[one, :length], keys[two, :length])
        left = _common(keys[one, length:], keys[two, length:])
        long = (right + left >= length) & (doc[one] != doc[two])
        one, two, right, left = one[long], two[long], right[long], left[long]
        return doc[one], at[one] - left, at[one] + right, doc[two]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            rows = rows.combine_chunks()
            keys = np.frombuffer(b"".join(rows["suffix"].to_pylist()), ">u4").astype(np.uint32).reshape(len(rows), 2 * length)
            doc, at = rows["doc"].to_numpy(), rows["at"].to_numpy()
            change = np.flatnonzero(doc[1:] != doc[:-1]) + 1
            bounds = np.concatenate([[0], change, [len(doc)]])
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            found = []
            for step in range(1, NEIGHBOURS + 1):
                after = np.flatnonzero(group + step < len(bounds) - 1)
                before = np.flatnonzero(group >= step)
                found.append(matches(keys, doc, at, after, bounds[group[after] + step]))
                found.append(matches(keys, doc, at, before, bounds[group[before] - step + 1] - 1))
            columns = [np.concatenate(parts) for parts in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), *(pa.array(x.astype(np.int32)) for x in columns[1:3]), pa.array(columns[3])],
                schema=_FOUND,
            )
            held = rows.slice(int(bounds[max(len(bounds) - 1 - NEIGHBOURS, 0)]))

    return run


def shared_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Find passages of `length` words or more that stand in two or more documents.

    `docs` needs `doc_id` (integer) and `text`; other columns are ignored. Returns one row per passage: `doc_id`, the places `begin` and
    `end` of its first word and after its last word (from 0), and `other_id`, the smallest id among documents it was matched
    with. A document without a shared passage has no row, nor has a null or short text. Repeats inside one text do not
    count. Rows that repeat an id are one document with the smallest of their texts; rows without an id are left out. An empty
    table gives an empty result.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    texts = rows.groupBy("doc").agg(F.min("text").alias("text"))
    every, places = (table.mapInArrow(_suffix_places(length), "start long, doc long, at int") for table in (rows, texts))
    counted = every.groupBy("start").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("suffixes"))
    starts = cut_lineage(counted.where("low < high").select("start", (F.col("suffixes") > NEIGHBOURS + 1).alias("crowded")))
    few, many = (F.collect_list(F.when(F.col("crowded") == crowded, F.col("at"))) for crowded in (False, True))
    marked = texts.join(places.join(starts, "start").groupBy("doc").agg(few.alias("few"), many.alias("many")), "doc").select("doc", "text", "few", "many")

    # Suffixes with the same first words go to one task, which has all their neighbours.
    suffixes = marked.mapInArrow(_suffixes(length), "suffix binary, doc long, at int")
    sorted_ = suffixes.repartitionByRange(F.substring("suffix", 1, 4 * SEED_WORDS)).sortWithinPartitions("suffix", "doc", "at")
    near = sorted_.mapInArrow(_compare(length), _FOUND_DDL)

    runs = marked.mapInArrow(_runs(length), "one long, two long, doc long, begin int")
    shared = runs.groupBy("one", "two").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    other = F.when(F.col("doc") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    far = runs.join(shared, ["one", "two"]).select("doc", "begin", (F.col("begin") + length).alias("end"), other.alias("other"))

    ordered = Window.partitionBy("doc").orderBy("begin", "end", "other")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    parts = near.union(far).withColumn("new", F.coalesce((F.col("begin") > reached).cast("int"), F.lit(1))).withColumn("passage", F.sum("new").over(ordered))
    return (
        parts.groupBy("doc", "passage")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("other").alias("other_id"))
        .select(F.col("doc").alias("doc_id"), "begin", "end", "other_id")
    )


def documents_with_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that texts of `documents` share."""
    return shared_passages(read_table(spark, base_dir, "documents"))
