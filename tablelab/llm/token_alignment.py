"""How the tokens of two tokenizers lie on the same texts, and how usual each link between them is.

The byte-level vocabulary (A) reads a text with a space before it, and the piece model (B) reads the text, before which it
puts that space itself, so both spell the same bytes. A token of A and a token of B are linked where their bytes overlap.
Places where tokens of both end cut the text into groups, the smallest stretches that both spell with whole tokens.

Groups are found by pointer jumping over all tokens of a block of texts at once: every token points to the token of the
other side that overlaps it and reaches farthest right, the last A token of a group to itself. Replacing every pointer by
its target's pointer doubles the distance that it covers, until all point to their group's last token.

A link's count is the number of documents, of all, that hold it. Each block keeps its different links once with their
number of documents, so only those are shuffled and counted, and the counts return to the block rather than to each token.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.llm.byte_pairs import SPLIT
from tablelab.llm.words import pieces

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20
SIDE = 1 << 32


class Vocabularies(NamedTuple):
    """The bytes of each byte-level token by id, ids being merge ranks, and the piece model's file."""

    tokens: list[bytes]
    model: bytes


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the other 68 for the letters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(value): value for value in shown} | {chr(256 + at): value for at, value in enumerate(hidden)}


def load_vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    """Read a byte-level BPE vocabulary in JSON, without its special tokens, and a SentencePiece model."""
    with open(byte_path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["id"] for token in described["added_tokens"]}
    letters = byte_letters()
    entries = sorted((at, entry) for entry, at in described["model"]["vocab"].items() if at not in special)
    if [at for at, _ in entries] != list(range(len(entries))):
        raise ValueError(f"{byte_path}: ids have gaps")
    with open(piece_path, "rb") as file:
        return Vocabularies([bytes(letters[letter] for letter in entry) for _, entry in entries], file.read())


class Tokenizers:
    """Both tokenizers, and for each the bytes of its tokens."""

    def __init__(self, vocabularies: Vocabularies):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = {token: at for at, token in enumerate(vocabularies.tokens)}
        self.bytes = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=vocabularies.model)
        self.sizes_a = np.array([len(token) for token in vocabularies.tokens])
        count = self.pieces.vocab_size()
        spelled = [self.pieces.id_to_piece(at) for at in range(count)]
        self.spelled = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(at) else piece.replace("▁", " ").encode() for at, piece in enumerate(spelled)
        ]
        self.sizes_b = np.array([len(piece) for piece in self.spelled])
        decimals = [str(at) for at in range(max(len(ranks), count))]
        self.marked = {mark: np.array([mark + number for number in decimals], object) for mark in ",|;"}

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text on both sides; none if it is null or empty, or if the sides spell different bytes."""
        if text:
            b = self.pieces.encode(text)
            if b"".join(map(self.spelled.__getitem__, b)) == b" " + text.encode():
                return self.bytes.encode_to_numpy(" " + text).astype(np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


class Alignment(NamedTuple):
    """Tokens of a block of texts on both sides: the last A token of each one's group, and the links as places of tokens."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Groups and links of two rows of tokens that spell the same bytes, from the tokens' sizes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    last_b = np.searchsorted(ends_b, ends_a)
    first_b = np.searchsorted(ends_b, ends_a - sizes_a, "right")
    count = len(ends_a)
    further = ends_b[last_b] > ends_a if count else np.zeros(0, bool)
    target = np.concatenate([np.where(further, count + last_b, np.arange(count)), np.searchsorted(ends_a, ends_b)])
    while True:
        jumped = target[target]
        if np.array_equal(jumped, target):
            break
        target = jumped
    links = last_b - first_b + 1
    link_a = np.repeat(np.arange(count), links)
    link_b = np.arange(len(link_a)) + np.repeat(first_b - np.cumsum(links) + links, links)
    return Alignment(target[:count], target[count:], link_a, link_b)


def _group_texts(tools: Tokenizers, a: np.ndarray, b: np.ndarray, found: Alignment, cuts: list[int]) -> list[str]:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`. `cuts` are the places, in both rows together, where texts begin."""
    keys = np.concatenate([found.group_a * 2, found.group_b * 2 + 1])
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], np.concatenate([a, b])[order]
    new = np.diff(keys, prepend=-1) != 0
    marked = tools.marked[","][ids]
    for side, mark in ((0, ";"), (1, "|")):
        first = new & (keys % 2 == side)
        marked[first] = tools.marked[mark][ids[first]]
    return ["".join(marked[begin:end])[1:] for begin, end in pairwise(cuts)]


DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"


def _blocks(vocabularies: Broadcast, digest: bool):
    """Turn (doc_id, text) into one row per text with its links, as numbers of the block, and one row per different link of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Tokenizers(vocabularies.value)
        block = TaskContext.get().partitionId() * SIDE
        for batch in pieces(batches, "text", BLOCK_BYTES):
            coded = [tools.encode(text) for text in batch.column(1).to_pylist()]
            a, b = (np.concatenate(side) for side in zip(*coded, strict=True))
            begins_a, begins_b = (np.cumsum([0, *map(len, side)]) for side in zip(*coded, strict=True))
            found = align(tools.sizes_a[a], tools.sizes_b[b])
            groups = _group_texts(tools, a, b, found, (begins_a + begins_b).tolist())
            if digest:
                groups = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]
            last = np.concatenate([[0], np.cumsum(found.group_a == np.arange(len(a)))])
            links = np.searchsorted(found.link_a, begins_a)
            codes, pairs = pd.factorize(a[found.link_a] * SIDE + b[found.link_b])
            rows = np.repeat(np.arange(len(coded)), np.diff(links))
            held = np.bincount(pd.unique(rows * len(pairs) + codes) % max(len(pairs), 1), minlength=len(pairs))
            counts = [np.diff(begins_a), np.diff(begins_b), np.diff(last[begins_a]), np.diff(links)]
            own = pa.ListArray.from_arrays(pa.array(links.astype(np.int32)), pa.array(codes.astype(np.int32)))
            blocks = pa.array(np.full(len(coded), block))
            empty = [pa.nulls(len(coded), pa.int64())] * 2 + [pa.nulls(len(coded), pa.int32())]
            names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pair", "docs", "code"]
            documents = [blocks, batch.column(0), *map(pa.array, counts), pa.array(groups, pa.string()), own, *empty]
            yield pa.RecordBatch.from_arrays(documents, names=names)
            kinds = [column.type for column in documents[1:8]]
            for begin in range(0, len(pairs), 50_000):
                part = np.arange(begin, min(begin + 50_000, len(pairs)))
                described = [pa.array(pairs[part]), pa.array(held[part]), pa.array(part.astype(np.int32))]
                nulls = [pa.nulls(len(part), kind) for kind in kinds]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block)), *nulls, *described], names=names)
            block += 1

    return run


def _scored(documents: pa.Table, counted: pa.Table) -> pa.Table:
    """Sum up a block's links per document. `counted` has the count of each link's number, and whether it is its A token's highest."""
    counts, best = np.zeros(counted.num_rows, np.int64), np.zeros(counted.num_rows, np.int64)
    code = counted["code"].to_numpy()
    counts[code], best[code] = counted["count"].to_numpy(), counted["best"].to_numpy()
    links = documents["links"].combine_chunks()
    codes = links.flatten().to_numpy()
    ends = np.cumsum([0, *links.value_lengths().to_pylist()])
    sums = {"n_best": best, "count_sum": counts}
    result = documents.drop_columns(["block", "links"])
    for name, values in sums.items():
        result = result.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends])))
    return result


def align_documents(docs: DataFrame, vocabularies: Vocabularies, digest: bool = False) -> DataFrame:
    """Align the tokens of every text; one row per row of `docs`, which needs `doc_id` and `text`.

    `n_a` and `n_b` count the tokens, `n_groups` the groups and `n_links` the links. `groups` lists the ids of each group
    in order as `a1,a2|b1;a3|b2,b3`, or with `digest` the SHA-256 of that list. `n_best` counts links that no other link of
    their A id exceeds in documents, and `count_sum` adds up the documents of all links. A text that is null or empty, or
    that the sides spell differently, has no tokens: zeros and empty `groups`. Repeated rows each count as a document. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, doc_id {kind}, {DOCUMENT}, links array<int>, pair bigint, docs bigint, code int"
    path = scratch_path(spark, "aligned-tokens")
    rows.mapInArrow(_blocks(spark.sparkContext.broadcast(vocabularies), digest), schema).write.parquet(path)
    pairs = spark.read.parquet(path).where("pair is not null").select("block", "code", "pair", "docs")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    # One row for each A id, so its size is bounded by the vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    counted = pairs.join(known, "pair").select("block", "code", "count", "best")
    documents = spark.read.parquet(path).where("pair is null").drop("pair", "docs", "code")
    together = documents.groupBy("block").cogroup(counted.groupBy("block"))
    return together.applyInArrow(_scored, f"doc_id {kind}, {DOCUMENT}, n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens, groups and links of every text of `documents` under the two vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = load_vocabularies(os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    found = align_documents(read_table(spark, base_dir, "documents"), vocabularies, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
