"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A text is cut into words by the vocabulary's split pattern. The words that a task has not met before are laid end to end
as bytes, and an index keeps, for each rank, the places whose pair of neighbours merges into the token of that rank. The
ranks are then replayed from the lowest up: each is applied to its places in all words, from left to right, and only the
two pairs beside a merged place enter the index anew. So a merge costs as much as it changes, however long a word is.

A task keeps the tokens of the words it has met, up to `KEPT_CHARACTERS` in all, for the texts that follow. The tokens spell the text's bytes, so
decoding returns them exactly.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.words import pieces

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 4 << 20
KEPT_CHARACTERS = 4_000_000
SHIFT = 32
BORDER = -1
NEVER = 1 << 31


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, each at the place of its rank, which is its id. The ranks have no gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks have gaps")
    return [token for _, token in ranked]


class BytePairs:
    """A vocabulary of byte-level tokens that encodes texts and decodes ids."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        self.tokens = tokens
        self.split = regex.compile(split)
        self.ids = ids = {token: at for at, token in enumerate(tokens)}
        self.merges = {
            left << SHIFT | right: at
            for token, at in ids.items()
            for cut in range(1, len(token))
            if (left := ids.get(token[:cut])) is not None and (right := ids.get(token[cut:])) is not None
        }
        single = [ids[bytes([value])] for value in range(256)]
        self.single = np.array([*single, BORDER])
        self.first_ranks = np.array([[self.merges.get(a << SHIFT | b, NEVER) for b in [*single, BORDER]] for a in [*single, BORDER]])
        self._forget()

    def _forget(self) -> None:
        """Start with no known words; a known word's tokens lie in `spelled`, between its place in `begins` and the next."""
        self.known: dict[str, int] = {}
        self.spelled, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.kept = 0

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after another, and how many each has."""
        values = np.full(sum(map(len, words)) + len(words), 256)
        borders = np.cumsum([len(word) + 1 for word in words]) - 1
        inside = np.ones(len(values), bool)
        inside[borders] = False
        values[inside] = np.frombuffer(b"".join(words), np.uint8)
        firsts = self.first_ranks[values[:-1], values[1:]]
        order = np.argsort(firsts, kind="stable")[: np.count_nonzero(firsts < NEVER)]
        cuts = np.flatnonzero(np.diff(firsts[order], prepend=-1))
        places = {int(firsts[own[0]]): own.tolist() for own in np.split(order, cuts[1:]) if len(own)}
        symbols = self.single[values].tolist()
        ranks = [*firsts.tolist(), NEVER]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        merges = self.merges
        agenda = list(places)
        heapq.heapify(agenda)
        while agenda:
            rank = heapq.heappop(agenda)
            todo = places.pop(rank)
            todo.sort()
            for done, at in enumerate(todo, 1):
                if ranks[at] != rank:
                    continue
                middle = after[at]
                end = after[at] = after[middle]
                before[end] = at
                left = before[at]
                symbols[at], symbols[middle], ranks[middle] = rank, BORDER, NEVER
                # A border makes a key negative, which no merge has.
                ranks[at] = right_rank = merges.get(rank << SHIFT | symbols[end], NEVER)
                ranks[left] = left_rank = merges.get(symbols[left] << SHIFT | rank, NEVER)
                if right_rank < NEVER:
                    if right_rank in places:
                        places[right_rank].append(at)
                    else:
                        places[right_rank] = [at]
                        heapq.heappush(agenda, right_rank)
                if left_rank < NEVER:
                    if left_rank in places:
                        places[left_rank].append(left)
                    else:
                        places[left_rank] = [left]
                        heapq.heappush(agenda, left_rank)
                if (left_rank < rank or right_rank < rank) and done < len(todo):
                    # A merge of lower rank has become possible, which comes before the places left over.
                    places[rank] = todo[done:]
                    heapq.heappush(agenda, rank)
                    break
        found = np.array(symbols)
        kept = found >= 0
        return found[kept].astype(np.uint32), np.diff(np.cumsum(kept)[borders], prepend=0)

    def _learn(self, words: list[str]) -> None:
        """Add the tokens of new words; a word that is a token needs no merge."""
        spelled = [word.encode() for word in words]
        split = [(word, own) for word, own in zip(words, spelled, strict=True) if own not in self.ids]
        whole = [(word, self.ids[own]) for word, own in zip(words, spelled, strict=True) if own in self.ids]
        ids, counts = self.merge_words([own for _, own in split]) if split else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        self.known.update(zip([word for word, _ in split + whole], range(len(self.known), len(self.known) + len(words)), strict=True))
        self.spelled = np.concatenate([self.spelled, ids, np.array([at for _, at in whole], np.uint32)])
        sizes = np.concatenate([counts, np.ones(len(whole), np.int64)])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        self.kept += sum(map(len, words))

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as 32-bit integers, one text after another, and where each text's ids begin."""
        cut = [self.split.findall(text) for text in texts]
        if self.kept > KEPT_CHARACTERS:
            self._forget()
        self._learn(list(set(chain.from_iterable(cut)) - self.known.keys()))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
        sizes = self.begins[words + 1] - self.begins[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.spelled[np.arange(ends[-1]) + np.repeat(self.begins[words] - ends[:-1], sizes)]
        return ids, ends[np.cumsum([0, *map(len, cut)])]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids spell."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _coded(tokens: Broadcast, text: int, names: list[str]):
    """Append ids and decoded bytes to batches whose column at `text` is the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(tokens.value)
        for batch in pieces(batches, names[text], BATCH_BYTES):
            ids, begins = coder.encode(value or "" for value in batch.column(text).to_pylist())
            found = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.view(np.int32)))
            spelled = pa.array([coder.decode(ids[a:b].tolist()) for a, b in pairwise(begins.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, spelled], names=[*names, "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add `ids`, the token ids of `text`, and `decoded`, the bytes that they spell, to every row.

    Columns of these names are replaced, all others stay. A null text counts as empty and has no ids. Strings of special
    tokens inside a text are plain text. Repeated rows each get their ids. An empty table gives an empty result.
    """
    rows = docs.drop("ids", "decoded").withColumn("text", F.col("text").cast("string"))
    schema = rows.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("binary")}).schema
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    return rows.mapInArrow(_coded(shared, rows.columns.index("text"), rows.columns), schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn batches of (doc_id, text, ids, decoded) into the number of tokens and the SHA-256 of ids and decoded bytes."""
    for batch in batches:
        doc_id, _, ids, decoded = batch.columns
        ends, flat = ids.offsets.tolist(), ids.values.to_numpy().astype("<u4", copy=False)
        coded = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in pairwise(ends)]
        spelled = [hashlib.sha256(own.as_buffer()).hexdigest() for own in decoded]
        columns = [doc_id, ids.value_lengths().cast(pa.int64()), pa.array(coded, pa.string()), pa.array(spelled, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row of `documents`: the number of tokens, and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded bytes."""
    tokens = spark.sparkContext.broadcast(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    coded = _coded(tokens, 1, docs.columns)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.mapInArrow(lambda batches: _digests(coded(batches)), schema)
