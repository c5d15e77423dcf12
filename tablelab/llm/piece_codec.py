"""SentencePiece encoding with merge-dropout, and decoding, for BPE models with byte fallback.

A text is cut before each run of spaces, because no piece reaches from a letter over a space. Each stretch is
merged as the model prescribes: an agenda holds the neighbouring pairs that form a piece, and the best one is merged until
none is left. With dropout, a keyed hash of the document, the stretch and its place in the text, and the pair's place decides
whether a candidate is skipped, so a document always gets the same pieces under one seed, and other pieces under another.
Whatever is skipped, the pieces spell the text, so decoding returns it exactly.

Without dropout, equal stretches of a batch are merged once. The agendas of all stretches advance together, one merge each at a time, in array operations.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.words import SpanHasher, mix, pieces, text_buffer

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
BATCH_BYTES = 4 << 20
#: Characters of a stretch from which on an agenda of its own costs less than the shared one, whose cost a character grows with length.
LONG = 2048
GROUP = 50_000
NEVER = np.int64(1 << 62)
CELL_SHIFT = np.uint64(44)


class PieceModel(NamedTuple):
    """Piece hashes in order with their ids and merge ranks, where hashes with the same leading bits begin and how many
    there are at most, the ids of single bytes, and each id's bytes."""

    hashes: np.ndarray
    cells: np.ndarray
    depth: int
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file; a piece's space mark is kept as a plain space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    count = model.vocab_size()
    known, spelled, byte_ids = [], [], np.zeros(256, np.int32)
    for at in range(count):
        piece = model.id_to_piece(at)
        if model.is_byte(at):
            byte_ids[int(piece[3:5], 16)] = at
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(at) or model.is_unknown(at) or model.is_unused(at):
            spelled.append(b"")
        else:
            known.append(at)
            spelled.append(piece.replace("▁", " ").encode())
    offsets = np.concatenate([[0], np.cumsum([len(piece) for piece in spelled])])
    data = np.frombuffer(b"".join(spelled), np.uint8)
    ids = np.array(known)
    ranks = np.unique([-model.get_score(at) for at in known], return_inverse=True)[1]
    hashes = SpanHasher(data)(offsets[ids], offsets[ids + 1])
    order = np.argsort(hashes)
    cells = np.searchsorted(hashes[order] >> CELL_SHIFT, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
    depth = int(np.bincount((hashes >> CELL_SHIFT).astype(np.int64)).max())
    last = np.full(depth, 2**64 - 1, np.uint64)
    return PieceModel(np.append(hashes[order], last), cells, depth, ids[order].astype(np.int32), ranks[order], byte_ids, data, offsets)


def _find(model: PieceModel, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands among the pieces, or -1."""
    at = model.cells[hashes >> CELL_SHIFT]
    found = np.where(model.hashes[at] == hashes, at, -1)
    for step in range(1, model.depth):
        found = np.where(model.hashes[at + step] == hashes, at + step, found)
    return found


def merge_ranks(
    model: PieceModel, spans: SpanHasher, keys: np.ndarray, begin: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, dropout: float
) -> np.ndarray:
    """Rank of merging each pair of neighbours, or NEVER if they form no piece or the keyed hash skips them."""
    found = _find(model, spans(start, end))
    ranks = np.where(found >= 0, model.ranks[found], NEVER)
    if dropout:
        place = (start - begin) << 42 | (middle - begin) << 21 | (end - begin)
        ranks[mix(keys ^ mix(place.astype(np.uint64))) < np.uint64(dropout * 2.0**64)] = NEVER
    return ranks


def _merge_long(model: PieceModel, spans: SpanHasher, key: np.ndarray, begin: int, marks: np.ndarray, dropout: float) -> np.ndarray:
    """Where the pieces of one stretch begin, by an agenda in a heap. `marks` are its characters' places and its end."""
    after = np.arange(1, len(marks) + 1)
    before = np.arange(-1, len(marks) - 1)
    last = len(marks) - 1

    def candidates(left: np.ndarray) -> list[tuple[int, int, int, int]]:
        middle = after[left]
        left, middle = left[middle < last], middle[middle < last]
        ends = after[middle]
        ranks = merge_ranks(model, spans, key, begin, marks[left], marks[middle], marks[ends], dropout)
        return [row for row in zip(ranks.tolist(), left.tolist(), middle.tolist(), ends.tolist(), strict=True) if row[0] < NEVER]

    agenda = candidates(np.arange(last))
    heapq.heapify(agenda)
    alive = np.ones(len(marks), bool)
    while agenda:
        _, left, middle, end = heapq.heappop(agenda)
        if alive[left] and alive[middle] and after[left] == middle and after[middle] == end:
            alive[middle] = False
            after[left], before[end] = end, left
            for row in candidates(np.array([left] if before[left] < 0 else [before[left], left])):
                heapq.heappush(agenda, row)
    return marks[:-1][alive[:-1]]


def cut_stretches(
    model: PieceModel,
    data: np.ndarray,
    spans: SpanHasher,
    keys: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    dropout: float = 0.0,
    long: int = LONG,
) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of each stretch begin, and each one's stretch."""
    sizes = ends - begins
    owner = np.repeat(np.arange(len(begins)), sizes)
    place = np.arange(len(owner)) + np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    first = (data[place] & 0xC0) != 0x80
    start, owner = place[first], owner[first]
    counts = np.bincount(owner, minlength=len(begins))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for stretch in np.flatnonzero(counts > long).tolist():
        marks = np.append(start[owner == stretch], ends[stretch])
        cuts = _merge_long(model, spans, keys[stretch : stretch + 1], begins[stretch], marks, dropout)
        done.append((cuts, np.full(len(cuts), stretch)))
    short = counts[owner] <= long
    start, owner = start[short], owner[short]

    def ranked(at: np.ndarray) -> np.ndarray:
        """Merge ranks of the symbols at the given places with the symbols after them."""
        ranks = np.full(len(at), NEVER)
        paired = np.flatnonzero(at + 1 < len(start))
        paired = paired[owner[at[paired]] == owner[at[paired] + 1]]
        left = at[paired]
        mine = owner[left]
        further = np.minimum(left + 2, len(start) - 1)
        end = np.where((left + 2 < len(start)) & (owner[further] == mine), start[further], ends[mine])
        ranks[paired] = merge_ranks(model, spans, keys[mine], begins[mine], start[left], start[left + 1], end, dropout)
        return ranks

    ranks = ranked(np.arange(len(start)))
    while len(start):
        group = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        best = np.minimum.reduceat(np.where(ranks < NEVER, ranks << 32 | np.arange(len(start)), NEVER), group)
        open_ = best < NEVER
        live = np.repeat(open_, np.diff(np.append(group, len(start))))
        if not live.all():
            done.append((start[~live], owner[~live]))
        left = best[open_] & 0xFFFFFFFF
        live[left + 1] = False
        moved = np.cumsum(live) - 1
        changed = moved[left]
        start, owner, ranks = start[live], owner[live], ranks[live]
        if len(start):
            near = np.zeros(len(start) + 1, bool)
            near[changed] = near[changed - 1] = True
            near = np.flatnonzero(near[:-1])
            ranks[near] = ranked(near)
    cuts, owners = (np.concatenate(parts) if done else np.zeros(0, np.int64) for parts in (list(zip(*done, strict=True)) or [(), ()]))
    order = np.lexsort((cuts, owners))
    return cuts[order], owners[order]


def _spell(model: PieceModel, data: np.ndarray, spans: SpanHasher, cuts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the given spans and how many each has: one, or one for each byte of a character that is no piece."""
    found = _find(model, spans(cuts, ends))
    counts = np.where(found >= 0, 1, ends - cuts)
    firsts = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(firsts - cuts, counts)
    return np.where(np.repeat(found >= 0, counts), np.repeat(model.ids[found], counts), model.byte_ids[data[place]]), counts


def encode_texts(model: PieceModel, texts: pa.Array, variants: np.ndarray, seed: int = 0, dropout: float = 0.0) -> pa.Array:
    """Piece ids of each text, given with a leading space unless it is empty."""
    data, offsets = text_buffer(texts)
    space = data == 32
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(opens)
    if not len(begins):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    ends = np.append(begins[1:], len(data))
    per_text = np.searchsorted(begins, offsets)
    spans = SpanHasher(data)
    keys = spans(begins, ends)
    if dropout:
        text = mix(variants.astype(np.uint64) ^ mix(np.array([seed]).astype(np.uint64)))
        place = np.arange(len(begins)) - np.repeat(per_text[:-1], np.diff(per_text))
        keys ^= mix(np.repeat(text, np.diff(per_text)) + place.astype(np.uint64))
    codes, keys = pd.factorize(keys)
    first = np.empty(len(keys), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    groups = [
        cut_stretches(model, data, spans, keys[at : at + GROUP], begins[first[at : at + GROUP]], ends[first[at : at + GROUP]], dropout)
        for at in range(0, len(keys), GROUP)
    ]
    cuts = np.concatenate([own for own, _ in groups])
    owners = np.concatenate([own + at * GROUP for at, (_, own) in enumerate(groups)])
    last = np.append(owners[1:] != owners[:-1], True)
    ids, counts = _spell(model, data, spans, cuts, np.where(last, ends[first][owners], np.append(cuts[1:], 0)))
    sizes = np.bincount(owners, counts, len(keys)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    total = np.concatenate([[0], np.cumsum(sizes[codes])])
    flat = ids[np.arange(total[-1]) + np.repeat(starts[codes] - total[:-1], sizes[codes])]
    return pa.ListArray.from_arrays(pa.array(total[per_text].astype(np.int32)), pa.array(flat.astype(np.int32)))


def decode_pieces(model: PieceModel, ids: pa.Array) -> pa.Array:
    """The texts that lists of ids spell. Control ids and ids outside the model spell nothing; broken characters become U+FFFD."""
    flat = ids.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    flat = np.where((flat >= 0) & (flat < len(model.offsets) - 1), flat, 0)
    sizes = model.offsets[flat + 1] - model.offsets[flat]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    spelled = model.data[np.arange(ends[-1]) + np.repeat(model.offsets[flat] - ends[:-1], sizes)].tobytes()
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    cuts = ends[np.concatenate([[0], np.cumsum(lengths)])].tolist()
    texts = [spelled[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def _encoder(model: PieceModel, text: int, seed: int, dropout: float):
    """Append pieces to batches whose column at `text` is the text and whose last column is the variant, which is dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            column = batch.column(text)
            spaced = pa.array([" " + value if value else "" for value in column.to_pylist()], pa.string())
            found = encode_texts(model, spaced, batch.column(batch.num_columns - 1).to_numpy(), seed, dropout)
            if column.null_count:
                found = pa.ListArray.from_arrays(found.offsets, found.values, mask=column.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "pieces"])

    return run


def _decoder(model: PieceModel, at: int, column: str):
    """Append the texts that the pieces in the column at `at` spell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, decode_pieces(model, part.column(at))], names=[*part.schema.names, column])

    return run


def _with_variants(docs: DataFrame) -> DataFrame:
    """All columns but `pieces`, with `text` and each document's variant last."""
    others = [name for name in docs.columns if name not in ("pieces", "text")]
    return docs.select(*others, F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("__variant"))


def encode(docs: DataFrame, model: PieceModel, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """Add `pieces`, the ids that spell `text`, to every row; a column of that name is replaced and all others stay.

    `doc_id`, `seed` and a word's place in the text choose its pieces; `dropout` is the share of merges skipped, and 0 gives
    the model's own encoding. A null text has null pieces, an empty one none. An empty table gives an empty result.
    """
    rows = _with_variants(docs)
    schema = rows.drop("__variant").withColumn("pieces", F.lit(None).cast("array<int>")).schema
    return rows.mapInArrow(_encoder(model, len(rows.columns) - 2, seed, dropout), schema)


def decode(docs: DataFrame, model: PieceModel, column: str = "decoded") -> DataFrame:
    """Add the text that `pieces` spell as `column`; null for null pieces."""
    rows = docs.drop(column)
    return rows.mapInArrow(_decoder(model, rows.columns.index("pieces"), column), rows.withColumn(column, F.lit(None).cast("string")).schema)


def encode_and_decode(docs: DataFrame, model: PieceModel, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """`encode`, then `decode` into `decoded`, in one pass over the texts."""
    rows = _with_variants(docs.drop("decoded"))
    text = len(rows.columns) - 2
    encoder, decoder = _encoder(model, text, seed, dropout), _decoder(model, text + 1, "decoded")
    schema = rows.drop("__variant").withColumns({"pieces": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return rows.mapInArrow(lambda batches: decoder(encoder(batches)), schema)


def default_model() -> PieceModel:
    """The 32,000-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of every text of `documents` with merge-dropout, and whether decoding them returns the text."""
    model = default_model()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = encode_and_decode(docs, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
