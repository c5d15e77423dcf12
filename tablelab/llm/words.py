"""Word tables over Arrow text columns, built with whole-array operations.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are found and hashed for a whole batch of texts at once, straight from the
column's UTF-8 buffer, so the cost per word is a few array passes and no Python objects.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\v\f\r "
PIECE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Words of a batch in order: row of the text, byte span in `data`, 64-bit hash, and first word per row."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_values(seed: int, fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x632BE59BD9B4E019) * np.uint64(seed + 1))


_LOW, _BLOCK = 12, 1 << 18


@lru_cache(maxsize=8)
def _steps(base: int, step: int, count: int) -> np.ndarray:
    """base ** (step * i) for i below `count`, modulo 2^64."""
    powers = np.full(count, pow(int(base), step, 1 << 64), np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _power(base: np.uint64, exponent: np.ndarray, highest: int) -> np.ndarray:
    """Powers of `base` from two short tables."""
    high = _steps(base, 1 << _LOW, 1 << (highest >> _LOW).bit_length())
    return high[exponent >> _LOW] * _steps(base, 1, 1 << _LOW)[exponent & ((1 << _LOW) - 1)]


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of text, or one row, which bounds a task's memory."""
    for batch in batches:
        sizes = np.diff(text_buffer(batch.column(batch.schema.get_field_index(column)))[1])
        begin = held = 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after another, and where each begins; a null text counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


class SpanHasher:
    """64-bit hashes of any byte spans of `data`, from one running sum over the bytes."""

    def __init__(self, data: np.ndarray, seed: int = 0, fold_case: bool = False):
        values = _byte_values(seed, fold_case)
        self._total = np.zeros(len(data) + 1, np.uint64)
        within = _power(_BASE, np.arange(min(_BLOCK, len(data))), _BLOCK)
        for begin in range(0, len(data), _BLOCK):
            part = values[data[begin : begin + _BLOCK]] * within[: len(data) - begin]
            part *= np.uint64(pow(int(_BASE), begin, 1 << 64))
            part[:1] += self._total[begin : begin + 1]
            np.cumsum(part, out=self._total[begin + 1 : begin + 1 + len(part)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power(_INVERSE, start, len(self._total))
        return mix((self._total[end] - self._total[start]) * shift + (end - start).astype(np.uint64))


def split_words(column: pa.Array, seed: int = 0, fold_case: bool = False, breaks: bytes = WHITE_SPACE) -> Words:
    """The words of every text, cut at the `breaks`; `fold_case` hashes A-Z like a-z."""
    data, offsets = text_buffer(column)
    table = np.ones(256, bool)
    table[list(breaks)] = False
    solid = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(first))
    return Words(data, row, start, end, SpanHasher(data, seed, fold_case)(start, end), first)


def gram_hashes(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within one text, and the index of each run's first word."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, np.uint64(seed), np.uint64)
    for step in range(size):
        total = total * _BASE + words.hashes[step : step + count]
    at = np.flatnonzero(words.row[:count] == words.row[size - 1 :])
    return mix(total[at]), at


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of `size` words as sorted hashes, and where each text's hashes begin.

    Letters A-Z count as a-z. A text with fewer words has its whole word sequence as its one run; a
    text without words has none.
    """
    words = split_words(column, fold_case=True)
    hashes, at = gram_hashes(words, size)
    rows = words.row[at]
    counts = np.diff(words.first)
    for short in range(1, size):
        grams, at = gram_hashes(words, short, seed=short)
        whole = counts[words.row[at]] == short
        hashes, rows = np.append(hashes, grams[whole]), np.append(rows, words.row[at][whole])
    order = np.argsort(rows, kind="stable")
    hashes, rows = hashes[order], rows[order]
    cuts = np.searchsorted(rows, np.arange(len(column) + 1))
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of 64-bit integers from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
