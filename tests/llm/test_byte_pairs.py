"""Byte-level BPE against the tiktoken library, and what queries return for odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
import tiktoken

from tablelab.llm import byte_pairs


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


def library(tokens, split=byte_pairs.SPLIT):
    ranks = {token: at for at, token in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def encoded(coder, texts):
    ids, begins = coder.encode(texts)
    return [ids[a:b].tolist() for a, b in pairwise(begins.tolist())]


def test_same_ids_as_the_library(tokens):
    chance = random.Random(3)
    alphabet = ["abeithn's 1", "aeinrst", "é ßñ日本語🙂́\n\t ", "=-_ ", "".join(map(chr, range(1, 256)))]
    texts = ["".join(chance.choice(letters) for _ in range(chance.randint(0, 300))) for letters in alphabet for _ in range(300)]
    texts += ["", " ", "a" * 30_000, " " * 9_999 + "x", "<|endoftext|> it's", "the the the"]
    coder, ours = byte_pairs.BytePairs(tokens), library(tokens)
    assert encoded(coder, texts) == [ours.encode_ordinary(text) for text in texts]
    assert encoded(coder, texts[::-1]) == [ours.encode_ordinary(text) for text in texts[::-1]]


def test_a_merge_that_makes_a_lower_rank_possible():
    """In this vocabulary "aba" ranks before "ab", so the second "ab" of "abab" must wait."""
    tokens = [bytes([value]) for value in range(256)] + [b"aba", b"ab", b"abab", b"bb", b"abb"]
    coder, ours = byte_pairs.BytePairs(tokens), library(tokens)
    chance = random.Random(5)
    words = ["".join(chance.choice("abc") for _ in range(chance.randint(1, 14))) for _ in range(2_000)] + ["ababab"]
    assert encoded(coder, words) == [ours.encode_ordinary(word) for word in words]


def test_rows_keep_their_columns_and_spell_their_texts(spark, tokens):
    rows = [(1, "some words", "x"), (1, "some words", "x"), (None, None, None), (3, "", "y"), (4, "é" * 70_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = byte_pairs.encode_and_decode(docs, tokens)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    kept = found.collect()
    assert sorted(bytes(row.decoded).decode() for row in kept) == sorted(text or "" for _, text, _ in rows)
    assert all(list(row.ids) == library(tokens).encode_ordinary(row.text or "") for row in kept)
    assert byte_pairs.encode_and_decode(docs.limit(0), tokens).count() == 0


def test_digests_of_documents(spark, tokens, tmp_path):
    texts = {1: "some words, and some more", 2: None, 3: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in byte_pairs.document_tokens(spark, str(tmp_path)).collect()}
    for doc_id, text in texts.items():
        ids = library(tokens).encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
