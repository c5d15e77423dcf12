"""Token alignment against a comparison of all tokens of each text. All texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablelab.llm import token_alignment
from tablelab.llm.token_alignment import BYTE_FILE, PIECE_FILE, align, align_documents, byte_letters, load_vocabularies


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)


def spans(tokens):
    ends = np.cumsum([len(token) for token in tokens]).tolist()
    return [(end - len(token), end) for token, end in zip(tokens, ends, strict=True)]


def plain_alignment(paths, texts):
    """What each text should give, from both libraries and a loop over all pairs of its tokens."""
    bytewise = Tokenizer.from_file(paths[0])
    bytewise.encode_special_tokens = True
    piecewise = SentencePieceProcessor(model_file=paths[1])
    letters = byte_letters()
    linked, texts_groups = [], []
    for text in texts:
        a = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids
        b = piecewise.encode(text or "")
        left = [bytes(letters[letter] for letter in bytewise.id_to_token(at)) for at in a]
        right = [piecewise.id_to_piece(at) for at in b]
        right = [bytes([int(p[3:5], 16)]) if piecewise.is_byte(at) else p.replace("▁", " ").encode() for at, p in zip(b, right, strict=True)]
        if not text or b"".join(left) != b"".join(right):
            linked.append([])
            texts_groups.append([])
            continue
        both = [spans(left), spans(right)]
        linked.append([(x, y) for x, (s, e) in zip(a, both[0], strict=True) for y, (t, f) in zip(b, both[1], strict=True) if s < f and t < e])
        cuts = sorted({e for _, e in both[0]} & {e for _, e in both[1]})
        groups = [([], []) for _ in cuts]
        for side, (ids, own) in enumerate(zip((a, b), both, strict=True)):
            for at, (_, end) in zip(ids, own, strict=True):
                groups[next(n for n, cut in enumerate(cuts) if end <= cut)][side].append(at)
        texts_groups.append(groups)
    counts = Counter(pair for links in linked for pair in set(links))
    highest = {}
    for (x, _), count in counts.items():
        highest[x] = max(highest.get(x, 0), count)
    return [
        (
            sum(len(x) for x, _ in groups),
            sum(len(y) for _, y in groups),
            len(groups),
            len(links),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
            sum(counts[pair] == highest[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
        )
        for links, groups in zip(linked, texts_groups, strict=True)
    ]


def test_equals_the_comparison_of_all_tokens(spark, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2_000)
    chance = random.Random(8)
    words = ["token", "tokenisation", "unhappily", "überraschend", "日本語", "🙂", "\n\n", "", "  x", "1999", "don't", "<|endoftext|>", "aaaaaaaa"]
    texts = [" ".join(chance.choice(words) for _ in range(chance.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "a", "a ▁ mark", texts[0], texts[0], "x" * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = align_documents(docs, load_vocabularies(*paths)).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    wanted = plain_alignment(paths, texts)
    for row in found:
        assert tuple(row)[1:] == wanted[row.doc_id], texts[row.doc_id]


def test_repeated_rows_and_empty_tables(spark, paths):
    vocabularies = load_vocabularies(*paths)
    rows = [(1, "same words", "x"), (1, "same words", "x"), (None, "same words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    found = align_documents(docs, vocabularies).collect()
    assert len(found) == 3 and {row.count_sum for row in found} == {3 * found[0].n_links}
    assert align_documents(docs.limit(0), vocabularies).count() == 0


def test_long_chains_end_at_the_last_token():
    """Sizes that never end together before the last byte make one group."""
    found = align(np.array([2] * 500 + [1]), np.array([1] + [2] * 500))
    assert set(found.group_a) == set(found.group_b) == {500}
    assert len(found.link_a) == 1001
