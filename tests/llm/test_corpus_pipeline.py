"""Stages of the corpus pipeline on rows without ids and on repeated rows."""

import random

import corpus_pipeline


def invented(seed: int, size: int = 80) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(4)) for _ in range(size))


def test_rows_without_ids_and_repeated_rows(spark, tmp_path):
    """The texts are made up for the test."""
    one, two, three, item = (invented(seed) for seed in range(4))
    rows = [(7, one), (7, one), (3, one + " more"), (None, one), (None, two), (None, two + " more"), (5, three), (5, item), (None, item + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert len(kept) == 4 and (3, one + " more") in kept and (5, three) in kept and (5, item) in kept
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.unseen_tests(spark, docs, str(tmp_path)).collect()
    assert len(clean) == 7 and not any(item in row.text for row in clean)


def test_tokens_are_decoded_again(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    assert all(row.lossless and "pieces" in row for row in corpus_pipeline.token_ids(spark, docs, "").collect())
