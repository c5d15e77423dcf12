"""Preparation of training documents: from raw texts to token ids, in five stages.

Each stage takes the documents that the one before it kept, as a table with the columns of `documents`, and
returns what it keeps; the last adds token ids and whether they decode to the text. Between stages the documents are written as Parquet, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.llm.decontamination import benchmark_passages
from tablelab.llm.held_out import held_out
from tablelab.llm.language_id import fit_languages, identify
from tablelab.llm.near_duplicates import near_duplicates
from tablelab.llm.personal_data import pseudonymise, session_key
from tablelab.llm.piece_codec import default_model, encode_and_decode


ROW = "__row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key that only rows with the same `doc_id` and text share, whether or not they have an id."""
    return docs.withColumn(ROW, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts with their keys as ids, so that each verdict is about one text."""
    return _keyed(docs).select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Drop the rows whose key is among the ids in `unwanted`."""
    return _keyed(docs).join(unwanted.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language no model explains; those without a letter are among them."""
    found = identify(fit_languages(docs.where(~held_out("doc_id"))), _by_key(docs))
    return _without(docs, found.where("rejected"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id, and a row without an id only if no other has one."""
    found = near_duplicates(_by_key(docs)).select("doc_id", "component_id").distinct()
    ids = _keyed(docs).select(F.col(ROW).alias("doc_id"), F.col("doc_id").alias("own")).distinct()
    first = F.min(F.struct(F.col("own").isNull(), "own", "doc_id")).alias("first")
    kept = found.join(ids, "doc_id").groupBy("component_id").agg(first).select("first.doc_id")
    unwanted = found.join(kept, "doc_id", "left_anti").select(F.col("doc_id").alias(ROW))
    return _keyed(docs).join(unwanted, ROW, "left_anti").dropDuplicates([ROW]).select(*docs.columns)


def unseen_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the `benchmark` table."""
    return _without(docs, benchmark_passages(_by_key(docs), read_table(spark, sf_dir, "benchmark")))


def hidden_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, and bring `n_chars` up to date."""
    hidden = pseudonymise(docs, session_key(spark))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, with merge-dropout, and as `lossless` whether decoding them returns the text."""
    decoded = encode_and_decode(docs, default_model())
    return decoded.withColumn("lossless", F.col("decoded").eqNullSafe(F.col("text"))).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", unseen_tests),
    ("personal data", hidden_persons),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the last one's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
