"""Language identification with one interpolated Kneser-Ney character model per language.

A model predicts each letter of a word, and the word's end, from up to four characters before it in the
word. Its character runs are kept as one sorted array of hashes with a column of log-probabilities for
each language, so one binary search serves all languages. A text gets the language with the lowest
cross-entropy per character. Texts that no model explains are marked as rejected. The limit lies midway between what
calibration texts score under their own language's model and what they score when that model is left out.

Scores are computed once for each distinct word of a batch, then summed over the words of each text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table
from tablelab.llm.held_out import held_out
from tablelab.llm.words import pieces, split_words

ORDER = 5
SAMPLE_TEXTS = 800
UNKNOWN = "und"
BATCH_BYTES = 4 << 20
#: Shares of calibration texts that should stay under their own model, and be rejected without it.
KEPT, REJECTED = 0.99, 0.95

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class LanguageModels(NamedTuple):
    """Sorted run hashes with log-probabilities and log back-off weights by language, each language's mean
    cross-entropy, and by how much a text may exceed it."""

    languages: list[str]
    hashes: np.ndarray
    logs: np.ndarray
    backoffs: np.ndarray
    unseen: np.ndarray
    mean: np.ndarray
    limit: float


def kneser_ney(counts: dict[str, int], order: int = ORDER) -> tuple[dict[str, float], dict[str, float], float]:
    """Interpolated Kneser-Ney estimates from counts of character runs.

    A run starting with a space starts a word. Returns the probability of each run's last character after the
    others, the weight each context gives to the next shorter one, and the probability of a new character.
    """
    before = defaultdict(int)
    for run in counts:
        before[run[1:]] += 1
    kept = {run: count if len(run) == order or run[0] == " " and len(run) > 1 else before[run] or count for run, count in counts.items()}
    ones, twos = defaultdict(int), defaultdict(int)
    total, types = defaultdict(int), defaultdict(int)
    for run, count in kept.items():
        ones[len(run)] += count == 1
        twos[len(run)] += count == 2
        total[run[:-1]] += count
        types[run[:-1]] += 1
    cut = {n: min(0.9, max(0.1, ones[n] / (ones[n] + 2 * twos[n]) if ones[n] else 0.5)) for n in range(1, order + 1)}
    weights = {context: cut[len(context) + 1] * types[context] / total[context] for context in total}
    new = weights.get("", 1.0) / (types[""] + 1)
    chances: dict[str, float] = {}
    for run in sorted(kept, key=len):
        lower = chances.get(run[1:], new) if len(run) > 1 else 1 / (types[""] + 1)
        chances[run] = (kept[run] - cut[len(run)]) / total[run[:-1]] + weights[run[:-1]] * lower
    return chances, weights, new


def run_hash(run: str) -> int:
    """Hash of a character run: the same rule that `word_scores` applies to whole arrays."""
    total = 1
    for character in run:
        total = (total * _BASE + ord(character)) & _MASK
    return total


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word's letters in lower case between spaces, and where each word begins."""
    text = b"\n".join(words).decode("utf-8", "replace").lower()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = codes[_letters()[codes] | (codes == 10)]
    breaks = np.flatnonzero(codes == 10)
    codes = np.concatenate([[32], np.repeat(codes, np.where(codes == 10, 2, 1)), [32]]).astype(np.uint32)
    codes[codes == 10] = 32
    return codes, np.concatenate([[0], breaks + np.arange(2, len(breaks) + 2)])


def word_scores(models: LanguageModels, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each word in every language, and how many characters were predicted (0 without a letter)."""
    codes, begins = _word_codes(words)
    ends = np.append(begins[1:], len(codes))
    place = np.arange(len(codes)) - np.repeat(begins, ends - begins)
    last = len(models.hashes) - 1
    run = np.uint64(_BASE) + codes.astype(np.uint64)
    logs = np.empty((len(codes), len(models.languages)), np.float32)
    shorter = None
    for size in range(1, ORDER + 1):
        if size > 1:
            run = np.concatenate([[np.uint64(0)], run[:-1]]) * np.uint64(_BASE) + codes
        at = np.minimum(np.searchsorted(models.hashes, run), last)
        known = (models.hashes[at] == run) & (place >= size - 1)
        if size == 1:
            logs[:] = models.unseen
            logs[known] = np.where(np.isnan(models.logs[at[known]]), logs[known], models.logs[at[known]])
        else:
            longer = place >= size - 1
            context = np.concatenate([[last + 1], shorter[:-1]])
            logs[longer] += models.backoffs[context[longer]]
            seen = models.logs[at[known]]
            logs[known] = np.where(np.isnan(seen), logs[known], seen)
        shorter = np.where(known, at, last + 1)
    logs[place == 0] = 0
    sizes = ends - begins - 1
    return np.add.reduceat(logs, begins, axis=0), np.where(sizes > 1, sizes, 0)


def cross_entropies(models: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of each text under every model, and how many characters were predicted."""
    words = split_words(texts)
    rows, kinds = len(texts), len(models.languages)
    total, sizes = np.zeros((rows, kinds)), np.zeros(rows)
    if len(words.row):
        codes, distinct = pd.factorize(words.hashes)
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        data = words.data.tobytes()
        logs, letters = word_scores(models, [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)])
        logs[letters == 0] = 0
        sizes = np.bincount(words.row, letters[codes], rows)
        for kind in range(kinds):
            total[:, kind] = np.bincount(words.row, logs[:, kind][codes], rows)
    return -total / np.maximum(sizes, 1)[:, None], sizes


def _excess(cross: np.ndarray, sizes: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """How far the best model's cross-entropy lies above its mean, less what chance adds in a text of few characters."""
    best = cross.argmin(axis=1)
    return cross[np.arange(len(cross)), best] - mean[best] - 1 / np.sqrt(np.maximum(sizes, 1))


def _judge(models: LanguageModels):
    names = np.array(models.languages + [UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            cross, sizes = cross_entropies(models, batch.column(1))
            kinds = len(models.languages)
            best = cross.argmin(axis=1)
            lowest = cross.min(axis=1)
            others = np.exp(-np.minimum((cross - lowest[:, None]) * np.sqrt(np.maximum(sizes, 1))[:, None], 50)).sum(axis=1)
            stray = _excess(cross, sizes, models.mean)
            none = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names[np.where(none, kinds, best)], pa.string()),
                    pa.array(np.where(none, 0.0, 1 / others)),
                    pa.array(np.where(none, 0.0, lowest)),
                    pa.array(np.where(none, 0.0, stray)),
                    pa.array(none | (stray > models.limit)),
                ],
                names=["doc_id", "lang_pred", "score", "cross_entropy", "stray", "rejected"],
            )

    return run


def identify(models: LanguageModels, docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    `docs` needs `doc_id` (integer) and `text`; other columns are ignored. Returns one row per input row: `doc_id`, `lang_pred`,
    `score` (0 to 1: how clearly the language beats the others), `cross_entropy` in nats per character, `stray` (by how much it
    exceeds the language's mean) and `rejected`. Languages that score the same rank by name. A text that is null or has no letter
    gets `und`, score 0 and is rejected. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_judge(models), "doc_id long, lang_pred string, score double, cross_entropy double, stray double, rejected boolean")


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Fit the models on about `sample_texts` whole texts for each value of `lang`, a fifth of them for calibration.

    The sample is chosen by a hash of `doc_id`, so it does not depend on the order or partitioning of rows. Rows
    with a null text or language are left out. Without labelled rows there is nothing to tell apart: every text is `und`.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        none = np.zeros((2, 1), np.float32)
        return LanguageModels([UNKNOWN], np.zeros(1, np.uint64), none[:1], none, none[0], none[0] - np.inf, 0.0)
    share = F.element_at(F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, sample_texts / size)))), F.col("lang"))
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.withColumn("part", ticket / share).where("part < 1").persist()
    try:
        words = sample.where("part < 0.8").select("lang", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
        words = words.groupBy("lang", F.regexp_replace("word", r"\P{L}+", "").alias("word")).count().where("word <> ''")
        padded = words.select("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"), "count")
        ends = padded.select("lang", "word", "count", F.explode(F.sequence(F.lit(2), F.length("word"))).alias("end"))
        runs = ends.select("lang", "word", "count", "end", F.explode(F.sequence(F.lit(1), F.least(F.lit(ORDER), "end"))).alias("size"))
        counted = (
            runs.groupBy("lang", F.expr("substring(word, end - size + 1, size)").alias("run")).agg(F.sum("count").alias("count")).toPandas()
        )
        models = _sorted_models({lang: dict(zip(part["run"], part["count"], strict=True)) for lang, part in counted.groupby("lang")})
        return _calibrated(models, sample.where("part >= 0.8"))
    finally:
        sample.unpersist()


def _sorted_models(counts: dict[str, dict[str, int]]) -> LanguageModels:
    languages = sorted(counts)
    estimates = [kneser_ney({run: int(count) for run, count in counts[lang].items()}) for lang in languages]
    known = sorted({run for chances, weights, _ in estimates for run in (*chances, *weights)}, key=run_hash)
    logs = np.full((len(known), len(languages)), np.nan, np.float32)
    backoffs = np.zeros((len(known) + 1, len(languages)), np.float32)
    for kind, (chances, weights, _) in enumerate(estimates):
        logs[:, kind] = np.log([chances.get(run, np.nan) for run in known])
        backoffs[:-1, kind] = np.log([weights.get(run, 1.0) for run in known])
    return LanguageModels(
        languages, np.array([run_hash(run) for run in known], np.uint64), logs, backoffs,
        np.log([new for *_, new in estimates]).astype(np.float32), np.zeros(len(languages)), np.inf,
    )


def _calibrated(models: LanguageModels, texts: DataFrame) -> LanguageModels:
    """Set each language's mean cross-entropy and the limit, from (lang, text) rows that no model has counted.

    With a single language nothing tells how foreign texts score, and only texts without a letter are rejected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            cross, sizes = cross_entropies(models, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(list(cross), pa.list_(pa.float64()))], names=["lang", "size", "cross"])

    # The sample bounds these rows.
    scored = texts.select("lang", "text").mapInArrow(run, "lang string, size double, cross array<double>").where("size > 0").toPandas()
    if scored.empty:
        return models
    cross, sizes = np.stack(scored["cross"]), scored["size"].to_numpy()
    own = np.searchsorted(models.languages, scored["lang"])
    of_own = cross[np.arange(len(cross)), own]
    mean = np.array([of_own[own == kind].mean() if (own == kind).any() else np.inf for kind in range(len(models.languages))])
    if len(models.languages) == 1:
        return models._replace(mean=mean)
    near = np.quantile(_excess(cross, sizes, mean), KEPT)
    cross[np.arange(len(cross)), own] = np.inf
    far = np.quantile(_excess(cross, sizes, mean), 1 - REJECTED)
    return models._replace(mean=mean, limit=float(max(near, (near + far) / 2)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every text of `documents`, learnt from the labelled texts outside the held-out quarter."""
    docs = read_table(spark, base_dir, "documents")
    models = fit_languages(docs.where(~held_out("doc_id")))
    found = identify(models, docs)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
