"""Quality rules for documents: repetition inside a text, and lines that a host puts into many documents.

Everything is a column expression, so texts never leave the JVM. Sites repeat menus, notices and licence
lines in most of their pages. Such a line is counted once per document and host, in a normal form (lower
case, single spaces), and removed from every document but the first that has it. A document that this
leaves with little text is rejected, as is one that fails the rules on its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table

SPACE = r"[\t-\r ]"
SPACE_CHARACTERS = "\t\n\x0b\f\r "
MAX_DOCUMENTS = 20
MIN_KEPT_SHARE = 0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _trimmed(text: str | Column) -> Column:
    return F.btrim(text, F.lit(SPACE_CHARACTERS))


def _lines(text: str) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != "")


def text_measures(docs: DataFrame) -> DataFrame:
    """Replace `text` by measures of the whole text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.

    `n_repeat_words` counts the words inside three-word runs that the text has twice or more. Each run's hash and
    its place are packed into one integer, so that sorting the integers brings equal runs together.
    """
    measured = (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("lines", _lines("text"))
        .withColumn("words", F.when(_trimmed("text") == "", F.array().cast("array<string>")).otherwise(F.split(_trimmed("text"), f"{SPACE}+")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long"))
        .withColumn("n_symbols", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .drop("text", "lines")
    )
    packed = (
        measured.withColumn("places", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
        .withColumn(
            "runs",
            F.expr("transform(words, (word, i) -> (xxhash64(word, get(words, i + 1), get(words, i + 2)) & ~places) | i)"),
        )
        .withColumn("runs", F.sort_array(F.expr("slice(runs, 1, greatest(int(n_words) - 2, 0))")))
        .drop("words")
    )
    same = "(run & ~places) = (get(runs, i {}) & ~places)"
    repeated = packed.withColumn(
        "runs",
        F.expr(f"filter(runs, (run, i) -> coalesce({same.format('+ 1')}, false) OR (i > 0 AND {same.format('- 1')}))"),
    ).withColumn("runs", F.sort_array(F.expr("transform(runs, run -> run & places)")))
    covered = "aggregate(transform(runs, (at, i) -> least(3L, coalesce(get(runs, i + 1), at + 3) - at)), 0L, (sum, x) -> sum + x)"
    counted = repeated.withColumn("n_repeat_words", F.expr(covered)).drop("runs", "places")
    # A filter on a measure would be moved below these steps and repeat all of them for each use; a generated row stops it.
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(*(name for name in counted.columns if name not in measures), F.inline(F.array(F.struct(*measures))))


def host_line_losses(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """For each `doc_id` that loses lines, the share of its words that is left.

    A line goes if more than `max_documents` documents of one host (`source`) have it; the document with
    the smallest id keeps it. Documents with a null id are not counted.
    """
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", "source", F.explode(_lines("text")).alias("line"))
    normal = F.regexp_replace(F.lower(_trimmed("line")), f"{SPACE}+", " ")
    own = (
        lines.select("doc_id", "source", normal.alias("line"))
        .select("doc_id", F.xxhash64("source", "line").alias("line"), (F.regexp_count("line", F.lit(" ")) + 1).alias("words"))
        .groupBy("doc_id", "line")
        .agg(F.sum("words").alias("words"))
    )
    common = own.groupBy("line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")).where(F.col("documents") > max_documents)
    lost = F.sum(F.when(F.col("doc_id") != F.col("first"), F.col("words")).otherwise(0))
    return own.join(common, "line", "left").groupBy("doc_id").agg((1 - lost / F.sum("words")).alias("kept_share")).where("kept_share < 1")


def judge_quality(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Measure every document and decide whether to keep it.

    `docs` needs `doc_id`, `text` and `source`; other columns are ignored. Returns one row per input row: the measures of
    `text_measures`, `base_failed` (under 50 words, or more than half of them in repeated runs), `kept_share`
    (what common lines leave of the text) and `kept`. Null and empty texts have no words and fail. A null
    source is one host of its own. Rows without an id are judged on their own text alone. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        text_measures(docs.drop("source"))
        .join(host_line_losses(docs, max_documents), "doc_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept_share", F.coalesce("kept_share", F.lit(1.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= min_kept_share))
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for every text of `documents`; its `source` is the host."""
    return judge_quality(read_table(spark, base_dir, "documents"))
