"""Streaming jobs: profile histogram, quote ingest, hourly confusion counts and daily column summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelab.functions.scalars import age_bucket, age_group_label, hour_start
from tablelab.operators.history import daily_summaries
from tablelab.sources.records import parse_profiles
from tablelab.streaming.upsert import curate, merge_into


def _start(stream: DataFrame, checkpoint: str, once: bool, fn, output_mode: str = "append") -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def profile_histogram(lines: DataFrame, out_dir: str, checkpoint: str, line_col: str = "line",
                      once: bool = True) -> StreamingQuery:
    """Running count of profiles per (gender text, age bucket).

    A stateful aggregation whose state lives in the checkpoint; each trigger
    replaces ``out_dir`` with the complete current counts, so a replayed
    batch rewrites the same table.
    """
    p = parse_profiles(lines, line_col)
    counts = p.groupBy("gender", age_bucket("age").alias("bucket")).agg(F.count(F.lit(1)).alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("gender", "bucket", age_group_label("bucket").alias("age_group"), "total").write.mode(
            "overwrite"
        ).parquet(out_dir)

    return _start(counts, checkpoint, once, write, output_mode="complete")


def quote_ingest(quotes: DataFrame, table_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of raw quotes into the curated table (latest received row wins)."""
    spark = quotes.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, curate(batch), table_dir, batch_id)

    return _start(quotes, checkpoint, once, upsert)


def hourly_confusion_partials(scored: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Confusion counts per (binary run, scoring hour), written per micro-batch.

    Each batch's counts go to ``out_dir/batch_id=N`` (replaced on replay), so
    late rows simply land in their own hour and no state grows without bound.
    :func:`hourly_confusion` sums the partials.
    """
    y, p = F.col("label"), F.col("prediction")
    rows = scored.where((F.col("task") == "binary") & y.isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("run_id", hour_start("scored_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
        )
        agg.write.mode("overwrite").parquet(f"{out_dir}/batch_id={int(batch_id)}")

    return _start(rows, checkpoint, once, write)


def hourly_confusion(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sum of the per-batch partial counts: one row per (run_id, window_start)."""
    parts = spark.read.parquet(out_dir)
    return parts.groupBy("run_id", "window_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "tp", "fp", "tn", "fn")]
    )


def column_summaries(rows: DataFrame, out_dir: str, checkpoint: str, time: str, columns: Sequence[str], measured: Sequence[str],
                     once: bool = True) -> StreamingQuery:
    """Summarise new rows by the date of ``time`` and column, one folder per micro-batch, replaced on replay.

    The checkpoint remembers which files were read, so each run reads only those delivered since.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        found = daily_summaries(batch, F.to_date(time), columns, measured)
        found.write.mode("overwrite").parquet(f"{out_dir}/batch_id={int(batch_id)}")

    return _start(rows, checkpoint, once, write)
