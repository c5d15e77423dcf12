"""Streaming jobs over the table folder: each table file is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.context import scratch_path, table_path
from tablelab.operators.history import profile_history
from tablelab.streaming import jobs
from tablelab.streaming.upsert import curated_table


BATCH_BYTES = 512 << 20


def table_stream(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over ``<base_dir>/<name>.parquet`` (one file or a folder of part files).

    A micro-batch takes new files up to ``batch_bytes``, and one at least. Each batch has a fixed cost, so many small files
    share one.
    """
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{base_dir}/{name}.parque[t]")
    )


def profile_histogram(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "profile_stream")
    q = jobs.profile_histogram(table_stream(spark, base_dir, "profile_json"), f"{work_dir}/counts", f"{work_dir}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/counts")


def quote_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "quote_stream")
    q = jobs.quote_ingest(table_stream(spark, base_dir, "stock_quotes"), f"{work_dir}/curated", f"{work_dir}/checkpoint")
    q.awaitTermination()
    return curated_table(spark, f"{work_dir}/curated")


def hourly_confusion(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "scored_stream")
    q = jobs.hourly_confusion_partials(
        table_stream(spark, base_dir, "scored_rows"), f"{work_dir}/partials", f"{work_dir}/checkpoint"
    )
    q.awaitTermination()
    return jobs.hourly_confusion(spark, f"{work_dir}/partials")


def scoring_history(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Profile of the scored rows as they stood at the end of each day. With the same ``work_dir``, later runs read only new files."""
    work_dir = work_dir or scratch_path(spark, "scoring_history")
    columns, measured = ["row_id", "run_id", "label", "prediction", "score"], ["label", "prediction", "score"]
    rows = table_stream(spark, base_dir, "scored_rows")
    jobs.column_summaries(rows, f"{work_dir}/summaries", f"{work_dir}/checkpoint", "scored_at", columns, measured).awaitTermination()
    return profile_history(spark.read.parquet(f"{work_dir}/summaries"))
