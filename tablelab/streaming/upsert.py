"""Keyed upsert of quote rows into a curated Parquet table.

The curated table is kept by month of the quote date. Quotes arrive roughly
in date order, so a batch touches the current month and the few months its
late rows belong to. A merge writes new copies of those months in a folder of
its own and then adds one small file that names every month's current folder.
That file is the switch: a merge stopped before it leaves the table as it was,
and running the batch again finishes the work. Nothing is overwritten, so
readers keep a whole table, and older copies stay; :func:`outdated_folders` lists those that the store may expire.

For each (stock, date) the version with the latest ``received_at`` is kept.
Taking a maximum is order-free and idempotent, so merging batches in any
order, or the same batch twice, gives the same table. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tablelab.context import cut_lineage
from tablelab.sources.records import parse_quotes

CURATED_COLUMNS = ["stock", "date", "open", "high", "low", "close", "volume", "received_at"]
CURATED_DDL = (
    "stock STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, received_at TIMESTAMP_NTZ"
)
SWITCH_DDL = "version BIGINT, month STRING, folder STRING"
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def curate(raw: DataFrame) -> DataFrame:
    """Typed quote rows; ``date`` is null where the text is not a real month/day/year date.

    Parsing costs far more than reading, so the raw rows are dealt out first: a large file may come as a single task.
    """
    q = parse_quotes(raw.repartition("stock", "received_at"))
    return q.select(
        "stock",
        F.col("parsed_date").alias("date"),
        F.col("open_value").alias("open"),
        F.col("high_value").alias("high"),
        F.col("low_value").alias("low"),
        F.col("close_value").alias("close"),
        F.col("volume_value").alias("volume"),
        "received_at",
        *[F.col(c).alias(f"raw_{c}") for c in ("quarter", "date", "open", "high", "low", "close", "volume")],
    )


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per (stock, date): the version with the latest received_at (ties broken by values)."""
    best = F.max(F.struct("received_at", *VALUE_COLUMNS)).alias("m")
    return df.groupBy("stock", "date").agg(best).select(
        "stock", "date", *[F.col(f"m.{c}").alias(c) for c in VALUE_COLUMNS], F.col("m.received_at").alias("received_at")
    )


def _month():
    return F.date_format("date", "yyyy-MM")


def _months(spark: SparkSession, table_dir: str) -> tuple[int, dict[str, str]]:
    """Number of the latest finished merge and the folder of each month after it; (0, {}) for a new table."""
    try:
        switches = spark.read.schema(SWITCH_DDL).parquet(f"{table_dir}/months")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    rows = switches.groupBy("month").agg(F.max(F.struct("version", "folder")).alias("last")).collect()
    return max((r["last"]["version"] for r in rows), default=0), {r["month"]: r["last"]["folder"] for r in rows}


def _read_months(spark: SparkSession, table_dir: str, folders: Iterable[str]) -> DataFrame:
    paths = [f"{table_dir}/table/{folder}" for folder in folders]
    return spark.read.schema(CURATED_DDL).parquet(*paths) if paths else spark.createDataFrame([], CURATED_DDL)


def curated_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated rows as the latest finished merge left them; no rows before the first one."""
    return _read_months(spark, table_dir, _months(spark, table_dir)[1].values())


def merge_into(spark: SparkSession, curated: DataFrame, table_dir: str, batch_id: int) -> None:
    """Upsert one batch of curated rows into the table under ``table_dir``.

    Rows with a null date are written to ``table_dir/quarantine/batch_id=N``
    (replaced if the batch is replayed).
    """
    # Both sides read the parsed rows, which are parsed once.
    parsed = curated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(F.col("date").isNull())
        bad.select("stock", "received_at", *[c for c in curated.columns if c.startswith("raw_")]).write.mode(
            "overwrite"
        ).parquet(f"{table_dir}/quarantine/batch_id={int(batch_id)}")
        incoming = cut_lineage(latest_per_key(parsed.where(F.col("date").isNotNull())).select(*CURATED_COLUMNS))
    finally:
        parsed.unpersist()
    # The months a batch touches are bounded by the span of its dates.
    touched = [r[0] for r in incoming.select(_month()).distinct().collect()]
    if not touched:
        return
    version, folders = _months(spark, table_dir)
    existing = _read_months(spark, table_dir, [folders[m] for m in touched if m in folders])
    folder = uuid.uuid4().hex
    merged = latest_per_key(existing.unionByName(incoming)).withColumn("month", _month())
    # Rebalancing packs small months together and splits large ones into files of the session's advisory partition size.
    merged.hint("rebalance", "month").write.partitionBy("month").parquet(f"{table_dir}/table/{folder}")
    switch = [(version + 1, m, f"{folder}/month={m}") for m in touched]
    spark.createDataFrame(switch, SWITCH_DDL).withColumn("merged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{table_dir}/months"
    )


def outdated_folders(spark: SparkSession, table_dir: str, hours: float) -> DataFrame:
    """(folder, replaced_at) of every copy of a month that a later merge replaced at least ``hours`` ago.

    No reader that started since then uses them. Nothing is deleted here: hand the list to the store's expiry.
    """
    switches = spark.read.schema(f"{SWITCH_DDL}, merged_at TIMESTAMP").parquet(f"{table_dir}/months")
    later = F.lead("merged_at").over(Window.partitionBy("month").orderBy("version"))
    replaced = switches.select(F.concat(F.lit(f"{table_dir}/table/"), "folder").alias("folder"), later.alias("replaced_at"))
    return replaced.where(F.col("replaced_at") <= F.current_timestamp() - F.make_dt_interval(secs=F.lit(hours * 3600)))
