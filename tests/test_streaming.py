"""Streams restart from their checkpoints and merges are order-free."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablelab.plans import streams
from tablelab.streaming import jobs, upsert
from tablelab.streaming.upsert import curate, curated_table, merge_into

QUOTE_DDL = ("quarter STRING, stock STRING, date STRING, open STRING, high STRING, low STRING, close STRING, "
             "volume STRING, received_at TIMESTAMP_NTZ")


def quote(stock, date, close, hour):
    return ("1", stock, date, "$1.00", "$2.00", "$0.50", close, "100", dt.datetime(2020, 1, 1, hour))


ROWS = [
    quote("AA", "1/3/2020", "$10.00", 1),
    quote("AA", "1/3/2020", "$11.00", 5),
    quote("AA", "1/3/2020", "$10.00", 1),
    quote("BB", "01/10/2020", "$1,200.50", 2),
    quote("BB", "TBD", "$3", 3),
    quote("AA", "1/10/2020", "n/a", 4),
    quote("BB", "01/10/2020", "$9.00", 0),
]


def final_table(spark, table_dir):
    return sorted(tuple(r) for r in curated_table(spark, table_dir).collect())


def test_merge_is_order_free_and_idempotent(spark, scratch):
    df = spark.createDataFrame(ROWS, QUOTE_DDL)
    merge_into(spark, curate(df), f"{scratch}/one", 0)
    parts = [spark.createDataFrame([r], QUOTE_DDL) for r in reversed(ROWS)]
    for i, p in enumerate(parts):
        merge_into(spark, curate(p), f"{scratch}/many", i)
    merge_into(spark, curate(parts[0]), f"{scratch}/many", 0)
    one, many = final_table(spark, f"{scratch}/one"), final_table(spark, f"{scratch}/many")
    assert one == many
    assert [(r[0], r[1].isoformat(), r[5]) for r in one] == [
        ("AA", "2020-01-03", 11.0), ("AA", "2020-01-10", None), ("BB", "2020-01-10", 1200.5)
    ]
    assert spark.read.parquet(f"{scratch}/one/quarantine").count() == 1


def test_interrupted_merge_loses_nothing(spark, scratch, monkeypatch):
    first, second = (curate(spark.createDataFrame(part, QUOTE_DDL)) for part in (ROWS[:3], ROWS[3:]))
    merge_into(spark, first, scratch, 0)
    before = final_table(spark, scratch)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(upsert.uuid, "uuid4", stop)
        with pytest.raises(RuntimeError):
            merge_into(spark, second, scratch, 1)
    # Months that were written without a switch, as a merge that stops late leaves them.
    spark.createDataFrame([], upsert.CURATED_DDL).write.parquet(f"{scratch}/table/unfinished/month=2020-01")
    assert final_table(spark, scratch) == before
    merge_into(spark, second, scratch, 1)
    merge_into(spark, curate(spark.createDataFrame(ROWS, QUOTE_DDL)), f"{scratch}/whole", 0)
    assert final_table(spark, scratch) == final_table(spark, f"{scratch}/whole")


def write_parts(spark, folder, rows, ddl, start):
    for i, r in enumerate(rows):
        spark.createDataFrame([r], ddl).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{start + i:03d}")


def stream_of(spark, folder, ddl):
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)


def test_quote_stream_restarts_without_loss(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    write_parts(spark, src, ROWS[:3], QUOTE_DDL, 0)
    jobs.quote_ingest(stream_of(spark, src, QUOTE_DDL), f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    write_parts(spark, src, ROWS[3:], QUOTE_DDL, 3)
    jobs.quote_ingest(stream_of(spark, src, QUOTE_DDL), f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    merge_into(spark, curate(spark.createDataFrame(ROWS, QUOTE_DDL)), f"{scratch}/batch", 0)
    assert final_table(spark, f"{scratch}/t") == final_table(spark, f"{scratch}/batch")


SCORED_DDL = "row_id BIGINT, run_id STRING, task STRING, label DOUBLE, prediction DOUBLE, score DOUBLE, scored_at TIMESTAMP_NTZ"


def test_hourly_confusion_counts_late_rows(spark, scratch):
    t = dt.datetime(2026, 6, 1, 10, 30)
    rows = [
        (1, "r", "binary", 1.0, 1.0, 0.9, t),
        (2, "r", "binary", 0.0, 1.0, 0.6, t),
        (3, "r", "binary", 0.0, 0.0, 0.1, t + dt.timedelta(hours=2)),
        (4, "r", "binary", 1.0, 0.0, 0.2, t - dt.timedelta(days=1)),
        (4, "r", "binary", 1.0, 0.0, 0.2, t - dt.timedelta(days=1)),
        (5, "m", "multiclass", 1.0, 1.0, 0.5, t),
        (6, "r", "binary", None, 1.0, 0.5, t),
    ]
    src = f"{scratch}/src"
    os.makedirs(src)
    write_parts(spark, src, rows[:4], SCORED_DDL, 0)
    jobs.hourly_confusion_partials(stream_of(spark, src, SCORED_DDL), f"{scratch}/p", f"{scratch}/ck").awaitTermination()
    write_parts(spark, src, rows[4:], SCORED_DDL, 4)
    jobs.hourly_confusion_partials(stream_of(spark, src, SCORED_DDL), f"{scratch}/p", f"{scratch}/ck").awaitTermination()
    got = {(r.window_start.hour, r.window_start.day): (r.rows, r.tp, r.fp, r.tn, r.fn)
           for r in jobs.hourly_confusion(spark, f"{scratch}/p").collect()}
    assert got == {(10, 1): (2, 1, 1, 0, 0), (12, 1): (1, 0, 0, 1, 0), (10, 31): (2, 0, 0, 0, 2)}


def test_profile_histogram_stream_restarts(spark, scratch):
    # Invented profile lines for the test.
    lines = [('{"age": 25, "gender": "male"}',), ('{"age": 25, "gender": "male"}',), ('{"age": 105, "gender": "x"}',),
             ('{"age": "3", "gender": "male"}',), ('{"age": 4',)]
    src = f"{scratch}/src"
    os.makedirs(src)
    write_parts(spark, src, lines[:2], "line STRING", 0)
    jobs.profile_histogram(stream_of(spark, src, "line STRING"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    write_parts(spark, src, lines[2:], "line STRING", 2)
    jobs.profile_histogram(stream_of(spark, src, "line STRING"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {(r.gender, r.bucket): (r.age_group, r.total) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {("male", 2): ("21-30", 2), ("x", 10): (">100", 1), ("male", None): (None, 1)}


def test_small_files_share_a_batch(spark, scratch):
    # Invented profile lines for the test.
    line = ('{"age": 25, "gender": "male"}',)
    spark.createDataFrame([line] * 6, "line STRING").repartition(6).write.parquet(f"{scratch}/profile_json.parquet")
    found = streams.profile_histogram(spark, scratch, f"{scratch}/work").collect()
    assert [tuple(row) for row in found] == [("male", 2, "21-30", 6)]
    assert [name for name in os.listdir(f"{scratch}/work/checkpoint/commits") if name.isdigit()] == ["0"]


def test_quotes_of_small_files_are_merged_at_once(spark, scratch):
    spark.createDataFrame(ROWS, QUOTE_DDL).repartition(4).write.parquet(f"{scratch}/stock_quotes.parquet")
    found = streams.quote_ingest(spark, scratch, f"{scratch}/work")
    assert sorted((r.stock, r.date.isoformat(), r.close) for r in found.collect()) == [
        ("AA", "2020-01-03", 11.0), ("AA", "2020-01-10", None), ("BB", "2020-01-10", 1200.5)
    ]
    assert {row.version for row in spark.read.parquet(f"{scratch}/work/curated/months").collect()} == {1}
