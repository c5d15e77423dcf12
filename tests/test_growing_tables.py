"""Jobs whose tables or categories grow: clusters with joined centres, mergeable profiles, months as large as their data."""

import math
import os
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tablelab.operators import clusters
from tablelab.operators import features as feat
from tablelab.operators.clusters import cluster_rows
from tablelab.operators.history import daily_summaries, profile_history
from tablelab.plans import streams
from tablelab.streaming.upsert import curate, curated_table, merge_into, outdated_folders


def test_clusters_are_those_of_the_nearest_means(spark):
    chance = random.Random(9)
    rows = [(chance.gauss(40 * (at % 4), 3), at % 3, chance.randint(0, 60), at) for at in range(400)]
    rows += rows[:20]
    table = spark.createDataFrame(rows, "x DOUBLE, kind INT, item INT, id INT").persist()
    found = cluster_rows(table, ["x"], {"kind": 3}, ["item"], k=4, tol=0.0, max_iter=50).toPandas()
    assert len(found) == 420 and found.groupby("id").cluster.nunique().max() == 1
    points = np.hstack([found[["x"]], np.eye(3)[found.kind], np.eye(61)[found.item]])
    centres = np.stack([points[found.cluster == at].mean(axis=0) for at in range(4)])
    distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert np.allclose(distances[np.arange(420), found.cluster], distances.min(axis=1))
    assert cluster_rows(table.limit(0), ["x"], {"kind": 3}, ["item"]).count() == 0


def test_values_laid_out_together_give_the_clusters_of_joined_rounds(spark, monkeypatch):
    """One value has half of the rows, so it lies in several partitions; a constant second column makes every round join."""
    monkeypatch.setattr(clusters.models, "PARTITION_ROWS", 100)
    chance = random.Random(4)
    rows = [(chance.gauss(2 * (at % 4), 1), at % 3, chance.choice([0, chance.randint(1, 80)]), 0, at) for at in range(900)]
    table = spark.createDataFrame(rows, "x DOUBLE, kind INT, item INT, same INT, id INT").persist()
    found = {row.id: row.cluster for row in cluster_rows(table, ["x"], {"kind": 3}, ["item"], k=4).collect()}
    assert found == {row.id: row.cluster for row in cluster_rows(table, ["x"], {"kind": 3}, ["item", "same"], k=4, max_iter=20).collect()}
    monkeypatch.setattr(clusters, "_centres", None)
    assert cluster_rows(table, ["x"], {"kind": 3}, ["item"], k=4).count() == 900


@pytest.mark.parametrize("close_points", [0, 200_000])
def test_centres_settle_as_if_every_point_were_read(spark, monkeypatch, close_points):
    monkeypatch.setattr(clusters, "CLOSE_POINTS", close_points)
    points = np.random.default_rng(5).gamma(2.0, 100.0, (3000, 2))
    table = feat.assemble(["x", "y"]).transform(spark.createDataFrame(points.tolist(), "x DOUBLE, y DOUBLE"))
    start = wanted = points[:4]
    for _ in range(500):
        nearest = ((points[:, None] - wanted[None]) ** 2).sum(axis=2).argmin(axis=1)
        wanted = np.stack([points[nearest == at].mean(axis=0) for at in range(4)])
    assert np.allclose(clusters.settled_centres(table, "features", start), wanted, atol=1e-6)


def plain_history(rows, columns, measured):
    """The same profile from pandas, over all rows up to each day anew."""
    wanted = {}
    for day in sorted({row["day"] for row in rows}):
        held = [row for row in rows if row["day"] <= day]
        for c in columns:
            values = [row[c] for row in held if row[c] is not None]
            # NaN is one value, and -0.0 equals 0.0.
            distinct = len({"nan" if value != value else value for value in values})
            mean = stddev = None
            if c in measured and values:
                mean = float(np.mean(values))
                stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
            wanted[day, c] = (len(held), len(held) - len(values), distinct, mean, stddev)
    return wanted


def assert_history(found, wanted):
    assert {(row.day, row.column_name) for row in found} == wanted.keys() and len(found) == len(wanted)
    for row in found:
        rows, nulls, distinct, mean, stddev = wanted[row.day, row.column_name]
        assert (row.row_count, row.null_count) == (rows, nulls)
        assert abs(row.distinct_count - distinct) <= 0.05 * distinct
        for got, want in ((row.mean, mean), (row.stddev, stddev)):
            assert (got is None) == (want is None)
            assert want is None or got == pytest.approx(want, rel=1e-9, abs=1e-9, nan_ok=True), (row.day, row.column_name)


def test_summaries_of_batches_add_up(spark, scratch):
    """Rows of three days in three batches, one of them late; the last day has a NaN. Made up for the test."""
    chance = random.Random(2)
    rows = [{"day": date(2026, 6, 1 + at % 3), "name": f"n{at % 50}", "value": 1e6 + chance.random()} for at in range(900)]
    rows += [{"day": date(2026, 6, 4), "name": None, "value": value} for value in (math.nan, 0.0, -0.0, None)]
    rows.append({"day": date(2026, 5, 1), "name": None, "value": None})
    chance.shuffle(rows)
    for at in range(3):
        batch = spark.createDataFrame(rows[at::3], "day DATE, name STRING, value DOUBLE")
        daily_summaries(batch, batch["day"], ["name", "value"], ["value"]).write.parquet(f"{scratch}/part={at}")
    found = profile_history(spark.read.parquet(scratch)).collect()
    assert_history(found, plain_history(rows, ["name", "value"], ["value"]))


def test_history_of_scored_rows_reads_new_files_only(spark, small_dir, scratch):
    rows = pd.read_parquet(f"{small_dir}/scored_rows.parquet")
    os.makedirs(f"{scratch}/scored_rows.parquet")
    columns, measured = ["row_id", "run_id", "label", "prediction", "score"], ["label", "prediction", "score"]
    listed = [{"day": at.date(), **{c: None if pd.isna(v) else v for c, v in zip(columns, row, strict=True)}}
              for at, *row in rows[["scored_at", *columns]].itertuples(index=False, name=None)]
    half = len(rows) // 2
    for at, part in enumerate((slice(0, half), slice(half, None))):
        rows[part].to_parquet(f"{scratch}/scored_rows.parquet/{at}.parquet", coerce_timestamps="us")
        found = streams.scoring_history(spark, scratch, f"{scratch}/work").collect()
        seen = listed[: part.stop or len(rows)]
        last = max(row["day"] for row in seen)
        assert {row.row_count for row in found if row.day == last} == {len(seen)}
    assert len([name for name in os.listdir(f"{scratch}/work/summaries") if name.startswith("batch_id=")]) == 2
    wanted = plain_history(listed, columns, measured)
    assert_history(found, {key: value for key, value in wanted.items()})


def test_a_large_month_has_many_files_and_old_copies_are_listed(spark, scratch):
    day = datetime(2020, 3, 6)
    columns = "quarter STRING, stock STRING, date STRING, open STRING, high STRING, low STRING, close STRING, volume STRING, received_at TIMESTAMP_NTZ"

    def quotes(month, count):
        return spark.createDataFrame([("1", f"T{at}", f"{month}/6/2020", "$1.5", "$2", "$1", f"${at}", str(at), day + timedelta(at)) for at in range(count)], columns)

    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = [spark.conf.get(size) for size in sizes]
    for size in sizes:
        spark.conf.set(size, "20kb")
    try:
        merge_into(spark, curate(quotes(3, 8_000).unionByName(quotes(4, 20))), scratch, 0)
    finally:
        for size, own in zip(sizes, before, strict=True):
            spark.conf.set(size, own)
    folders = {row.month: f"{scratch}/table/{row.folder}" for row in spark.read.parquet(f"{scratch}/months").collect()}
    files = {month: sum(name.endswith(".parquet") for name in os.listdir(path)) for month, path in folders.items()}
    assert files["2020-03"] > 4 and files["2020-04"] == 1
    assert outdated_folders(spark, scratch, 0).count() == 0
    merge_into(spark, curate(quotes(4, 30)), scratch, 1)
    assert [row.folder for row in outdated_folders(spark, scratch, 0).collect()] == [folders["2020-04"]]
    assert outdated_folders(spark, scratch, 1).count() == 0
    assert curated_table(spark, scratch).count() == 8_030


def test_quotes_of_one_task_are_parsed_by_many(spark, small_dir):
    curated = curate(spark.read.parquet(f"{small_dir}/stock_quotes.parquet").coalesce(1))
    assert "REPARTITION_BY_COL" in curated._jdf.queryExecution().executedPlan().toString()
