"""Jobs around fitted models: drift of their inputs, calibration of their scores, choice of their penalty. Rows are made up for the tests."""

import math
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tablelab.operators.calibration import calibrate
from tablelab.plans import retail, scored, tumour


def rising(scores):
    """For each score, the highest over lower starts of the lowest mean over later ends, which is the best rising fit."""
    rows, hits = (np.array([own[at] for own in scores.values()], float) for at in (0, 1))
    count, total = np.concatenate([[0], np.cumsum(rows)]), np.concatenate([[0], np.cumsum(hits)])
    size = len(rows)
    return [max(min((total[b + 1] - total[a]) / (count[b + 1] - count[a]) for b in range(at, size)) for a in range(at + 1)) for at in range(size)]


def test_calibration_equals_the_formula(spark):
    chance = random.Random(4)
    rows = [(run, chance.randint(0, 60) / 60) for run in ("a", "b", None) for _ in range(500)]
    rows = [(run, score, float(chance.random() < score**2)) for run, score in rows]
    odd = [("a", None, 1.0), ("a", math.nan, 1.0), ("a", 0.5, None), ("a", 0.5, math.nan), ("b", -0.0, 1.0), ("c", 0.3, 2.0), ("d", None, None)]
    found = calibrate(spark.createDataFrame(rows + odd, "run_id STRING, score DOUBLE, label DOUBLE"), ["run_id"]).collect()
    scores = {}
    for run, score, label in rows + odd:
        if None not in (score, label) and not math.isnan(score + label):
            own = scores.setdefault(run, {}).setdefault(score + 0.0, [0, 0])
            own[0] += 1
            own[1] += label == 1
    wanted = {}
    for run, own in scores.items():
        own = dict(sorted(own.items()))
        wanted |= {(run, score): (*own[score], value) for score, value in zip(own, rising(own), strict=True)}
    assert len(found) == len(wanted) and {(row.run_id, row.score) for row in found} == wanted.keys()
    for row in found:
        count, hits, value = wanted[row.run_id, row.score]
        assert (row["rows"], row.positives) == (count, hits) and row.calibrated == pytest.approx(value)


def test_scored_rows_get_their_probability(spark, small_dir, scratch):
    found = scored.calibration_job(spark, small_dir, scratch).toPandas()
    assert found.calibrated.between(0, 1).all()
    for _, own in found.sort_values("score").groupby("run_id"):
        assert own.calibrated.is_monotonic_increasing and (own.rows * own.calibrated).sum() == pytest.approx(own.positives.sum())
    binary = pd.read_parquet(f"{small_dir}/scored_rows.parquet").query("task == 'binary'")
    written = spark.read.parquet(f"{scratch}/scored").toPandas()
    assert len(written) == len(binary) and (written.calibrated.isna() <= written.score.isna() | written.label.isna()).all()


def test_weights_come_from_the_catalogue(spark, small_dir, scratch):
    weights = {row.Item_Identifier: row.Item_Weight for row in retail.item_catalogue_job(spark, small_dir, scratch).collect()}
    for name in ("train", "test"):
        before = pd.read_parquet(f"{small_dir}/retail_{name}.parquet")
        after = spark.read.parquet(f"{scratch}/{name}").toPandas()
        assert list(after.columns) == list(before.columns) and len(after) == len(before) and after.Item_Weight.notna().all()
        mean = pd.read_parquet(f"{small_dir}/retail_train.parquet").Item_Weight.mean()
        wanted = before.Item_Weight.fillna(before.Item_Identifier.map(weights)).fillna(mean)
        assert np.allclose(np.sort(after.Item_Weight), np.sort(wanted))


def test_penalties(spark, small_dir, scratch):
    found = tumour.penalty_search_job(spark, small_dir, scratch, regularisations=(0.3, 0.01), folds=3).collect()
    number = re.compile(r"\s*[+-]?\d+(\.\d+)?\s*")
    fields = [line.split(",") for line in pd.read_parquet(f"{small_dir}/tumour_lines.parquet").line]
    records = sum(len(f) == 11 and f[6] != "?" and all(map(number.fullmatch, f[1:])) for f in fields)
    assert {row.records for row in found} == {records} and len(found) == 4
    assert [row.best for row in found].count(True) == 1 and min(found, key=lambda row: row.log_loss).best
    # The heavier penalty holds the probabilities nearer to one half.
    assert 0 < min(row.log_loss for row in found) < 0.3 < max(row.log_loss for row in found) < math.log(2)
    model, best = LogisticRegressionModel.load(f"{scratch}/model"), next(row for row in found if row.best)
    assert (model.getRegParam(), model.getElasticNetParam()) == (best.regularisation, best.mixing)
