"""Quantiles, score ranges and matrices on skewed values, NaN and odd JSON lines, against plain computations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelab.operators import metrics, profiling
from tablelab.operators.ordering import range_cuts, range_number
from tablelab.operators.quantiles import exact_quantiles
from tablelab.sources.readers import read_json_lines
from tablelab.sources.records import parse_profiles

NAN = math.nan


def lower_quantile(values, share):
    """The smallest value with at least this share of the values at or below it; NaN ranks last."""
    ranked = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    return ranked[max(1, math.ceil(share * len(ranked))) - 1] if ranked else None


def same(a, b):
    return a == b or (a is not None and b is not None and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("band_values", [1, 1_000_000])
def test_exact_quantiles_equal_a_sort(spark, band_values):
    chance = random.Random(2)
    columns = {
        "even": [chance.uniform(-5, 5) for _ in range(3_000)],
        "skewed": [chance.random() ** 40 for _ in range(3_000)],
        "ties": [float(chance.randint(0, 2)) for _ in range(3_000)],
        "gaps": [chance.choice([None, chance.random()]) for _ in range(3_000)],
        "undefined": [chance.choice([NAN, math.inf, 1.0, -math.inf]) for _ in range(3_000)],
        "empty": [None] * 3_000,
    }
    df = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} DOUBLE" for c in columns))
    found = exact_quantiles(df, list(columns), (0.1, 0.5, 0.75), accuracy=40, band_values=band_values).collect()
    assert [row.column_name for row in sorted(found, key=lambda row: list(columns).index(row.column_name))] == list(columns)
    for row in found:
        values = columns[row.column_name]
        assert row.n == sum(v is not None for v in values)
        for share in (0.1, 0.5, 0.75):
            assert same(row[f"p{share}"], lower_quantile(values, share)), (row.column_name, share)


def test_quartile_on_nan_is_nan(spark):
    profile = {row.summary: row.x for row in profiling.profile_table(spark.createDataFrame([(1.0,), (3.0,), (NAN,)], "x DOUBLE")).collect()}
    assert profile["25%"] == 1.0 and profile["50%"] == 3.0 and math.isnan(profile["75%"])


def test_ranges_of_a_skewed_run_hold_equally_many_scores(spark):
    """99% of the scores lie below 0.001."""
    scores = spark.range(40_000).select(F.when(F.col("id") % 100 == 0, F.rand(1)).otherwise(F.rand(2) / 1000).alias("score"))
    cuts = scores.agg(range_cuts(F.col("score")).alias("cuts"))
    numbered = scores.crossJoin(cuts).select("score", range_number(F.col("score"), F.col("cuts")).alias("range"))
    sizes = [row["count"] for row in numbered.groupBy("range").count().collect()]
    assert len(sizes) == 256 and max(sizes) < 2 * 40_000 / 256
    ends = numbered.groupBy("range").agg(F.min("score").alias("low"), F.max("score").alias("high")).orderBy("range").collect()
    assert all(a.high < b.low for a, b in zip(ends[:-1], ends[1:], strict=True))


def test_threshold_table_of_skewed_and_odd_runs(spark):
    chance = random.Random(4)
    rows = [(chance.choice("ab"), chance.random() ** 30, float(chance.random() < 0.3)) for _ in range(4_000)]
    rows += [("a", NAN, 1.0), ("a", -3.0, 0.0), ("c", 0.5, 1.0), ("d", None, 1.0)]
    table = metrics.threshold_table(spark.createDataFrame(rows, "run STRING, score DOUBLE, label DOUBLE"), ["run"]).collect()
    assert [(row.threshold, row.P) for row in table if row.run == "d"] == [(None, 0)]
    for run in "abc":
        own = sorted((row for row in table if row.run == run), key=lambda row: row.idx)
        falling = sorted({s for r, s, _ in rows if r == run and s == s}, reverse=True)
        falling = [s for r, s, _ in rows if r == run and s != s] + falling
        assert len(own) == len(falling) and all(same(row.threshold, s) for row, s in zip(own, falling, strict=True))
        positives = negatives = 0
        seen = Counter((str(s), y) for r, s, y in rows if r == run)
        for row in own:
            positives += seen[str(row.threshold), 1.0]
            negatives += seen[str(row.threshold), 0.0]
            assert (row.cum_pos, row.cum_neg) == (positives, negatives)


def test_confusion_matrix_has_one_class_for_nan(spark):
    counts = metrics.confusion_counts(spark.createDataFrame([("r", x, NAN) for x in (NAN, 1.0, 1.0, -0.0)], "run STRING, label DOUBLE, prediction DOUBLE"), ["run"])
    matrix = {str(row.label): (row.predictions, row.rows) for row in metrics.confusion_matrix(counts, ["run"]).collect()}
    assert len(matrix) == 3 and all(len(classes) == len(rows) == 3 for classes, rows in matrix.values())
    assert matrix["1.0"][1] == [0, 0, 2] and matrix["nan"][1] == [0, 0, 1]


def test_json_objects_may_repeat_a_key(spark, tmp_path):
    """The last value of a repeated key counts; the lines are made up for the test."""
    lines = ['{"_id": "a", "age": 3, "age": 41, "isActive": true, "name": {"first": "Ann", "last": "Lee"}, "tags": ["x"]}', '{"_id": "b"} x', '{"_id": "c", "age": "7"}']
    profiles = parse_profiles(spark.createDataFrame([(line,) for line in lines], "line STRING")).collect()
    assert [(row["_id"], row.age, row.is_active) for row in profiles] == [("a", 41, True), ("c", None, False)]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    read = read_json_lines(spark, str(tmp_path / "lines.json")).collect()
    assert [row.corrupt for row in read] == [None, lines[1], None]
    assert (read[0].age, read[0].name_first, read[0].name_last, read[0].tags) == (41, "Ann", "Lee", ["x"])
