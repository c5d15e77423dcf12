"""Profiling, imputation, features and metrics on small hand-made tables."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelab.operators import chart_data, features, imputation, metrics, profiling, selection
from tablelab.operators.ordering import running_totals


def test_quartiles_are_lower_quantiles(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x DOUBLE")
    row = profiling.summary_stats(df, ["x"]).first()
    assert (row["q25"], row["median"], row["q75"]) == (3.0, 5.0, 8.0)
    assert row["count"] == 10 and row["min"] == 1.0 and row["max"] == 10.0


def test_quartiles_of_an_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x DOUBLE")
    row = profiling.summary_stats(df, ["x"]).first()
    assert row["count"] == 0 and row["median"] is None and row["mean"] is None


def test_exact_quantiles_with_many_ties(spark):
    rows = [(float(i % 7),) for i in range(5000)]
    df = spark.createDataFrame(rows, "x DOUBLE")
    xs = sorted(r[0] for r in rows)
    import math
    want = [xs[max(1, math.ceil(q * len(xs))) - 1] for q in (0.25, 0.5, 0.75)]
    row = profiling.summary_stats(df, ["x"]).first()
    assert [row["q25"], row["median"], row["q75"]] == want


def test_distinct_counts_take_one_column_at_a_time(spark):
    df = spark.createDataFrame([(0.0, "a", None), (-0.0, "a ", None), (float("nan"), "A", None), (float("nan"), None, None)], "x DOUBLE, `y.z` STRING, n INT")
    found = profiling.distinct_counts(df)
    assert {row.column_name: row.distinct_count for row in found.collect()} == {"x": 2, "y.z": 3, "n": 0}
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_distinct_values_are_spread_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TASK_VALUES", 10)
    rows = [(x, str(x), [x]) for x in (0.0, -0.0, float("nan"), float("nan"), *map(float, range(1, 200)))] + [(None, None, None)]
    found = profiling.distinct_counts(spark.createDataFrame(rows, "x DOUBLE, y STRING, z ARRAY<DOUBLE>"))
    assert {row.column_name: row.distinct_count for row in found.collect()} == {"x": 201, "y": 202, "z": 201}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(value" in plan and ", 21), REPARTITION_BY_NUM" in plan


def test_profile_rows_are_not_widened_for_distinct_counts(spark):
    found = profiling.profile_table(spark.createDataFrame([(1.0, "a"), (1.0, "b"), (2.0, None)], "x DOUBLE, y STRING"))
    assert {row.summary: (row.x, row.y) for row in found.collect()}["countDistinct"] == (2.0, "2")
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_complete_rows_drops_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x DOUBLE")
    assert profiling.null_audit(df).first().asDict() == {"total_rows": 3, "rows_with_missing": 2, "complete_rows": 1}
    assert selection.complete_rows(df).count() == 1


def test_correlation_survives_constant_and_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (None, 9.0, 5.0)], "a DOUBLE, b DOUBLE, c DOUBLE")
    rows = {(r.col_a, r.col_b): r for r in profiling.pair_correlations(df, [("a", "b"), ("a", "c"), ("b", "a")]).collect()}
    assert rows[("a", "b")].n == 3 and rows[("a", "b")].correlation == pytest.approx(1.0)
    assert rows[("a", "c")].correlation is None
    assert rows[("b", "a")].correlation == pytest.approx(rows[("a", "b")].correlation)


def test_variances_null_for_text_and_single_value(spark):
    df = spark.createDataFrame([("x", 1.0, 2), ("y", None, 4)], "t STRING, one DOUBLE, two INT")
    got = {r.column_name: r.variance for r in profiling.variances(df).collect()}
    assert got == {"t": None, "one": None, "two": 2.0}


def test_mean_fill_leaves_present_values(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "w INT")
    filled, report = imputation.fill_mean(df, "w", "w_filled")
    assert [r.w_filled for r in filled.orderBy(F.col("w").asc_nulls_last()).collect()] == [1.0, 2.0, 1.5]
    rep = report.first()
    assert (rep["mean"], rep["missing_before"], rep["missing_after"]) == (1.5, 1, 0)


def test_mean_fill_all_missing_stays_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "w DOUBLE")
    filled, _ = imputation.fill_mean(df, "w", "f")
    assert [r.f for r in filled.collect()] == [None, None]


def test_indexing_by_frequency_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x STRING")
    test = spark.createDataFrame([("a",), ("z",), (None,)], "x STRING")
    model = features.fit_category_indexer(train, ["x"])
    assert list(model.labelsArray[0]) == ["c", "a", "b"]
    assert [r.x_index for r in model.transform(test).collect()] == [1.0, 3.0, 3.0]


def test_frequency_index_ties_by_value(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (2.0,), (2.0,), (3.0,)], "clas DOUBLE")
    got = {r.clas: r.label for r in features.frequency_index(df, "clas").collect()}
    assert got == {2.0: 0.0, 4.0: 1.0, 3.0: 2.0}


def test_split_is_deterministic_and_complete(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = df.select("k", features.split_column([F.col("k")], (0.7, 0.3), 7).alias("s"))
    b = df.repartition(13).select("k", features.split_column([F.col("k")], (0.7, 0.3), 7).alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.where("s = 'train'").count() / 20000
    assert 0.68 < share < 0.72
    other = df.select("k", features.split_column([F.col("k")], (0.7, 0.3), 8).alias("s"))
    assert a.exceptAll(other).count() > 0


def test_binary_cells(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 2 + [(None, 1.0)]
    df = spark.createDataFrame([("r",) + r for r in rows], "run STRING, label DOUBLE, prediction DOUBLE")
    c = metrics.binary_cells(df, ["run"]).first()
    assert (c.tp, c.fn, c.tn, c.fp, c.total) == (3, 1, 4, 2, 10)
    assert c.correct_ratio == pytest.approx(0.7)


@pytest.fixture
def four_scores(spark):
    rows = [("r", 0.9, 1.0), ("r", 0.8, 0.0), ("r", 0.7, 1.0), ("r", 0.1, 0.0)]
    return spark.createDataFrame(rows, "run STRING, score DOUBLE, label DOUBLE")


def test_curve_metrics(four_scores):
    t = metrics.threshold_table(four_scores, ["run"])
    assert metrics.roc_area_from_table(t, ["run"]).first().area == pytest.approx(0.75)
    assert metrics.pr_area_from_table(t, ["run"]).first().area == pytest.approx(0.791667, abs=1e-6)
    f1 = {r.threshold: r.f1 for r in metrics.f1_by_threshold(t, ["run"]).collect()}
    assert f1 == pytest.approx({0.9: 2 / 3, 0.8: 0.5, 0.7: 0.8, 0.1: 2 / 3})
    best = metrics.best_threshold(t, ["run"]).first()
    assert (best.threshold, best.f1, best.tp, best.fp, best.tn, best.fn) == (0.7, pytest.approx(0.8), 2, 1, 1, 0)
    pts = sorted((r.pt, r.fpr, r.tpr) for r in metrics.roc_curve(t, ["run"]).collect())
    assert pts[0] == (0, 0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    binned = metrics.binned_roc_area(four_scores, ["run"]).first().area
    assert binned == pytest.approx(0.75)


def test_curve_metrics_agree_with_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.linalg import Vectors
    import random
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 2), float(rnd.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame([("r", s, y) for s, y in rows], "run STRING, score DOUBLE, label DOUBLE")
    t = metrics.threshold_table(df, ["run"])
    raw = spark.createDataFrame([(Vectors.dense([1 - s, s]), y) for s, y in rows], ["rawPrediction", "label"])
    for name, fn in [("areaUnderROC", metrics.roc_area_from_table), ("areaUnderPR", metrics.pr_area_from_table)]:
        ev = BinaryClassificationEvaluator(metricName=name, numBins=0).evaluate(raw)
        assert fn(t, ["run"]).first().area == pytest.approx(ev, abs=1e-9)


def test_multiclass_weighting(spark):
    rows = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 2.0), (5.0, 0.0)]
    df = spark.createDataFrame([("r",) + r for r in rows], "run STRING, label DOUBLE, prediction DOUBLE")
    counts = metrics.confusion_counts(df, ["run"])
    m = metrics.multiclass_metrics(counts, ["run"]).first()
    got = (m.accuracy, m.weighted_precision, m.weighted_recall, m.weighted_f1, m.weighted_fpr)
    assert got == pytest.approx((0.6, 0.466667, 0.6, 0.52, 0.266667), abs=1e-6)
    per = {r["class"]: r for r in metrics.per_class_metrics(counts, ["run"]).collect()}
    assert per[5.0].precision == 0.0 and per[5.0].fpr == 0.0


def test_running_totals_spread_over_ranges(spark):
    rows = [("a", i, 1) for i in range(300)] + [("b", i, 2) for i in range(5)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT")
    out = running_totals(df, ["k"], [F.col("t")], F.floor(F.col("t") / 37), {"cum": F.col("v")}, "pos")
    got = {(r.k, r.t): (r.cum, r.pos) for r in out.collect()}
    assert got[("a", 299)] == (300, 300) and got[("b", 4)] == (10, 5) and got[(None, 1)] == (1, 1)
    assert all(got[("a", i)] == (i + 1, i + 1) for i in range(300))


def test_sorted_counts_share_ranks(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), ("y",), ("z",), (None,)], "t STRING")
    got = [(r.t, r.rows, r.rank) for r in selection.sorted_counts(df, "t").collect()]
    assert sorted(got[:2]) == [("x", 2, 1), ("y", 2, 1)]
    assert got[2:] == [(None, 1, 3), ("z", 1, 3)]


def test_rows_per_group_caps_each_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1), (None, 2)], "g STRING, v INT")
    out = selection.rows_per_group(df, ["g"], 4, [F.col("v")], ["g", "v"])
    counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {"a": 4, "b": 1, None: 1}


@pytest.mark.parametrize("first", range(7))
def test_calendar_matches_python(spark, first):
    dates = spark.createDataFrame([(dt.date(2014, m, 15),) for m in range(1, 13)], "d DATE")
    grid = chart_data.calendar_grid(dates, "d", first).collect()
    cal = calendar.Calendar(firstweekday=first)
    want = set()
    for m in range(1, 13):
        for d in cal.itermonthdates(2014, m):
            want.add((dt.date(2014, m, 1), d))
    got = {(r.month_start, r.cell_date) for r in grid}
    assert got == want
    assert all(r.day is None or r.day == r.cell_date.day for r in grid)
    if first == 0:
        assert len(grid) == 434 and sum(r.day is not None for r in grid) == 365
        jan = sorted(r.cell_date for r in grid if r.month_start == dt.date(2014, 1, 1))
        assert (len(jan), jan[0], jan[-1]) == (35, dt.date(2013, 12, 30), dt.date(2014, 2, 2))


def test_trend_line_of_a_known_line(spark):
    df = spark.createDataFrame([(1, float(x), 0.5 * x + 3) for x in range(1, 12)], "id INT, xi DOUBLE, yi DOUBLE")
    panels = chart_data.paired_panels(df, "id", {"I": ("xi", "yi")})
    pts = chart_data.trend_lines(panels).orderBy("pt").collect()
    assert len(pts) == 10 and pts[0].x == -0.5 and pts[-1].x == pytest.approx(20.5)
    assert pts[0].slope == pytest.approx(0.5) and pts[0].intercept == pytest.approx(3.0)


def test_runs_without_usable_rows_keep_their_row(spark):
    rows = [("full", 0.9, 1.0), ("full", 0.1, 0.0), ("no_positive", 0.5, 0.0), ("no_label", 0.5, None)]
    df = spark.createDataFrame(rows, "run STRING, score DOUBLE, label DOUBLE")
    table = metrics.threshold_table(df, ["run"])
    want = {"full": 1.0, "no_positive": None, "no_label": None}
    assert {r.run: r.area for r in metrics.roc_area_from_table(table, ["run"]).collect()} == want
    assert {r.run: r.area for r in metrics.pr_area_from_table(table, ["run"]).collect()} == want
    assert metrics.f1_by_threshold(table, ["run"]).where("run = 'no_label'").count() == 0


def test_binned_area_of_scores_outside_zero_and_one(spark):
    df = spark.createDataFrame([("r", s, float(s > 3)) for s in (-5.0, 2.0, 4.0, 9.0)], "run STRING, score DOUBLE, label DOUBLE")
    assert metrics.binned_roc_area(df, ["run"]).first().area == 1.0


def test_confusion_matrix_is_square(spark):
    df = spark.createDataFrame([("r", 0.0, 0.0), ("r", -0.0, 2.0), ("r", 2.0, 2.0), ("s", 1.0, float("nan"))],
                               "run STRING, label DOUBLE, prediction DOUBLE")
    matrix = metrics.confusion_matrix(metrics.confusion_counts(df, ["run"]), ["run"]).collect()
    assert {(r.run, str(r.label)): (str(r.predictions), r.rows) for r in matrix} == {
        ("r", "0.0"): ("[0.0, 2.0]", [1, 1]), ("r", "2.0"): ("[0.0, 2.0]", [0, 1]),
        ("s", "1.0"): ("[1.0, nan]", [0, 1]), ("s", "nan"): ("[1.0, nan]", [0, 0]),
    }


def test_joined_categories_equal_the_indexer(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x STRING")
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "x STRING")
    joined = {r.x: r.x_index for r in features.index_categories(rows, train, ["x"]).collect()}
    assert joined == {r.x: r.x_index for r in features.fit_category_indexer(train, ["x"]).transform(rows).collect()}


def test_profile_of_text_and_numbers(spark):
    df = spark.createDataFrame([("10", 1), ("9", 3), ("9", None), (None, 5)], "t STRING, n INT")
    got = {r.summary: (r.t, r.n) for r in profiling.profile_table(df).collect()}
    assert got == {
        "count": ("3", 3.0), "mean": (None, 3.0), "stddev": (None, 2.0), "min": ("10", 1.0), "25%": (None, 1.0),
        "50%": (None, 3.0), "75%": (None, 5.0), "max": ("9", 5.0), "countDistinct": ("2", 3.0),
        "variance": (None, 4.0), "NullValueCount": ("1", 1.0),
    }
