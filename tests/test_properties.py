"""Properties over generated rows: splits, confusion cells, fills and calendar weeks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelab.operators import chart_data, features, imputation, metrics

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=60), seed=st.integers(0, 10**6))
def test_split_is_disjoint_complete_and_keyed(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    tagged = df.select("k", features.split_column([F.col("k")], (0.7, 0.3), seed).alias("s")).collect()
    assert len(tagged) == len(keys)
    by_key = {}
    for r in tagged:
        assert r.s in ("train", "test")
        assert by_key.setdefault(r.k, r.s) == r.s


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([0.0, 1.0, None]), st.sampled_from([0.0, 1.0])),
                     min_size=1, max_size=40))
def test_confusion_cells_add_up(spark, rows):
    df = spark.createDataFrame(rows, "run STRING, label DOUBLE, prediction DOUBLE")
    for c in metrics.binary_cells(df, ["run"]).collect():
        assert c.tp + c.fp + c.tn + c.fn == c.total == c.correct + c.wrong
        want = sum(1 for r in rows if r[0] == c.run and r[1] is not None)
        assert c.total == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=30))
def test_fill_leaves_present_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, w DOUBLE")
    filled, _ = imputation.fill_mean(df, "w", "f")
    present = [v for v in values if v is not None]
    for r in filled.collect():
        if values[r.i] is not None:
            assert r.f == values[r.i]
        elif present:
            assert abs(r.f - sum(present) / len(present)) <= 1e-6 * max(1.0, abs(r.f))
        else:
            assert r.f is None


@SETTINGS
@given(day=st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2200, 12, 31)), first=st.integers(0, 6))
def test_calendar_grids_hold_whole_weeks(spark, day, first):
    dates = spark.createDataFrame([(day,)], "d DATE")
    cells = chart_data.calendar_grid(dates, "d", first).collect()
    assert len(cells) % 7 == 0
    assert sum(r.day is not None for r in cells) == (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1).__sub__(
        dt.timedelta(days=1)).day
    assert min(r.cell_date for r in cells).weekday() == first
