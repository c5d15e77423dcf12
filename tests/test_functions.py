"""Scalar expressions on small hand-made rows, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelab.functions import scalars, sql


def column_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_text_removes_urls_first(spark):
    text = ["Go to https://example.com/a1 now, 42 times!", None, "Café x1 ab abc"]
    got = column_values(spark, text, "t STRING", scalars.clean_text("t"))
    assert got == [" now times ", None, "Caf abc"]


def test_parse_us_date(spark):
    raw = ["1/7/2011", "01/07/2011", "2/30/2011", "junk", "2011-01-07", "13/1/2020", "", None, "1/7/20111"]
    got = column_values(spark, raw, "d STRING", scalars.parse_us_date("d"))
    assert got == [dt.date(2011, 1, 7), dt.date(2011, 1, 7)] + [None] * 7
    ms = column_values(spark, raw[:1], "d STRING", scalars.epoch_millis(scalars.parse_us_date("d")))
    assert ms == [1294358400000]


def test_parse_currency(spark):
    raw = ["$16.42", "16.42", "$1,200.50", "n/a", "", None, "$-3"]
    got = column_values(spark, raw, "c STRING", scalars.parse_currency("c"))
    assert got == [16.42, 16.42, 1200.5, None, None, None, -3.0]


def test_age_bucket_and_label(spark):
    ages = [0, 10, 11, 20, 21, 100, 101, 500, None, -1]
    got = column_values(spark, ages, "a BIGINT", scalars.age_bucket("a"))
    assert got == [0, 0, 1, 1, 2, 9, 10, 10, None, None]
    labels = column_values(spark, ages, "a BIGINT", scalars.age_group_label(scalars.age_bucket("a")))
    assert labels[:8] == ["0-10", "0-10", "11-20", "11-20", "21-30", "91-100", ">100", ">100"]
    assert labels[8:] == [None, None]


def test_encode_dictionary_ignores_case_not_spaces(spark):
    names = ["IRIS-SETOSA", "Iris-virginica", "rose", "Iris-setosa ", None]
    assert column_values(spark, names, "s STRING", scalars.encode_dictionary("s")) == [0, 2, None, None, None]


def test_lookup_with_default(spark):
    got = column_values(spark, ["a", "z", None], "k STRING", scalars.lookup("k", {"a": "A"}, default="?"))
    assert got == ["A", "?", "?"]


def test_relative_weekday_never_negative(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    got = column_values(spark, days, "d DATE", scalars.relative_weekday("d", 6))
    assert got == [1, 2, 3, 4, 5, 6, 0]


def test_sql_functions_have_no_python_step(spark):
    sql.register_age_group(spark, "age_group_t")
    sql.register_size_for_type(spark, "size_for_type_t")
    df = spark.sql(
        "SELECT age_group_t(a) AS g, size_for_type_t(t) AS s FROM VALUES (25, 'Grocery Store'), (NULL, 'x') AS v(a, t)"
    )
    assert [tuple(r) for r in df.collect()] == [("21-30", "Mediaum"), (None, None)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize("line,ok", [
    ("1000025,5,1,1,1,2,1,3,1,1,2", True),
    ("1000025, 5 ,1,1,1,2,1,3,1,1,2", True),
    ("1000025,5,1,1,1,2,?,3,1,1,2", False),
    ("1000025,5,1,1,1,2,1O,3,1,1,2", False),
    ("1000025,5,1,1,1,2,3.5.1,3,1,1,2", False),
    ("1000025,5,1,1,1,2,NaN,3,1,1,2", False),
    ("1000025,5,1,1,1,2,,3,1,1,2", False),
    ("1000025,5,1,1,1,2", False),
    ("", False),
    ("1000025,5,1,1,1,2,1,3,1,1,2\r", False),
    ("1000025,-5,+1,1.5,1,2,1,3,1,1,4", True),
])
def test_tumour_record_rule(spark, line, ok):
    from tablelab.sources.records import tumour_records
    df = spark.createDataFrame([(line,)], "line STRING")
    assert tumour_records(df).first()["is_record"] is ok
