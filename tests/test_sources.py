"""Readers, writers and views on files the tests write themselves."""

import os

import pytest
from pyspark.sql import functions as F

from tablelab.sources import readers, records, sinks, views


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_headerless_csv_keeps_fields_apart(spark, scratch):
    path = write_lines(f"{scratch}/spec", "a.csv", [
        "5.1,3.5,1.4,0.2,Iris-setosa", "5.1,NA,1.4,?,Iris-setosa ", "4.9,3.0,1.4,0.2", "4.9,3.0,,0.2,",
    ])
    rows = [tuple(r) for r in readers.read_csv_headerless(spark, path).collect()]
    assert rows == [
        (5.1, 3.5, 1.4, 0.2, "Iris-setosa"),
        (5.1, None, 1.4, None, "Iris-setosa "),
        (4.9, 3.0, 1.4, 0.2, None),
        (4.9, 3.0, None, 0.2, None),
    ]


def test_json_lines_strict_types_and_corrupt(spark, scratch):
    # Invented profiles for the test.
    path = write_lines(f"{scratch}/json", "p.json", [
        '{"_id": "a1", "age": 37, "gender": " Male ", "name": {"first": "Ann", "last": "Bo"}, "tags": ["x", "y"]}',
        '{"_id": "a2", "age": "37", "eyeColor": "blue"}',
        '{"_id": "a3", "age": 37.5}',
        '{"_id": "a4", "age": 4',
        '[1, 2]',
    ])
    rows = readers.read_json_lines(spark, path).collect()
    assert rows[0]._id == "a1" and rows[0].age == 37 and rows[0].gender == " Male " and rows[0].tags == ["x", "y"]
    assert rows[0].name_first == "Ann" and rows[0].corrupt is None
    assert rows[1].age is None and rows[1].eyeColor == "blue" and rows[1].corrupt is None
    assert rows[2].age is None
    assert rows[3]._id is None and rows[3].corrupt == '{"_id": "a4", "age": 4'
    assert rows[4].corrupt == "[1, 2]"


def test_csv_sink_replaces_and_round_trips(spark, scratch):
    df = spark.createDataFrame(
        [(1, "a", None, 0.1), (1, "a", None, 0.1), (2, "", 3.5, None)], "id BIGINT, s STRING, x DOUBLE, y DOUBLE"
    )
    target = f"{scratch}/out"
    sinks.write_csv(df, target)
    sinks.write_csv(df, target)
    back = sinks.read_csv_typed(spark, target, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_inferred_csv_types(spark, scratch):
    path = write_lines(f"{scratch}/inf", "r.csv", ["a,b,c", "x,1,2.5", "y,,3.0"])
    df = readers.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "int", "double"]
    assert df.where(F.col("b").isNull()).count() == 1


def test_view_binds_value_not_sql(spark):
    df = spark.createDataFrame([("A", "1/1/2020", "$1"), ("B'; DROP", "x", "y")], "stock STRING, date STRING, close STRING")
    views.register_view(df, "quotes_t")
    assert views.select_where_equal(spark, "quotes_t", ["stock", "close"], "stock", "A").count() == 1
    assert views.select_where_equal(spark, "quotes_t", ["stock"], "stock", "x' OR '1'='1").count() == 0
    assert views.select_where_equal(spark, "quotes_t", ["stock"], "stock", "B'; DROP").count() == 1


def test_headerless_lines_keep_blank_lines_and_quotes(spark, scratch):
    spark.createDataFrame([("1.5,NA,3,4,\"rose ",), ("",), ("2",)], "value STRING").coalesce(1).write.text(f"{scratch}/lines")
    got = {tuple(r) for r in readers.read_csv_headerless(spark, f"{scratch}/lines").collect()}
    assert got == {(1.5, None, 3.0, 4.0, '"rose '), (None,) * 5, (2.0, None, None, None, None)}


@pytest.mark.parametrize(("line", "valid"), [
    ('{"a": 1}', True), (' {"a": 1, "a": 2} ', True), ('{"b": {"c": 1, "c": 2}}', True), ("{'a': 1}", False),
    ('{"a": 1,}', False), ('{"a": 1} {"b": 2}', False), ('{"a": 1}, "x"]', False), ("[1]", False), ("null", False), ("", False),
    ('{"a": NaN}', False), ('{"a": 1', False),
])
def test_lines_of_one_json_object(spark, line, valid):
    # Made-up lines, some of them broken on purpose.
    df = spark.createDataFrame([(line,)], "line STRING")
    assert df.select(records.json_object_fields("line", ["a"]).isNotNull()).first()[0] is valid
