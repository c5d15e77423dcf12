"""File readers.

Each reader returns a lazy DataFrame. Schemas can be passed explicitly so a
large input is not scanned twice (once to infer, once to read).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.scalars import DECIMAL, to_decimal
from tablelab.sources.records import json_object_fields, text_value, whole_value

# Column names of headerless flower measurement files, by position.
SPECIMEN_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    sampling_ratio: float = 1.0,
    schema: str | None = None,
) -> DataFrame:
    """Delimited text with a header row; column types inferred (or taken from ``schema``).

    Inference costs one extra pass; ``sampling_ratio`` < 1 trades accuracy for
    speed on large inputs, and an explicit ``schema`` avoids the pass entirely.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path)


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header row where every column stays text, spaces and symbols kept."""
    return spark.read.option("header", True).option("sep", sep).csv(path)


def read_csv_headerless(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = SPECIMEN_COLUMNS,
    numeric: Sequence[str] = SPECIMEN_COLUMNS[:4],
    sep: str = ",",
) -> DataFrame:
    """Headerless lines cut at each ``sep`` and read by position into named columns; quotes are plain text.

    Columns in ``numeric`` become doubles when the field is a decimal number and
    null otherwise (empty, ``NA``, ``?``), without affecting the rest of the row.
    Empty and missing trailing fields are null; other text is kept exactly as
    written. An empty line gives a row of nulls.
    """
    parts = F.split("value", re.escape(sep), -1)
    fields = {c: F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit("")) for i, c in enumerate(columns)}
    return read_text_lines(spark, path).select(
        *[(to_decimal(x, DECIMAL) if c in numeric else x).alias(c) for c, x in fields.items()]
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``, without the line break."""
    return spark.read.text(path, lineSep="\n")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines into typed profile columns, keeping invalid lines as corrupt records.

    Values are typed strictly: ``age`` is a BIGINT only when the JSON value is
    a number without a fraction, so a quoted or fractional age is null while
    the rest of the record is still read. A line that is not one JSON object
    gives nulls everywhere and its text in ``corrupt``.
    """
    names = ["_id", "age", "gender", "eyeColor", "name", "tags"]
    parsed = read_text_lines(spark, path).select("value", json_object_fields("value", names).alias("v"))
    return parsed.select(
        text_value(F.col("v._id")).alias("_id"),
        whole_value(F.col("v.age")).alias("age"),
        text_value(F.col("v.gender")).alias("gender"),
        text_value(F.col("v.eyeColor")).alias("eyeColor"),
        F.try_variant_get("v.name", "$.first", "string").alias("name_first"),
        F.try_variant_get("v.name", "$.last", "string").alias("name_last"),
        F.try_variant_get("v.tags", "$", "array<string>").alias("tags"),
        F.when(F.col("v").isNull(), F.col("value")).alias("corrupt"),
    )
