"""Filling missing values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalars import lookup


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def fill_mean(df: DataFrame, column: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Fill null or NaN values of ``column`` with the mean of the present values.

    Returns ``(filled, report)``. ``filled`` adds ``output`` as a double:
    present values unchanged, missing ones replaced by the mean (still null
    if every value is missing). The mean is one aggregate row joined back by
    broadcast, so the input is never brought to the driver. ``report`` has
    the mean and the missing counts before and after.
    """
    x = _c(column).cast("double")
    mean = df.agg(F.avg(F.when(~_missing(x), x)).alias("_fill_mean"))
    filled = df.crossJoin(F.broadcast(mean)).withColumn(
        output, F.when(_missing(x), F.col("_fill_mean")).otherwise(x)
    ).drop("_fill_mean")
    report = filled.agg(
        F.lit(column).alias("column_name"),
        F.avg(F.when(~_missing(x), x)).alias("mean"),
        F.count_if(_missing(x)).alias("missing_before"),
        F.count_if(_missing(F.col(f"`{output}`"))).alias("missing_after"),
    )
    return filled, report


def fill_from_lookup(
    df: DataFrame, column: str, key: str, mapping: Mapping[str, str], output: str, default: str | None = None
) -> DataFrame:
    """``output`` = ``column`` when present, else ``mapping[key]``, else ``default``."""
    return df.withColumn(output, F.coalesce(_c(column), lookup(_c(key), mapping), F.lit(default).cast("string")))
