"""Exact and approximate quantiles over many columns at once.

Exact quantiles here are the smallest value v with at least q of the values
<= v (``percentile_disc``). Instead of sorting each column in one task, a
quantile sketch gives a band of values that must hold the wanted one. While a
band may hold many values, the values below and inside it are counted and a
sketch of the inside gives a narrower one. Only the last band is put in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PROBS = (0.25, 0.5, 0.75)
BAND_VALUES = 1_000_000


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs=DEFAULT_PROBS, accuracy: int = 10_000) -> DataFrame:
    """One row per column with ``percentile_approx`` at each probability.

    The rank of each returned value is within ``n / accuracy`` of the exact
    rank. Output columns: column_name and one DOUBLE per probability named
    ``p<prob>``.
    """
    aggs = [
        F.percentile_approx(F.col(f"`{c}`").cast("double"), list(probs), accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs)
    stacked = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("qs"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    return stacked.select(
        "column_name", *[F.col("qs")[j].alias(f"p{p}") for j, p in enumerate(probs)]
    )


class _Band(NamedTuple):
    """The values from ``low`` to ``high`` of a column, which include the one of the given rank."""

    column: str
    place: int
    rank: int
    low: float
    high: float


def _ordered(column: str) -> Column:
    """A column's values as doubles, with NaN, which ranks after every number, as infinity for the sketches."""
    x = F.col(f"`{column}`").cast("double")
    return F.when(F.isnan(x), F.lit(math.inf)).otherwise(x)


def _inside(band: _Band) -> Column:
    return _ordered(band.column).between(F.lit(band.low), F.lit(band.high))


def _narrowed(df: DataFrame, bands: Sequence[_Band], slack: float, accuracy: int) -> list[_Band]:
    """Count the values below and inside each band, and let a sketch of the inside give a narrower one."""
    counts = df.agg(
        *[F.count_if(_ordered(b.column) < b.low).alias(f"below_{i}") for i, b in enumerate(bands)],
        *[F.count_if(_inside(b)).alias(f"inside_{i}") for i, b in enumerate(bands)],
    ).first()
    shares = [(b.rank - counts[f"below_{i}"]) / counts[f"inside_{i}"] for i, b in enumerate(bands)]
    ends = df.agg(
        *[
            F.percentile_approx(F.when(_inside(b), _ordered(b.column)), [max(0.0, q - slack), min(1.0, q + slack)], accuracy)
            for b, q in zip(bands, shares, strict=True)
        ]
    ).first()
    return [b._replace(low=low, high=high) for b, (low, high) in zip(bands, ends, strict=True)]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs=DEFAULT_PROBS, accuracy: int = 20_000, band_values: int = BAND_VALUES
) -> DataFrame:
    """Exact lower quantiles (``percentile_disc``) of many columns, distributed.

    Returns column_name, n and one DOUBLE per probability named ``p<prob>``
    (null when a column has no values). The target rank is ``max(1, ceil(q n))``,
    and NaN ranks after every number. The sketches run when this is called: one,
    and another each time that the rows exceed ``band_values`` by a factor of
    ``accuracy / 10``. The driver learns a few numbers for each column and probability.
    """
    probs, columns = list(probs), list(columns)
    slack = 4.0 / accuracy
    bracket = [end for p in probs for end in (max(0.0, p - slack), min(1.0, p + slack))]
    first = df.agg(
        *[F.count(F.col(f"`{c}`")).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.count_if(~F.isnan(F.col(f"`{c}`").cast("double"))).alias(f"numbers_{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(_ordered(c), bracket, accuracy).alias(f"ends_{i}") for i, c in enumerate(columns)],
    ).first()
    bands, known = [], []
    for i, c in enumerate(columns):
        n, ends = first[f"n_{i}"], first[f"ends_{i}"]
        for j, p in enumerate(probs):
            rank = max(1, math.ceil(p * n))
            if n and rank > first[f"numbers_{i}"]:
                known.append((c, j, math.nan))
            elif n:
                bands.append(_Band(c, j, rank, ends[2 * j], ends[2 * j + 1]))
    left = max((first[f"n_{i}"] for i in range(len(columns))), default=0) * 2.5 * slack
    while bands and left > band_values:
        bands = _narrowed(df, bands, slack, accuracy)
        left *= 2.5 * slack
    spark = df.sparkSession
    values = spark.createDataFrame(known, "column_name STRING, place INT, value DOUBLE")
    if bands:
        values = values.unionByName(_ranked(df, bands))
    wide = values.groupBy("column_name").pivot("place", list(range(len(probs)))).agg(F.first("value"))
    totals = spark.createDataFrame([(c, first[f"n_{i}"]) for i, c in enumerate(columns)], "column_name STRING, n BIGINT")
    return totals.join(wide, "column_name", "left").select(
        "column_name", "n", *[F.col(f"`{j}`").alias(f"p{p}") for j, p in enumerate(probs)]
    )


def _ranked(df: DataFrame, bands: Sequence[_Band]) -> DataFrame:
    """The value of each band's rank: column_name, place, value."""
    below = df.agg(*[F.count_if(_ordered(b.column) < b.low).alias(f"below_{i}") for i, b in enumerate(bands)]).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("band"), F.lit(b.column).alias("column_name"), F.lit(b.place).alias("place"),
                        (F.lit(b.rank) - F.col(f"below_{i}")).alias("rank"),
                    )
                    for i, b in enumerate(bands)
                ]
            )
        )
    )
    cells = F.array(*[F.when(_inside(b), F.struct(F.lit(i).alias("band"), _ordered(b.column).alias("value"))) for i, b in enumerate(bands)])
    counts = df.select(F.inline(F.array_compact(cells))).groupBy("band", "value").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("band").orderBy("value"))
    # One row for each column and probability.
    reached = counts.withColumn("upto", upto).join(F.broadcast(below), "band").where("upto >= rank")
    return reached.groupBy("column_name", "place").agg(F.min("value").alias("value"))
