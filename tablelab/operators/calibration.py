"""Calibrated probabilities: the rising function of a score that fits the outcomes best (isotonic regression).

Neighbouring scores whose outcomes fall are pooled until none fall. That is done first in ranges of each group's scores, in
parallel, then over the pools that are left. A group of n rows leaves at most some n^(2/3) pools, because their shares are
different fractions of whole numbers that add up to n, so the second step stays small however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.context import scratch_path
from tablelab.operators.ordering import range_cuts, range_number


def pool(rows: Iterable[int], positives: Iterable[int]) -> list[int]:
    """For each place in order, the first place of its pool; the pools' shares of positives rise."""
    starts, counts, hits, sizes = [], [], [], []
    for at, (count, hit) in enumerate(zip(rows, positives, strict=True)):
        starts.append(at)
        counts.append(int(count))
        hits.append(int(hit))
        sizes.append(1)
        # Whole numbers, so that equal shares are found equal.
        while len(starts) > 1 and hits[-2] * counts[-1] >= hits[-1] * counts[-2]:
            starts.pop()
            for own in (counts, hits, sizes):
                last = own.pop()
                own[-1] += last
    return [start for start, size in zip(starts, sizes, strict=True) for _ in range(size)]


def _pooled(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("score", ignore_index=True)
    return group.assign(pool=pool(group["rows"], group["positives"]))


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An inner join on columns of the same names in which null matches null."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(right, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])).drop(*[f"_{k}" for k in keys])


def calibrate(df: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group of ``keys`` and different score: ``rows``, ``positives`` (label 1) and ``calibrated``, in 0 to 1.

    ``calibrated`` never falls as the score rises and has the least squared error to the labels. Rows with a null or NaN
    label or score are left out.
    """
    spark, keys = df.sparkSession, list(keys)
    s, y = F.col(score).cast("double"), F.col(label).cast("double")
    known = df.where(s.isNotNull() & ~F.isnan(s) & y.isNotNull() & ~F.isnan(y))
    # Adding 0 turns -0.0 into 0.0.
    counts = known.groupBy(*keys, (s + F.lit(0.0)).alias("score")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"))
    path = scratch_path(spark, "score-counts")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    cuts = counts.groupBy(*keys).agg(range_cuts(F.col("score")).alias("cuts"))
    ranged = _join(counts, cuts, keys).withColumn("range", range_number(F.col("score"), F.col("cuts"))).drop("cuts")
    schema = ranged.withColumn("pool", F.lit(0).cast("bigint")).schema
    path = scratch_path(spark, "score-pools")
    ranged.groupBy(*keys, "range").applyInPandas(_pooled, schema).write.parquet(path)
    first = spark.read.parquet(path)
    sums = [F.sum(c).alias(c) for c in ("rows", "positives")]
    left = first.groupBy(*keys, "range", F.col("pool").alias("part")).agg(F.min("score").alias("score"), *sums)
    schema = left.withColumn("pool", F.lit(0).cast("bigint")).schema
    path = scratch_path(spark, "calibrated-pools")
    left.groupBy(*keys).applyInPandas(_pooled, schema).write.parquet(path)
    second = spark.read.parquet(path)
    shares = second.groupBy(*keys, "pool").agg((F.sum("positives") / F.sum("rows")).alias("calibrated"))
    final = _join(second, shares, [*keys, "pool"]).select(*keys, "range", F.col("part").alias("pool"), "calibrated")
    return _join(first, final, [*keys, "range", "pool"]).select(*keys, "score", "rows", "positives", "calibrated")
