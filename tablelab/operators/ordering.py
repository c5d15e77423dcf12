"""Ordered numbering and running totals without one task per key.

A window partitioned only by a key sorts each key in a single task, so one
hot key (or an unpartitioned window) serialises the work. These helpers split
the order into coarse ranges: totals per (key, range) are small, their
running offsets are computed on that small table, and the fine-grained window
runs per (key, range), which spreads a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def _q(name: str) -> str:
    return f"`{name}`"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    coarse: Column,
    sums: Mapping[str, Column] | None = None,
    row_number: str | None = None,
) -> DataFrame:
    """Add inclusive running sums (and optionally a row number) within ``keys``.

    ``order`` gives the row order within a key; ``coarse`` must never decrease
    along that order (for example the month of a date, or the negative of
    :func:`range_number` when ordering by falling score). Each entry of ``sums`` names an output column
    holding the running sum of its expression. ``row_number`` names a 1-based
    position column. Null keys form their own group.
    """
    sums = dict(sums or {})
    keys = list(keys)
    tmp = {name: f"_rt_v{i}" for i, name in enumerate(sums)}
    base = df.withColumn("_rt_c", coarse)
    for name, expr in sums.items():
        base = base.withColumn(tmp[name], expr)
    totals = base.groupBy(*[_q(k) for k in keys], "_rt_c").agg(
        F.count(F.lit(1)).alias("_rt_n"), *[F.sum(tmp[n]).alias(f"{tmp[n]}_t") for n in sums]
    )
    before = Window.partitionBy(*[_q(k) for k in keys]).orderBy("_rt_c").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *[F.col(_q(k)).alias(f"_rt_k{i}") for i, k in enumerate(keys)],
        F.col("_rt_c").alias("_rt_c2"),
        F.coalesce(F.sum("_rt_n").over(before), F.lit(0)).alias("_rt_off_n"),
        *[F.coalesce(F.sum(f"{tmp[n]}_t").over(before), F.lit(0)).alias(f"{tmp[n]}_off") for n in sums],
    )
    cond = [F.col("_rt_c").eqNullSafe(F.col("_rt_c2"))] + [
        F.col(_q(k)).eqNullSafe(F.col(f"_rt_k{i}")) for i, k in enumerate(keys)
    ]
    joined = base.join(offsets, on=reduce(lambda a, b: a & b, cond), how="inner")
    within = Window.partitionBy(*[_q(k) for k in keys], "_rt_c").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined
    for name in sums:
        out = out.withColumn(name, F.sum(tmp[name]).over(within) + F.col(f"{tmp[name]}_off"))
    if row_number:
        rn_window = Window.partitionBy(*[_q(k) for k in keys], "_rt_c").orderBy(*order)
        out = out.withColumn(row_number, (F.row_number().over(rn_window) + F.col("_rt_off_n")).cast("int"))
    drop = ["_rt_c", "_rt_c2", "_rt_off_n"] + [f"_rt_k{i}" for i in range(len(keys))]
    drop += list(tmp.values()) + [f"{t}_off" for t in tmp.values()]
    return out.drop(*drop)


def range_cuts(value: Column, ranges: int = RANGES) -> Column:
    """An aggregate: up to ``ranges - 1`` values, ascending, that cut a group into ranges of about equal row counts.

    They come from a quantile sketch, so their number and the sketch's size do not grow with the group.
    """
    return F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 20 * ranges)


def range_number(value: Column, cuts: Column, ranges: int = RANGES) -> Column:
    """How many of the ``cuts`` are at most ``value``, found by halving; it never falls as ``value`` rises."""
    steps = [1 << i for i in reversed(range((ranges - 1).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at),
    )


def competition_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Rank rows by ``value``: 1 + the number of rows with a strictly better value.

    Only the distinct values are ordered in one window, and there are few of
    them when ``value`` is a count (k distinct counts need at least k(k+1)/2
    rows behind them), so the serial part stays small.
    """
    distinct = df.groupBy(_q(value)).agg(F.count(F.lit(1)).alias("_cr_n"))
    order = F.col(_q(value)).desc() if descending else F.col(_q(value)).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = distinct.select(
        F.col(_q(value)).alias("_cr_v"),
        (F.coalesce(F.sum("_cr_n").over(before), F.lit(0)) + 1).cast("int").alias(name),
    )
    return df.join(ranks, F.col(_q(value)).eqNullSafe(F.col("_cr_v"))).drop("_cr_v")
