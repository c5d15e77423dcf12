"""Projections, filters, ordered limits and per-group samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.ordering import competition_rank


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def project(df: DataFrame, renames: Mapping[str, str], constants: Mapping[str, object] | None = None) -> DataFrame:
    """Keep the columns in ``renames`` (old name -> new name) and add constant columns."""
    cols = [_c(old).alias(new) for old, new in renames.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or a NaN in any floating column."""
    return df.na.drop(how="any")


def top_rows(df: DataFrame, order: Column, n: int, columns: Sequence[str], pos: str = "pos") -> DataFrame:
    """First ``n`` rows by ``order`` with their position 1..n.

    Sort plus limit plans as a distributed top-k (each task keeps its best n);
    only the n winners are numbered.
    """
    top = df.orderBy(order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(order)).cast("int").alias(pos), *[_c(c) for c in columns])


def rows_per_group(df: DataFrame, groups: Sequence[str], n: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Up to ``n`` rows from each group.

    ``row_number() <= n`` over the group is planned with a group limit before
    the shuffle, so a large group sends at most n rows per task.
    """
    w = Window.partitionBy(*[_c(g) for g in groups]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(n)).select(*[_c(c) for c in columns])


def sorted_counts(df: DataFrame, key: str, name: str = "rows", rank: str = "rank") -> DataFrame:
    """Rows per key, largest first, with competition rank (ties share a rank).

    Ordered by falling count, a null key first among equals.
    """
    counts = df.groupBy(_c(key)).agg(F.count(F.lit(1)).alias(name))
    ranked = competition_rank(counts, name, rank)
    return ranked.orderBy(F.col(name).desc(), _c(key).asc_nulls_first()).select(_c(key), name, rank)
