"""Column profiling: shape, missing values, statistics, distinct counts, frequencies.

Each profile but the distinct counts is one aggregate over all requested
columns, so a table is scanned once per profile rather than once per column.
Results are long tables (one row per column).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.operators.quantiles import approx_quantiles, exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TASK_VALUES = 1_000_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _stack(row: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with ``<field>_<i>`` columns into one row per column."""
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[F.col(f"{f}_{i}").cast(t).alias(f) for f, t in fields.items()],
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def missing_any(df: DataFrame) -> Column:
    """True when a row has a null in any column or a NaN in any floating column."""
    cond = F.lit(False)
    for f in df.schema.fields:
        cond = cond | _c(f.name).isNull()
        if isinstance(f.dataType, FLOAT_TYPES):
            cond = cond | F.isnan(_c(f.name))
    return cond


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (all rows) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_audit(df: DataFrame) -> DataFrame:
    """One row: total rows, rows with any null or NaN, and complete rows."""
    miss = missing_any(df)
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(miss).alias("rows_with_missing")).select(
        "total_rows", "rows_with_missing", (F.col("total_rows") - F.col("rows_with_missing")).alias("complete_rows")
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column (NaN and empty text are not null): column_name, null_count."""
    cols = list(columns or df.columns)
    row = df.agg(*[F.count_if(_c(c).isNull()).alias(f"null_count_{i}") for i, c in enumerate(cols)])
    return _stack(row, cols, {"null_count": "bigint"})


def variances(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sample variance (divisor n-1) per column; null for text and for fewer than two values."""
    cols = list(columns or df.columns)
    numeric = set(numeric_columns(df))
    aggs = [
        (F.var_samp(_c(c).cast("double")) if c in numeric else F.lit(None).cast("double")).alias(f"variance_{i}")
        for i, c in enumerate(cols)
    ]
    return _stack(df.agg(*aggs), cols, {"variance": "double"})


def _batch_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct non-null values; floating ones as their bits, with one NaN and one zero."""
    for batch in batches:
        values = batch.column(0).drop_null()
        if pa.types.is_floating(values.type):
            x = values.cast(pa.float64()).to_numpy() + 0.0
            values = pa.array(np.where(np.isnan(x), np.nan, x).view(np.int64))
        yield pa.RecordBatch.from_arrays([values if pa.types.is_nested(values.type) else values.unique()], names=["value"])


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column; doubles compare by value.

    Every column is counted in tasks of its own, and their number follows from the number of rows, which are counted when
    this is called. So a task holds at most about ``TASK_VALUES`` values, however large the table. Repeats within a batch
    go before the shuffle. Columnar files are still read once, a column at a time.
    """
    tasks = 1 + df.count() // TASK_VALUES
    counts = []
    for c in columns or df.columns:
        kind = df.schema[c].dataType
        held = T.LongType() if isinstance(kind, FLOAT_TYPES) else kind
        values = df.select(_c(c).alias("value")).mapInArrow(_batch_values, T.StructType([T.StructField("value", held)]))
        counts.append(
            values.repartition(tasks, "value").distinct().agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_count"))
        )
    return reduce(DataFrame.unionByName, counts)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (relative sd ``rsd``).

    Cells are unpivoted to (column, text) pairs and estimated with one sketch
    per column group: each task keeps one small sketch per column and only
    the sketches are shuffled, which is much cheaper than a wide row of
    sketches updated per input row.
    """
    cols = list(columns or df.columns)
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("v")) for c in cols]))
    )
    est = pairs.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name STRING")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 20_000) -> DataFrame:
    """Per numeric column: count, mean, stddev, min, q25, median, q75, max.

    Quartile q is the smallest value v with at least q of the values <= v.
    ``exact=False`` uses ``percentile_approx`` (one pass) instead.
    """
    cols = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        aggs += [
            F.count(x).alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    basic = _stack(
        df.agg(*aggs), cols, {"count": "bigint", "mean": "double", "stddev": "double", "min": "double", "max": "double"}
    )
    if exact:
        q = exact_quantiles(df, cols, accuracy=accuracy)
    else:
        q = approx_quantiles(df, cols, accuracy=accuracy)
    q = q.select("column_name", F.col("`p0.25`").alias("q25"), F.col("`p0.5`").alias("median"), F.col("`p0.75`").alias("q75"))
    return basic.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "median", "q75", "max"
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """q25, median, q75 per numeric column; rank error at most n / accuracy."""
    cols = list(columns or numeric_columns(df))
    q = approx_quantiles(df, cols, accuracy=accuracy)
    return q.select("column_name", F.col("`p0.25`").alias("q25"), F.col("`p0.5`").alias("median"), F.col("`p0.75`").alias("q75"))


# Row labels of the eleven-row profile, in order.
PROFILE_ROWS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max", "countDistinct", "variance", "NullValueCount"]


def profile_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Eleven-row profile with a ``summary`` label and one column per input column.

    Rows: count, mean, stddev, min, exact quartiles, max, distinct count,
    variance and null count. Numeric columns hold doubles. Text columns hold
    text: the counts as digits, min and max in code-point order, and null for
    the rest. One aggregate gives the moments, extremes and null counts;
    distinct counts and the two quantile passes are the other scans. The
    transposition works on the small per-column results.
    """
    cols = list(columns or df.columns)
    numeric = [c for c in numeric_columns(df) if c in cols]
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double") if c in numeric else _c(c)
        moments = {"mean": F.avg, "stddev": F.stddev_samp, "variance": F.var_samp}
        aggs += [
            F.count(x).alias(f"count_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
            F.count_if(_c(c).isNull()).alias(f"null_count_{i}"),
            *[(f(x) if c in numeric else F.lit(None)).alias(f"{name}_{i}") for name, f in moments.items()],
        ]
    # Values of both kinds travel as text, which keeps every digit of a double.
    fields = {f: "string" for f in ("count", "mean", "stddev", "min", "max", "variance", "null_count")}
    long = _stack(df.agg(*aggs), cols, fields).join(distinct_counts(df, cols), "column_name")
    quartiles = {"q25": "p0.25", "median": "p0.5", "q75": "p0.75"}
    if numeric:
        q = exact_quantiles(df, numeric).select("column_name", *[_c(p).alias(name) for name, p in quartiles.items()])
        long = long.join(q, "column_name", "left")
    else:
        long = long.select("*", *[F.lit(None).alias(name) for name in quartiles])
    sources = ["count", "mean", "stddev", "min", "q25", "median", "q75", "max", "distinct_count", "variance", "null_count"]
    cells = long.select(
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("summary"), F.lit(pos).alias("pos"), F.col(src).cast("string").alias("value"))
                    for pos, (label, src) in enumerate(zip(PROFILE_ROWS, sources, strict=True))
                ]
            )
        ),
    )
    wide = cells.groupBy("summary", "pos").pivot("column_name", cols).agg(F.first("value"))
    return wide.orderBy("pos").select("summary", *[(_c(c).cast("double") if c in numeric else _c(c)).alias(c) for c in cols])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per key value; a null key is its own group (partial, then final aggregation)."""
    return df.groupBy(*[_c(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long frequency table: column_name, value (as text), rows.

    Names not in the table are ignored. All columns are read in one scan,
    unpivoted to (column, text) pairs and counted with one aggregation.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name STRING, value STRING, rows BIGINT")
    pairs = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value")) for c in cols])
        )
    )
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per column pair over rows where both values are present.

    Uses ``regr_sxy / sqrt(regr_sxx * regr_syy)``, which is symmetric, ignores
    incomplete pairs and gives null (not an error) for a constant column or
    fewer than two complete rows. All pairs come from one aggregate.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = _c(a).cast("double"), _c(b).cast("double")
        aggs += [
            F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n_{i}"),
            F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"correlation_{i}"),
        ]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("col_a"),
                        F.lit(b).alias("col_b"),
                        F.col(f"n_{i}").alias("n"),
                        F.when(F.col(f"n_{i}") >= 2, F.col(f"correlation_{i}")).alias("correlation"),
                    )
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        )
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column as text (null is a value) and how many there are."""
    values = df.select(_c(column).cast("string").alias("value")).distinct()
    n = values.agg(F.count(F.lit(1)).alias("n_values"))
    return values.crossJoin(F.broadcast(n))
