"""Column profiles of a growing table as it stood at the end of each day, from stored daily summaries that merge.

A summary holds, for a day and a column, counts, mean, squared deviations and a sketch of the distinct values. Summaries of
any parts of a table add up to those of the whole, so new rows are read once and never again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14


def daily_summaries(rows: DataFrame, day: Column, columns: Sequence[str], measured: Sequence[str]) -> DataFrame:
    """One row per day and column, for ``columns``; those in ``measured`` are numbers with a mean."""
    aggregates, entries = [], []
    for at, c in enumerate(columns):
        value = F.col(f"`{c}`")
        number = value.cast("double") if c in measured else F.lit(None).cast("double")
        # Adding 0 turns -0.0 into 0.0, which are one value.
        text = (value + F.lit(0.0) if c in measured else value).cast("string")
        parts = {
            "row_count": F.count(F.lit(1)),
            "null_count": F.count_if(value.isNull()),
            "mean": F.avg(number),
            "squares": F.var_pop(number) * F.count(number),
            "sketch": F.hll_sketch_agg(text, SKETCH_BITS),
        }
        aggregates += [part.alias(f"{name}_{at}") for name, part in parts.items()]
        entries.append(F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}_{at}").alias(name) for name in parts]))
    return rows.groupBy(day.alias("day")).agg(*aggregates).select("day", F.inline(F.array(*entries)))


def profile_history(summaries: DataFrame) -> DataFrame:
    """What all rows up to each day hold, per column, from the summaries of any number of parts.

    ``distinct_count`` is estimated, with a standard error below 1%. Mean and deviation (divisor n - 1) are NaN from the
    first day with a NaN on.
    """
    # Deviations within a day, between days and between parts are added up as squares, so no digits cancel out.
    values = F.col("row_count") - F.col("null_count")
    one_day = Window.partitionBy("column_name", "day")
    day_mean = F.sum(values * F.col("mean")).over(one_day) / F.nullif(F.sum(values).over(one_day), F.lit(0))
    gap = F.col("mean") - F.col("day_mean")
    daily = summaries.withColumn("day_mean", day_mean).groupBy("column_name", "day").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "null_count")],
        F.first("day_mean").alias("day_mean"),
        F.sum(F.col("squares") + values * gap * gap).alias("squares"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # One row per day and column, so the ordered windows are as short as the calendar.
    days = Window.partitionBy("column_name").orderBy("day")
    so_far, before = (days.rowsBetween(Window.unboundedPreceding, last) for last in (Window.currentRow, -1))
    known, known_before = F.sum(values).over(so_far), F.coalesce(F.sum(values).over(before), F.lit(0))
    total = values * F.col("day_mean")
    step = F.col("day_mean") - F.sum(total).over(before) / F.nullif(known_before, F.lit(0))
    apart = F.when(values > 0, F.col("squares") + F.coalesce(step * step * values * known_before / known, F.lit(0.0)))
    running = daily.select(
        "day", "column_name",
        *[F.sum(c).over(so_far).alias(c) for c in ("row_count", "null_count")],
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_count"),
        (F.sum(total).over(so_far) / F.nullif(known, F.lit(0))).alias("mean"),
        apart.alias("apart"),
    )
    return running.select(
        "day", "column_name", "row_count", "null_count", "distinct_count", "mean",
        F.when((values > 1), F.sqrt(F.sum("apart").over(so_far) / (values - 1))).alias("stddev"),
    )
