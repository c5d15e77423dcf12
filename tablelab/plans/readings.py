"""Paired x/y readings: profile, panels and trend lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.context import read_table
from tablelab.operators import chart_data, profiling

TABLE = "paired_readings"


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_table(readings(spark, base_dir))


def panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return chart_data.paired_panels(readings(spark, base_dir), "reading_id")


def trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return chart_data.trend_lines(chart_data.paired_panels(readings(spark, base_dir), "reading_id"))


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

_PAIRS = [("I", "xi", "yi"), ("II", "xii", "yii"), ("III", "xiii", "yiii"), ("IV", "xiv", "yiv")]
_COLUMNS = ["reading_id", "xi", "yi", "xii", "yii", "xiii", "yiii", "xiv", "yiv"]

PAIRED_PANELS_SQL = "\nUNION ALL\n".join(
    f"SELECT reading_id, '{p}' AS panel, {x} AS x, {y} AS y FROM paired_readings" for p, x, y in _PAIRS
)

TREND_LINES_SQL = f"""
WITH panels AS ({PAIRED_PANELS_SQL}),
fit AS (SELECT panel, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM panels GROUP BY panel)
SELECT panel, CAST(pt AS INTEGER) AS pt, -0.5 + pt * 21.0 / 9 AS x, intercept + slope * (-0.5 + pt * 21.0 / 9) AS y,
       slope, intercept
FROM fit, range(10) r(pt)
"""

_STATS = [
    ("count", "CAST(count({c}) AS DOUBLE)"),
    ("mean", "avg({c})"),
    ("stddev", "stddev_samp({c})"),
    ("min", "CAST(min({c}) AS DOUBLE)"),
    ("25%", "CAST(quantile_disc({c}, 0.25) AS DOUBLE)"),
    ("50%", "CAST(quantile_disc({c}, 0.5) AS DOUBLE)"),
    ("75%", "CAST(quantile_disc({c}, 0.75) AS DOUBLE)"),
    ("max", "CAST(max({c}) AS DOUBLE)"),
    ("countDistinct", "CAST(count(DISTINCT {c}) AS DOUBLE)"),
    ("variance", "var_samp({c})"),
    ("NullValueCount", "CAST(count(*) - count({c}) AS DOUBLE)"),
]

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS summary, "
    + ", ".join(f"{expr.format(c=c)} AS {c}" for c in _COLUMNS)
    + " FROM paired_readings"
    for label, expr in _STATS
)
