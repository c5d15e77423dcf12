"""Functions callable by name from SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``), not
Python UDFs: the optimiser inlines their bodies, so plans that use them have no
Python evaluation step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tablelab.functions.scalars import AGE_GROUP_LABELS, OUTLET_SIZE_BY_TYPE


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_age_group(spark: SparkSession, name: str = "age_group", labels: Sequence[str] = AGE_GROUP_LABELS) -> str:
    """``age_group(age BIGINT) -> STRING``: ten-year label, null for null or negative ages."""
    arr = ", ".join(_sql_str(x) for x in labels)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(age BIGINT) RETURNS STRING
        RETURN CASE WHEN age IS NULL OR age < 0 THEN NULL
                    ELSE try_element_at(array({arr}), CAST(least((age - 1) / 10, 10) AS INT) + 1) END"""
    )
    return name


def register_lookup(spark: SparkSession, name: str, mapping: Mapping[str, str]) -> str:
    """``name(key STRING) -> STRING``: exact dictionary lookup, null for misses."""
    whens = " ".join(f"WHEN {_sql_str(k)} THEN {_sql_str(v)}" for k, v in mapping.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(key STRING) RETURNS STRING "
        f"RETURN CASE key {whens} ELSE NULL END"
    )
    return name


def register_size_for_type(spark: SparkSession, name: str = "size_for_type") -> str:
    """``size_for_type(outlet_type STRING) -> STRING`` from the outlet size dictionary."""
    return register_lookup(spark, name, OUTLET_SIZE_BY_TYPE)
