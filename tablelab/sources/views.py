"""Named views queried with bound parameters."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def register_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a session temporary view and return its name."""
    df.createOrReplaceTempView(_ident(name).strip("`"))
    return name


def select_where_equal(
    spark: SparkSession, view: str, columns: Sequence[str], column: str, value
) -> DataFrame:
    """Rows of ``view`` whose ``column`` equals ``value``.

    The value is bound as a named parameter, never pasted into the SQL text,
    so quotes or SQL in it are only ever compared as data. The filter reaches
    the file scan as a pushed predicate.
    """
    cols = ", ".join(_ident(c) for c in columns)
    return spark.sql(
        f"SELECT {cols} FROM {_ident(view)} WHERE {_ident(column)} = :value",
        args={"value": value},
    )
