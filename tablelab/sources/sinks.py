"""Writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Timestamps are written with microseconds so a written table reads back equal.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite", sep: str = ",") -> None:
    """Write comma-separated files, one line per row, fields in column order.

    ``mode="overwrite"`` replaces whatever the target folder held, so writing
    twice leaves one copy. Nulls are written as empty fields and empty text
    as ``""``, so both survive a read with :func:`read_csv_typed`; spaces
    around text are kept.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_typed(spark, path: str, schema, header: bool = False, sep: str = ","):
    """Read files written by :func:`write_csv` back with a known schema.

    An unquoted empty field reads as null and a quoted empty field (``""``)
    as empty text, so both survive the round trip.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", "\u0000")
        .option("header", header)
        .option("sep", sep)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
