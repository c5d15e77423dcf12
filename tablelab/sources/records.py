"""Parsers that turn raw text records into typed rows.

All parsing is done with column expressions, so it runs inside Spark's
generated code and a bad field yields null (or a quarantined row) instead of
an exception.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalars import (
    DECIMAL,
    encode_dictionary,
    parse_currency,
    parse_us_date,
    to_decimal,
    to_whole,
)

# Tumour sample record fields after the id, in file order; the last is the class.
TUMOUR_FEATURES = ["thickness", "size", "shape", "madh", "epsize", "bnuc", "bchrom", "nNuc", "mit"]
TUMOUR_CLASS = "clas"
TUMOUR_FIELD_COUNT = 11
TUMOUR_MISSING_FIELD = 6

SPECIMEN_MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


# A tumour record line: an id without commas, then ten comma-separated
# decimal numbers, each with optional surrounding spaces.
TUMOUR_RECORD = r"^[^,]*(, *[+-]?[0-9]+(\.[0-9]+)? *){10}\z"


def tumour_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag each tumour line as a record or not and parse the numeric fields.

    A record splits on commas into exactly 11 fields, field 6 is not ``?``,
    and fields 1..10, with surrounding spaces trimmed, are each an optional
    sign, digits and an optional decimal fraction. The whole test is one
    anchored regular expression, so a filter on it stays cheap wherever the
    optimiser places it. Adds the nine features and ``clas`` as doubles
    (null when the line is not a record) and ``is_record``.
    """
    names = TUMOUR_FEATURES + [TUMOUR_CLASS]
    line = F.col(line_col)
    ok = F.coalesce(line.rlike(TUMOUR_RECORD), F.lit(False))
    f = _fields(line)
    return lines.select(
        "*",
        *[
            F.when(ok, F.trim(F.try_element_at(f, F.lit(i + 2))).try_cast("double")).alias(n)
            for i, n in enumerate(names)
        ],
        ok.alias("is_record"),
    )


def parse_tumour_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that are records: nine features and ``clas``, id dropped."""
    return (
        tumour_records(lines, line_col)
        .where("is_record")
        .select(*TUMOUR_FEATURES, TUMOUR_CLASS)
    )


def quarantined_tumour_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are not records, unchanged."""
    return tumour_records(lines, line_col).where(~F.col("is_record")).select(line_col)


def binarize(c: Column | str, positive: float = 4.0) -> Column:
    """1.0 where the value equals ``positive``; 0.0 for any other value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def specimen_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split flower measurement lines by position.

    Adds ``n_fields``, the raw texts ``f0``..``f4`` (null when absent), the
    four measurements as doubles (null unless a decimal number), ``species``
    (field 4 as written) and ``class`` (0, 1, 2 for the three species names,
    case ignored, spaces not; else null).
    """
    f = _fields(F.col(line_col))
    raw = [F.try_element_at(f, F.lit(i + 1)) for i in range(5)]
    return lines.select(
        "*",
        F.size(f).alias("n_fields"),
        *[r.alias(f"f{i}") for i, r in enumerate(raw)],
        *[to_decimal(raw[i], DECIMAL).alias(n) for i, n in enumerate(SPECIMEN_MEASUREMENTS)],
        raw[4].alias("species"),
        encode_dictionary(raw[4]).alias("class"),
    )


def usable_specimens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows fit for training: five fields, four decimal measurements and a known species.

    Keeps the raw line (a stable key for seeded splits), the four
    measurements and ``label``, the species code as a double.
    """
    s = specimen_fields(lines, line_col)
    ok = (F.col("n_fields") == 5) & F.col("class").isNotNull()
    for m in SPECIMEN_MEASUREMENTS:
        ok = ok & F.col(m).isNotNull()
    return s.where(ok).select(line_col, *SPECIMEN_MEASUREMENTS, F.col("class").cast("double").alias("label"))


STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def json_object_fields(line: Column | str, fields: Sequence[str] = ()) -> Column:
    """The named fields of a line that is exactly one standard JSON object, as a struct of VARIANT values.

    Null for any other line. An object may repeat a key; its last value
    counts. The line is read as the first item of a list whose second item
    holds a mark that no line can guess, so text after the object cannot pass.
    """
    line = F.col(line) if isinstance(line, str) else line
    mark = F.md5(line)
    schema = ", ".join(f"`{name}`: variant" for name in [*fields, "_mark"])
    marked = F.concat(F.lit("["), line, F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    items = F.from_json(marked, f"array<struct<{schema}>>", STRICT_JSON)
    alone = (F.size(items) == 2) & (F.try_variant_get(F.try_element_at(items, F.lit(2))["_mark"], "$", "string") == mark)
    return F.when(alone, F.try_element_at(items, F.lit(1)))


def text_value(value: Column) -> Column:
    """The text of a VARIANT value; a number or flag gives its own text."""
    return F.try_variant_get(value, "$", "string")


def whole_value(value: Column) -> Column:
    """A VARIANT value as BIGINT when it is a JSON number without a fraction, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def parse_profiles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid profile JSON lines as typed rows; invalid lines are dropped.

    ``is_active`` is true only when ``isActive`` is the JSON literal true.
    """
    names = ["_id", "age", "gender", "eyeColor", "isActive", "about"]
    parsed = lines.select(json_object_fields(line_col, names).alias("v")).where(F.col("v").isNotNull())
    active = F.col("v.isActive")
    return parsed.select(
        text_value(F.col("v._id")).alias("_id"),
        whole_value(F.col("v.age")).alias("age"),
        text_value(F.col("v.gender")).alias("gender"),
        text_value(F.col("v.eyeColor")).alias("eyeColor"),
        F.coalesce(
            (F.schema_of_variant(active) == "BOOLEAN") & F.try_variant_get(active, "$", "boolean"), F.lit(False)
        ).alias("is_active"),
        text_value(F.col("v.about")).alias("about"),
    )


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Typed quote values next to the raw text.

    Adds ``parsed_date`` (month/day/4-digit year, real dates only),
    ``open_value``, ``high_value``, ``low_value``, ``close_value`` (money text
    with '$' and ',' removed) and ``volume_value`` (whole number).
    """
    return quotes.select(
        "*",
        parse_us_date("date").alias("parsed_date"),
        *[parse_currency(c).alias(f"{c}_value") for c in ("open", "high", "low", "close")],
        to_whole("volume").alias("volume_value"),
    )
