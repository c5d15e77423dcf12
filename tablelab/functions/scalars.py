"""Scalar column expressions.

Each function takes and returns a :class:`pyspark.sql.Column`, so it compiles
into Spark's generated code: no Python runs per row. Text that fails to parse
gives null instead of raising, which keeps ANSI-mode sessions safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Patterns end in \z (end of text): in Java regular expressions '$' would
# also accept a trailing line break.
# A decimal number: optional sign, digits, optional '.' followed by digits.
STRICT_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A decimal number that may also be written as '12.' or '.5'.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number with an optional sign.
WHOLE = r"^[+-]?[0-9]+\z"
# Month/day/year with one- or two-digit month and day and a four-digit year.
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Labels of the eleven ten-year age groups, bucket 0 to bucket 10.
AGE_GROUP_LABELS = [
    "0-10", "11-20", "21-30", "31-40", "41-50", "51-60",
    "61-70", "71-80", "81-90", "91-100", ">100",
]

# Outlet size assumed for each outlet type when the size is missing
# (spellings kept as the retail program writes them).
OUTLET_SIZE_BY_TYPE = {
    "Supermarket Type1": "High",
    "Supermarket Type2": "small",
    "Supermarket Type3": "small",
    "Grocery Store": "Mediaum",
}

# Numeric code of each flower species, keyed by the lower-cased name.
SPECIES_CODES = {"iris-setosa": 0, "iris-versicolor": 1, "iris-virginica": 2}

# Chart colour and legend name for each species code.
SPECIES_STYLES = {0: ("red", "setosa"), 1: ("green", "versicolor"), 2: ("blue", "virginica")}

# Weekday names, Monday first, as used in calendar cells.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: ColumnOrName, pattern: str = DECIMAL) -> Column:
    """Parse text as a double when it matches ``pattern``; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def to_whole(c: ColumnOrName) -> Column:
    """Parse text as a BIGINT when it is a whole number that fits; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE), c.try_cast("bigint"))


def parse_us_date(c: ColumnOrName) -> Column:
    """Month/day/4-digit-year text to DATE; bad shapes and impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(US_DATE), F.try_to_date(c, "M/d/yyyy"))


def epoch_millis(d: ColumnOrName) -> Column:
    """Milliseconds from 1970-01-01 to a DATE at midnight UTC, whatever the session zone."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86_400_000)


def parse_currency(c: ColumnOrName) -> Column:
    """Money text such as ``$1,200.50`` to a double; every '$' and ',' is dropped first."""
    return to_decimal(F.regexp_replace(_col(c), r"[$,]", ""))


def age_bucket(age: ColumnOrName) -> Column:
    """Ten-year bucket index: ``min(trunc((age - 1) / 10), 10)``; null for null or negative age."""
    age = _col(age)
    idx = F.least((age - F.lit(1)) / F.lit(10), F.lit(10.0)).cast("int")
    return F.when(age >= 0, idx).cast("int")


def age_group_label(bucket: ColumnOrName, labels: Sequence[str] = AGE_GROUP_LABELS) -> Column:
    """Label of a bucket index; null for null or out-of-range buckets."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), _col(bucket) + F.lit(1))


def lookup(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Exact dictionary lookup of a column's value; misses and nulls give ``default``."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    hit = F.try_element_at(F.create_map(*pairs), _col(c))
    return hit if default is None else F.coalesce(hit, F.lit(default))


def encode_dictionary(c: ColumnOrName, codes: Mapping[str, int] = SPECIES_CODES) -> Column:
    """Replace a name by its code, ignoring case only; unknown or null names give null."""
    lowered = {k.lower(): v for k, v in codes.items()}
    return lookup(F.lower(_col(c)), lowered).cast("int")


def clean_text(c: ColumnOrName) -> Column:
    """Cleaned copy of free text.

    Steps, in order: remove URLs (``http://`` or ``https://`` up to the next
    whitespace); turn every character that is not an ASCII letter or digit
    into a space; remove all-digit words; remove words of one or two
    characters; collapse whitespace runs to one space. No trimming, no case
    change.
    """
    x = F.regexp_replace(_col(c), r"https?://\S*", "")
    x = F.regexp_replace(x, r"[^A-Za-z0-9]", " ")
    x = F.regexp_replace(x, r"\b[0-9]+\b", "")
    x = F.regexp_replace(x, r"\b[A-Za-z0-9]{1,2}\b", "")
    return F.regexp_replace(x, r"\s+", " ")


def hour_start(ts: ColumnOrName) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour on the wall clock, independent of the session zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def weekday_index(d: ColumnOrName) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_col(d))


def relative_weekday(d: ColumnOrName, first_weekday: int) -> Column:
    """Weekday counted from ``first_weekday`` (0 = Monday); never negative."""
    return F.pmod(F.weekday(_col(d)) - F.lit(int(first_weekday)), F.lit(7))
