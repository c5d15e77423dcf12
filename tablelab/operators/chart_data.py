"""Chart-ready tables: one row per mark, computed as Spark jobs.

Drawing is left to any chart library; these operators produce the series,
axis extents, category domains, panels, trend lines and calendar grids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalars import SPECIES_STYLES, WEEKDAY_NAMES, epoch_millis, relative_weekday
from tablelab.operators.ordering import running_totals

# Wide x/y column pairs of the four reading panels.
PANELS = {"I": ("xi", "yi"), "II": ("xii", "yii"), "III": ("xiii", "yiii"), "IV": ("xiv", "yiv")}


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def weekday_number(first_weekday: int | str) -> int:
    """0..6 (Monday 0) from a number or a name such as ``"Mon"`` or ``"Sunday"``."""
    if isinstance(first_weekday, int):
        if not 0 <= first_weekday <= 6:
            raise ValueError("first_weekday must be 0..6")
        return first_weekday
    key = first_weekday.strip()[:3].title()
    if key not in WEEKDAY_NAMES:
        raise ValueError(f"unknown weekday {first_weekday!r}")
    return WEEKDAY_NAMES.index(key)


def dated_series(df: DataFrame, key: str, date: str, value: str, tie: Sequence[Column] = (), pos: str = "pos") -> DataFrame:
    """Number each key's rows 1, 2, ... by date (then ``tie``), and add epoch milliseconds.

    Numbering runs per (key, month) with running offsets, so one long series
    is spread over many tasks.
    """
    numbered = running_totals(
        df,
        [key],
        order=[_c(date), *tie],
        coarse=F.trunc(_c(date), "month"),
        row_number=pos,
    )
    return numbered.withColumn("epoch_ms", epoch_millis(_c(date)))


def category_domain(df: DataFrame, key: str, time: str, reverse: bool = False) -> DataFrame:
    """Distinct keys ordered by first arrival (ties by key text); ``pos`` 1.. or reversed."""
    firsts = df.groupBy(_c(key)).agg(F.min(_c(time)).alias("first_received"))
    numbered = running_totals(
        firsts,
        [],
        order=[F.col("first_received"), _c(key)],
        coarse=F.date_trunc("day", F.col("first_received")),
        row_number="pos",
    )
    if reverse:
        total = firsts.agg(F.count(F.lit(1)).alias("_n"))
        numbered = numbered.crossJoin(F.broadcast(total)).withColumn(
            "pos", (F.col("_n") + 1 - F.col("pos")).cast("int")
        ).drop("_n")
    return numbered.select(_c(key), "first_received", "pos")


def styled_points(df: DataFrame, x: str, y: str, cls: str, styles: Mapping[int, tuple[str, str]] = SPECIES_STYLES) -> DataFrame:
    """x, y and class per row, with a colour and legend name looked up from the class."""
    colour = F.create_map(*[a for k, (c, _) in styles.items() for a in (F.lit(k), F.lit(c))])
    legend = F.create_map(*[a for k, (_, n) in styles.items() for a in (F.lit(k), F.lit(n))])
    return df.select(
        _c(x).alias("x"),
        _c(y).alias("y"),
        _c(cls).cast("int").alias("class"),
        F.try_element_at(colour, _c(cls).cast("int")).alias("colour"),
        F.try_element_at(legend, _c(cls).cast("int")).alias("legend"),
    )


def axis_ranges(df: DataFrame, series: str, columns: Mapping[str, str]) -> DataFrame:
    """Per series, min and max of each column; ``columns`` maps an axis prefix to a column."""
    aggs = []
    for prefix, c in columns.items():
        aggs += [F.min(_c(c)).alias(f"{prefix}_min"), F.max(_c(c)).alias(f"{prefix}_max")]
    return df.groupBy(_c(series)).agg(*aggs)


def paired_panels(df: DataFrame, id_col: str, panels: Mapping[str, tuple[str, str]] = PANELS) -> DataFrame:
    """Wide x/y pairs to long (id, panel, x, y) rows, one per pair, nulls kept."""
    return df.select(
        _c(id_col),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("panel"), _c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"))
                    for p, (x, y) in panels.items()
                ]
            )
        ),
    )


def trend_lines(panels: DataFrame, n_points: int = 10, x_start: float = -0.5, x_end: float = 20.5) -> DataFrame:
    """Least-squares line of y on x per panel and ``n_points`` evenly spaced points on it.

    Only rows with both x and y are used; slope and intercept are null when x
    is constant.
    """
    fits = panels.groupBy("panel").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept")
    )
    step = (x_end - x_start) / (n_points - 1)
    pts = fits.select("panel", "slope", "intercept", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("pt"))
    x = F.lit(x_start) + F.col("pt") * F.lit(step)
    return pts.select(
        "panel",
        F.col("pt").cast("int").alias("pt"),
        x.alias("x"),
        (F.col("intercept") + F.col("slope") * x).alias("y"),
        "slope",
        "intercept",
    )


def calendar_grid(dates: DataFrame, date_col: str, first_weekday: int | str = 0) -> DataFrame:
    """Month grids padded to whole weeks for every month holding a date.

    A grid runs from the last ``first_weekday`` on or before the 1st to the
    day before the first ``first_weekday`` after the month's last day. One
    row per (month_start, cell_date) with month name, week number, weekday
    name, day of month (null for padding) and a weekend flag.
    """
    first = weekday_number(first_weekday)
    months = dates.select(F.trunc(_c(date_col), "month").alias("month_start")).where("month_start IS NOT NULL").distinct()
    start = F.date_sub(F.col("month_start"), relative_weekday(F.col("month_start"), first))
    last = F.last_day(F.col("month_start"))
    end = F.date_add(last, F.lit(6) - relative_weekday(last, first))
    cells = months.select(
        "month_start", start.alias("grid_start"), F.explode(F.sequence(start, end)).alias("cell_date")
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    in_month = F.trunc(F.col("cell_date"), "month") == F.col("month_start")
    return cells.select(
        "month_start",
        "cell_date",
        F.date_format("month_start", "MMMM").alias("month_name"),
        (F.datediff("cell_date", "grid_start") / 7).cast("int").alias("week"),
        F.element_at(names, F.weekday("cell_date") + 1).alias("weekday_name"),
        F.when(in_month, F.dayofmonth("cell_date")).alias("day"),
        (F.weekday("cell_date") >= 5).alias("is_weekend"),
    )
