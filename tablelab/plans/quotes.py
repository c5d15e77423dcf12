"""Weekly stock quotes delivered as text: parsing, series, calendars and curation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.functions.scalars import epoch_millis, relative_weekday, weekday_index
from tablelab.operators import chart_data, profiling
from tablelab.sources.records import parse_quotes
from tablelab.sources.views import register_view, select_where_equal
from tablelab.streaming.upsert import curate, curated_table, merge_into

TABLE = "stock_quotes"


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def rows_per_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.group_count(quotes(spark, base_dir), ["stock"])


def parsed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    q = parse_quotes(quotes(spark, base_dir))
    return q.select("stock", "date", "parsed_date", epoch_millis("parsed_date").alias("epoch_ms"))


def parsed_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    q = parse_quotes(quotes(spark, base_dir))
    return q.select("stock", "close", "close_value")


def date_parts(spark: SparkSession, base_dir: str, first_weekday: int = 6) -> DataFrame:
    q = parse_quotes(quotes(spark, base_dir))
    d = q.select("parsed_date").where("parsed_date IS NOT NULL").distinct()
    return d.select(
        "parsed_date",
        weekday_index("parsed_date").alias("weekday"),
        F.month("parsed_date").alias("month"),
        F.dayofmonth("parsed_date").alias("day"),
        relative_weekday("parsed_date", first_weekday).cast("int").alias("rel_weekday"),
    )


def calendar(spark: SparkSession, base_dir: str, first_weekday: str = "Mon") -> DataFrame:
    q = parse_quotes(quotes(spark, base_dir))
    return chart_data.calendar_grid(q, "parsed_date", first_weekday)


def _usable(spark: SparkSession, base_dir: str, tickers: Sequence[str] | None) -> DataFrame:
    q = parse_quotes(quotes(spark, base_dir))
    if tickers is not None:
        q = q.where(F.col("stock").isin(list(tickers)))
    return q.where(F.col("parsed_date").isNotNull() & F.col("close_value").isNotNull())


def closing_prices(spark: SparkSession, base_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Every usable row of the chosen tickers, numbered by date then arrival; no resampling."""
    q = _usable(spark, base_dir, tickers).select(
        "stock", F.col("parsed_date").alias("date"), F.col("close_value").alias("close"), "received_at"
    )
    series = chart_data.dated_series(q, "stock", "date", "close", tie=[F.col("received_at")], pos="pos")
    return series.select("stock", "pos", "date", "epoch_ms", "close", "received_at")


def ticker_domain(spark: SparkSession, base_dir: str, reverse: bool = False) -> DataFrame:
    return chart_data.category_domain(quotes(spark, base_dir), "stock", "received_at", reverse)


def ticker_rows(spark: SparkSession, base_dir: str, ticker: str = "CUOFE", view: str = "stock_quotes") -> DataFrame:
    """Raw rows of one ticker through a named view, the ticker bound as a parameter."""
    register_view(quotes(spark, base_dir), view)
    return select_where_equal(spark, view, ["stock", "date", "close"], "stock", ticker)


def series_job(spark: SparkSession, base_dir: str, tickers: Sequence[str] | None = None,
               out_dir: str | None = None) -> DataFrame:
    """One dated closing-price series per ticker, latest received row winning per date.

    Writes the raw row count per ticker (all rows) under ``out_dir``. Tickers
    are matched as bound values through ``isin``, never pasted into SQL.
    """
    out_dir = out_dir or scratch_path(spark, "quote_series")
    profiling.group_count(quotes(spark, base_dir), ["stock"]).write.mode("overwrite").parquet(f"{out_dir}/raw_counts")
    q = _usable(spark, base_dir, tickers)
    latest = q.groupBy("stock", F.col("parsed_date").alias("date")).agg(
        F.max(F.struct("received_at", "close_value")).alias("m")
    ).select("stock", "date", F.col("m.close_value").alias("close"))
    # A ticker has one row per date here, so its whole series is small enough for one window.
    seq = F.row_number().over(Window.partitionBy("stock").orderBy("date"))
    return latest.select("stock", "date", epoch_millis("date").alias("epoch_ms"), "close", seq.alias("seq"))


def curated_quotes(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the raw quotes into a curated table keyed by (stock, date) and read it back.

    Rows whose date does not parse go to a quarantine folder beside the table.
    """
    table_dir = table_dir or scratch_path(spark, "curated_quotes")
    merge_into(spark, curate(quotes(spark, base_dir)), table_dir, batch_id=0)
    return curated_table(spark, table_dir)


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

_DATE = (
    "CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END"
)


def _money(c: str) -> str:
    s = f"replace(replace({c}, '$', ''), ',', '')"
    return f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST({s} AS DOUBLE) END"


_EPOCH = "CAST(date_diff('day', DATE '1970-01-01', {d}) AS BIGINT) * 86400000"

GROUP_COUNT_SQL = "SELECT stock, count(*) AS rows FROM stock_quotes GROUP BY stock"

PARSE_DATES_SQL = f"""
SELECT stock, date, parsed_date, {_EPOCH.format(d='parsed_date')} AS epoch_ms
FROM (SELECT stock, date, {_DATE} AS parsed_date FROM stock_quotes)
"""

PARSE_CURRENCY_SQL = f"SELECT stock, close, {_money('close')} AS close_value FROM stock_quotes"

DATE_PARTS_SQL = f"""
SELECT parsed_date, CAST(isodow(parsed_date) - 1 AS INTEGER) AS weekday, CAST(month(parsed_date) AS INTEGER) AS month,
       CAST(day(parsed_date) AS INTEGER) AS day, CAST((isodow(parsed_date) - 1 - 6 + 7) % 7 AS INTEGER) AS rel_weekday
FROM (SELECT DISTINCT {_DATE} AS parsed_date FROM stock_quotes) WHERE parsed_date IS NOT NULL
"""

_USABLE = f"""
usable AS (SELECT stock, d AS date, c AS close, received_at
           FROM (SELECT stock, {_DATE} AS d, {_money('close')} AS c, received_at FROM stock_quotes)
           WHERE d IS NOT NULL AND c IS NOT NULL)
"""

PRICE_SERIES_SQL = f"""
WITH {_USABLE}
SELECT stock, CAST(row_number() OVER (PARTITION BY stock ORDER BY date, received_at) AS INTEGER) AS pos,
       date, {_EPOCH.format(d='date')} AS epoch_ms, close, received_at
FROM usable
"""

QUOTE_SERIES_SQL = f"""
WITH {_USABLE},
latest AS (SELECT stock, date, arg_max(close, received_at) AS close FROM usable GROUP BY stock, date)
SELECT stock, date, {_EPOCH.format(d='date')} AS epoch_ms, close,
       CAST(row_number() OVER (PARTITION BY stock ORDER BY date) AS INTEGER) AS seq
FROM latest
"""

CURATED_QUOTES_SQL = f"""
WITH typed AS (
  SELECT stock, {_DATE} AS date, {_money('open')} AS open, {_money('high')} AS high, {_money('low')} AS low,
         {_money('close')} AS close,
         CASE WHEN regexp_matches(volume, '^[+-]?[0-9]+$') THEN TRY_CAST(volume AS BIGINT) END AS volume,
         received_at
  FROM stock_quotes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock, date ORDER BY received_at DESC) AS rn
           FROM typed WHERE date IS NOT NULL)
SELECT stock, date, open, high, low, close, volume, received_at FROM ranked WHERE rn = 1
"""

CATEGORY_DOMAIN_SQL = """
SELECT stock, first_received, CAST(row_number() OVER (ORDER BY first_received, stock) AS INTEGER) AS pos
FROM (SELECT stock, min(received_at) AS first_received FROM stock_quotes GROUP BY stock)
"""

CALENDAR_GRID_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month_start
           FROM (SELECT {_DATE} AS d FROM stock_quotes) WHERE d IS NOT NULL),
g AS (SELECT month_start,
             CAST(month_start - CAST((isodow(month_start) - 1 + 7) % 7 AS INTEGER) AS DATE) AS grid_start,
             CAST(last_day(month_start) + CAST(6 - (isodow(last_day(month_start)) - 1 + 7) % 7 AS INTEGER) AS DATE)
               AS grid_end
      FROM m),
c AS (SELECT month_start, grid_start, CAST(unnest(generate_series(grid_start, grid_end, INTERVAL 1 DAY)) AS DATE)
             AS cell_date FROM g)
SELECT month_start, cell_date, monthname(month_start) AS month_name,
       CAST(date_diff('day', grid_start, cell_date) // 7 AS INTEGER) AS week,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(cell_date)] AS weekday_name,
       CASE WHEN date_trunc('month', cell_date) = month_start THEN CAST(day(cell_date) AS INTEGER) END AS day,
       isodow(cell_date) >= 6 AS is_weekend
FROM c
"""

SQL_VIEW_SQL = "SELECT stock, date, close FROM stock_quotes WHERE stock = 'CUOFE'"
