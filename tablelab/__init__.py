"""tablelab: table profiling, cleaning, feature preparation, classification,
clustering, model evaluation and chart-ready data on Apache Spark.

Every operator takes and returns Spark DataFrames (or Columns), so the same
code runs on a laptop session and on a cluster. Modules:

- ``tablelab.sources``: readers and writers for CSV, JSON lines, text, and the
  parsers that turn raw text records into typed rows.
- ``tablelab.functions``: column expressions (date and money parsing, age
  buckets, text cleaning, dictionary lookups) and SQL-callable functions.
- ``tablelab.operators``: profiling, selection, imputation, features, models,
  evaluation metrics and chart data.
- ``tablelab.plans``: end-to-end jobs that bind the operators to named tables.
- ``tablelab.streaming``: Structured Streaming jobs with restartable progress.
"""

__version__ = "0.1.0"
