"""Flower measurement lines: encoding, chart series and multiclass models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.operators import chart_data, metrics, models
from tablelab.operators import features as feat
from tablelab.sources.records import SPECIMEN_MEASUREMENTS, specimen_fields, usable_specimens
from tablelab.sources.sinks import write_csv

TABLE = "specimen_lines"
SPLIT_SEED = 5043
N_CLASSES = 3


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def species_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    s = specimen_fields(lines(spark, base_dir), "line")
    return s.select("line", F.when(F.col("n_fields") >= 5, F.col("species")).alias("species"), F.col("class").alias("species_code"))


def _five_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return specimen_fields(lines(spark, base_dir), "line").where(F.col("n_fields") == 5)


def scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    return chart_data.styled_points(_five_field(spark, base_dir), "petal_length", "petal_width", "class")


def ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return chart_data.axis_ranges(_five_field(spark, base_dir), "class", {"x": "petal_length", "y": "petal_width"})


def zoom_chart_job(spark: SparkSession, base_dir: str, deepest: int = 6) -> DataFrame:
    """Specimens counted by class on grids of petal length and width, with cells of 1 / 2^zoom cm from zoom 0 to ``deepest``.

    Lines are counted once, in the finest cells; the coarser grids add those up.
    """
    rows = _five_field(spark, base_dir).where("petal_length IS NOT NULL AND petal_width IS NOT NULL")

    def cell(size: Column) -> Column:
        # From 2^52 on a double is whole anyway.
        return F.when(F.abs(size) < 2.0**52, F.floor(size).cast("double")).otherwise(size)

    places = {"x": "petal_length", "y": "petal_width"}
    finest = rows.groupBy("class", *[cell(F.col(c) * 2.0**deepest).alias(name) for name, c in places.items()]).agg(F.count(F.lit(1)).alias("specimens"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    side = F.pow(F.lit(2.0), deepest - F.col("zoom"))
    snapped = [(cell(F.col(name) / side) * side / 2.0**deepest).alias(name) for name in places]
    return levels.groupBy("zoom", *snapped, "class").agg(F.sum("specimens").alias("specimens"))


def _split(spark: SparkSession, base_dir: str, data: DataFrame | None = None):
    data = data if data is not None else usable_specimens(lines(spark, base_dir), "line")
    # Usable specimens have all four measurements by construction.
    data = feat.assemble(SPECIMEN_MEASUREMENTS, handle_invalid="keep").transform(data)
    return feat.train_test_split(data, ["line"], (0.7, 0.3), SPLIT_SEED)


def bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    data = usable_specimens(lines(spark, base_dir), "line")
    nonneg = F.lit(True)
    for m in SPECIMEN_MEASUREMENTS:
        nonneg = nonneg & (F.col(m) >= 0)
    train, test = _split(spark, base_dir, data.where(nonneg))
    scored = models.fit_persisted(models.naive_bayes(), train).transform(test)
    return scored.select("petal_length", "label", "prediction", models.probability_of_prediction().alias("probability"))


def forest(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _split(spark, base_dir)
    scored = models.fit_persisted(models.random_forest(seed=SPLIT_SEED), train).transform(test)
    return scored.select("petal_length", "petal_width", "label", "prediction",
                         models.probability_of_prediction().alias("probability"))


def network(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _split(spark, base_dir)
    est = models.perceptron(len(SPECIMEN_MEASUREMENTS), N_CLASSES)
    scored = models.fit_persisted(est, train).transform(test)
    return scored.select("petal_length", "petal_width", "label", "prediction")


def one_vs_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _split(spark, base_dir)
    scored = models.fit_persisted(models.one_vs_rest(), train).transform(test)
    return scored.select("petal_length", "petal_width", "label", "prediction")


def encoding_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the species name by its code and write headerless CSV, replacing the target.

    Lines with a wrong field count or an unknown species are quarantined
    beside the target. Returns the encoded rows (first four fields as text).
    """
    target = target or scratch_path(spark, "specimen_csv")
    s = specimen_fields(lines(spark, base_dir), "line")
    ok = (F.col("n_fields") == 5) & F.col("class").isNotNull()
    encoded = s.where(ok).select(
        F.col("f0").alias("sepal_length"),
        F.col("f1").alias("sepal_width"),
        F.col("f2").alias("petal_length"),
        F.col("f3").alias("petal_width"),
        F.col("class").alias("species_code"),
    )
    write_csv(encoded, f"{target}/encoded", header=False, mode="overwrite")
    s.where(~F.coalesce(ok, F.lit(False))).select("line").write.mode("overwrite").parquet(f"{target}/quarantine")
    return encoded


def one_vs_rest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit one-vs-rest logistic regression on training rows, report test metrics.

    Side tables under ``out_dir``: confusion counts and per-class metrics.
    """
    out_dir = out_dir or scratch_path(spark, "specimen_ovr")
    train, test = _split(spark, base_dir)
    train = models.training_frame(train)
    model = models.one_vs_rest().fit(train)
    scored = model.transform(test).select(F.lit("test").alias("split"), "label", "prediction")
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    counts = metrics.confusion_counts(scored, ["split"])
    counts.write.mode("overwrite").parquet(f"{out_dir}/confusion")
    metrics.per_class_metrics(counts, ["split"]).write.mode("overwrite").parquet(f"{out_dir}/per_class")
    summary = metrics.multiclass_metrics(counts, ["split"])
    sizes = train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        test.agg(F.count(F.lit(1)).alias("test_rows"))
    )
    names = ["train_rows", "test_rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr"]
    out = summary.crossJoin(sizes).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    )
    result = out.collect()
    train.unpersist()
    return spark.createDataFrame(result, "metric STRING, value DOUBLE")


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

_FIELDS = "SELECT line, string_split(line, ',') AS f FROM specimen_lines"


def _num(i: int) -> str:
    return f"CASE WHEN regexp_matches(f[{i}], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(f[{i}] AS DOUBLE) END"


_CODE = ("CASE lower(f[5]) WHEN 'iris-setosa' THEN 0 WHEN 'iris-versicolor' THEN 1 "
         "WHEN 'iris-virginica' THEN 2 END")

ENCODE_DICTIONARY_SQL = f"""
SELECT line, CASE WHEN len(f) >= 5 THEN f[5] END AS species, CAST({_CODE} AS INTEGER) AS species_code
FROM ({_FIELDS})
"""

SCATTER_SERIES_SQL = f"""
SELECT x, y, class,
       CASE class WHEN 0 THEN 'red' WHEN 1 THEN 'green' WHEN 2 THEN 'blue' END AS colour,
       CASE class WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS legend
FROM (SELECT {_num(3)} AS x, {_num(4)} AS y, CAST({_CODE} AS INTEGER) AS class FROM ({_FIELDS}) WHERE len(f) = 5)
"""

AXIS_RANGES_SQL = f"""
SELECT class, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM (SELECT {_num(3)} AS x, {_num(4)} AS y, CAST({_CODE} AS INTEGER) AS class FROM ({_FIELDS}) WHERE len(f) = 5)
GROUP BY class
"""

SPECIMEN_ENCODING_SQL = f"""
SELECT f[1] AS sepal_length, f[2] AS sepal_width, f[3] AS petal_length, f[4] AS petal_width,
       CAST({_CODE} AS INTEGER) AS species_code
FROM ({_FIELDS}) WHERE len(f) = 5 AND {_CODE} IS NOT NULL
"""

CSV_HEADERLESS_SQL = f"""
SELECT {_num(1)} AS sepal_length, {_num(2)} AS sepal_width, {_num(3)} AS petal_length, {_num(4)} AS petal_width,
       CASE WHEN len(f) >= 5 AND f[5] <> '' THEN f[5] END AS species
FROM ({_FIELDS})
"""

ZOOM_CHART_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM specimen_lines),
p AS (SELECT f[3]::DOUBLE AS a, f[4]::DOUBLE AS b,
             CASE lower(f[5]) WHEN 'iris-setosa' THEN 0 WHEN 'iris-versicolor' THEN 1 WHEN 'iris-virginica' THEN 2 END AS class FROM f
      WHERE len(f) = 5 AND regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]+)?')),
z AS (SELECT unnest(range(7))::INT AS zoom)
SELECT zoom, floor(a * 2 ** zoom) / 2 ** zoom AS x, floor(b * 2 ** zoom) / 2 ** zoom AS y, class, count(*) AS specimens
FROM p, z GROUP BY ALL
"""
