"""Evaluation of scored model outputs, one run at a time, all runs in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.operators import features as feat
from tablelab.operators import metrics
from tablelab.operators.calibration import calibrate
from tablelab.sources.sinks import read_csv_typed, write_csv

TABLE = "scored_rows"
RUN = ["run_id"]


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def _binary(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir).where(F.col("task") == "binary")


def _multiclass(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir).where(F.col("task") == "multiclass")


def confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_counts(scored(spark, base_dir), RUN)


def confusion_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The confusion matrix of every run, one row per true class."""
    return metrics.confusion_matrix(confusion(spark, base_dir), RUN)


def binary_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.binary_cells(_binary(spark, base_dir), RUN)


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.threshold_table(_binary(spark, base_dir), RUN)


def score_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per binary run and distinct score: rows at the score and at or above it, by class."""
    t = _table(spark, base_dir).where(F.col("threshold").isNotNull())
    return t.select("run_id", "threshold", "pos", "neg", "cum_pos", "cum_neg", F.col("idx").alias("rank"))


def roc_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_area_from_table(_table(spark, base_dir), RUN)


def pr_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.pr_area_from_table(_table(spark, base_dir), RUN)


def roc_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(_table(spark, base_dir), RUN)


def f1_per_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.f1_by_threshold(_table(spark, base_dir), RUN).select("run_id", "threshold", "f1")


def best_f1_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.best_threshold(_table(spark, base_dir), RUN)


def binned_roc(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    return metrics.binned_roc_area(_binary(spark, base_dir), RUN, bins=bins)


def multiclass_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = metrics.confusion_counts(_multiclass(spark, base_dir), RUN)
    return metrics.multiclass_metrics(counts, RUN)


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = metrics.confusion_counts(_multiclass(spark, base_dir), RUN)
    return metrics.per_class_metrics(counts, RUN).drop("N")


def misclassified_binary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    df = scored(spark, base_dir)
    return df.where((F.col("task") == "binary") & (F.col("label") != F.col("prediction"))).select(
        "row_id", "run_id", "label", "prediction", "score"
    )


def seeded_split(spark: SparkSession, base_dir: str, weights=(0.7, 0.3), seed: int = 5043) -> DataFrame:
    df = scored(spark, base_dir)
    return df.select("row_id", "run_id", feat.split_column([F.col("row_id")], weights, seed).alias("split"))


def csv_round_trip(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the scored rows as headerless CSV (replacing the target) and read them back."""
    df = scored(spark, base_dir)
    target = target or scratch_path(spark, "scored_csv")
    write_csv(df, target, header=False, mode="overwrite")
    return read_csv_typed(spark, target, df.schema)


def calibration_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calibrated probability of every score of each binary run; ``out_dir`` gets the binary rows with theirs as ``scored``."""
    out_dir = out_dir or scratch_path(spark, "score_calibration")
    rows = _binary(spark, base_dir)
    calibrate(rows, RUN).write.mode("overwrite").parquet(f"{out_dir}/calibrated")
    found = spark.read.parquet(f"{out_dir}/calibrated")
    lookup = found.select(F.col("run_id").alias("_run"), F.col("score").alias("_score"), "calibrated")
    joined = rows.join(lookup, (F.col("run_id") == F.col("_run")) & (F.col("score") == F.col("_score")), "left").drop("_run", "_score")
    joined.write.mode("overwrite").parquet(f"{out_dir}/scored")
    return found


def evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's metrics in one long table (run_id, task, metric, value).

    Binary runs: accuracy, tp, fp, tn, fn, roc_area. Multiclass runs:
    accuracy and the class-size-weighted precision, recall, F1 and
    false-positive rate. A task other than 'binary' or 'multiclass' makes
    the job fail.
    """
    df = scored(spark, base_dir).where(F.col("label").isNotNull())
    checked = df.withColumn(
        "task",
        F.when(F.col("task").isin("binary", "multiclass"), F.col("task")).otherwise(
            F.raise_error(F.concat(F.lit("unknown task: "), F.coalesce(F.col("task"), F.lit("NULL"))))
        ),
    )
    binary = checked.where(F.col("task") == "binary")
    multi = checked.where(F.col("task") == "multiclass")
    cells = metrics.binary_cells(binary, RUN)
    area = metrics.roc_area_from_table(metrics.threshold_table(binary, RUN), RUN)
    b = cells.join(area, RUN, "left").select(
        "run_id",
        F.lit("binary").alias("task"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                    for m, c in [("accuracy", "correct_ratio"), ("tp", "tp"), ("fp", "fp"), ("tn", "tn"), ("fn", "fn"),
                                 ("roc_area", "area")]
                ]
            )
        ),
    )
    mm = metrics.multiclass_metrics(metrics.confusion_counts(multi, RUN), RUN)
    names = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr"]
    m = mm.select(
        "run_id",
        F.lit("multiclass").alias("task"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])),
    )
    return b.unionByName(m)


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

CONFUSION_SQL = """
SELECT run_id, label, prediction, count(*) AS rows
FROM scored_rows WHERE label IS NOT NULL GROUP BY run_id, label, prediction
"""

BINARY_METRICS_SQL = """
SELECT run_id, total, tp + tn AS correct, fp + fn AS wrong, tp, fp, tn, fn,
       (tp + tn) / total AS correct_ratio, (fp + fn) / total AS wrong_ratio
FROM (SELECT run_id, count(*) AS total,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM scored_rows WHERE task = 'binary' AND label IS NOT NULL GROUP BY run_id)
"""

_CUMULATIVE = """
WITH b AS (SELECT run_id, label, score FROM scored_rows
           WHERE task = 'binary' AND label IS NOT NULL AND score IS NOT NULL),
t AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM b GROUP BY run_id, score),
c AS (SELECT run_id, score, pos, neg,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
             row_number() OVER w AS idx
      FROM t WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""

SCORE_THRESHOLDS_SQL = _CUMULATIVE + """
SELECT run_id, score AS threshold, pos, neg, CAST(tp AS BIGINT) AS cum_pos, CAST(fp AS BIGINT) AS cum_neg,
       CAST(idx AS INTEGER) AS rank
FROM c
"""

AREA_UNDER_ROC_SQL = _CUMULATIVE + """
SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0
                    THEN sum(neg * ((tp - pos) + pos / 2.0)) / max(P) / max(N) END AS area
FROM (SELECT DISTINCT run_id FROM scored_rows WHERE task = 'binary') LEFT JOIN c USING (run_id) GROUP BY run_id
"""

AREA_UNDER_PR_SQL = _CUMULATIVE + """
SELECT run_id,
       sum(CASE WHEN P > 0 THEN (tp / P - (tp - pos) / P)
           * (tp / (tp + fp)
              + CASE WHEN (tp - pos) + (fp - neg) > 0 THEN (tp - pos) / ((tp - pos) + (fp - neg))
                     ELSE tp / (tp + fp) END) / 2 END) AS area
FROM (SELECT DISTINCT run_id FROM scored_rows WHERE task = 'binary') LEFT JOIN c USING (run_id) GROUP BY run_id
"""

ROC_CURVE_SQL = _CUMULATIVE + """
SELECT run_id, CAST(idx AS INTEGER) AS pt, score AS threshold, fp / N AS fpr, tp / P AS tpr
FROM c WHERE P > 0 AND N > 0
UNION ALL
SELECT DISTINCT run_id, 0 AS pt, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM c WHERE P > 0 AND N > 0
"""

F_MEASURE_SQL = _CUMULATIVE + """
SELECT run_id, score AS threshold,
       CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2 * tp / (2 * tp + fp + (P - tp)) ELSE 0.0 END AS f1
FROM c
"""

BEST_THRESHOLD_SQL = _CUMULATIVE + """,
f AS (SELECT run_id, score, tp, fp, P, N,
             CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2 * tp / (2 * tp + fp + (P - tp)) ELSE 0.0 END AS f1
      FROM c WHERE P > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, score DESC) AS rn FROM f)
SELECT run_id, score AS threshold, f1, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(N - fp AS BIGINT) AS tn, CAST(P - tp AS BIGINT) AS fn
FROM r WHERE rn = 1
"""

_PER_CLASS = """
WITH m AS (SELECT run_id, label, prediction FROM scored_rows WHERE task = 'multiclass' AND label IS NOT NULL),
classes AS (SELECT DISTINCT run_id, label AS class FROM m UNION SELECT DISTINCT run_id, prediction FROM m),
n AS (SELECT run_id, count(*) AS N FROM m GROUP BY run_id),
pc AS (
  SELECT c.run_id, c.class,
         (SELECT count(*) FROM m WHERE m.run_id = c.run_id AND m.label = c.class) AS n_true,
         (SELECT count(*) FROM m WHERE m.run_id = c.run_id AND m.prediction = c.class) AS n_pred,
         (SELECT count(*) FROM m WHERE m.run_id = c.run_id AND m.label = c.class AND m.prediction = c.class) AS tp,
         n.N
  FROM classes c JOIN n USING (run_id)),
pm AS (
  SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS precision,
            CASE WHEN n_true > 0 THEN tp / n_true END AS recall
  FROM pc),
full_pc AS (
  SELECT *, CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1,
            CASE WHEN N - n_true > 0 THEN (n_pred - tp) / (N - n_true) END AS fpr
  FROM pm)
"""

PER_CLASS_METRICS_SQL = _PER_CLASS + """
SELECT run_id, class, n_true, n_pred, tp, precision, recall, f1, fpr FROM full_pc
"""

MULTICLASS_METRICS_SQL = _PER_CLASS + """
SELECT run_id, sum(tp) / max(N) AS accuracy,
       sum(n_true / N * precision) AS weighted_precision, sum(n_true / N * recall) AS weighted_recall,
       sum(n_true / N * f1) AS weighted_f1, sum(n_true / N * coalesce(fpr, 0.0)) AS weighted_fpr
FROM full_pc WHERE n_true > 0 GROUP BY run_id
"""

FILTER_COMPARE_SQL = """
SELECT row_id, run_id, label, prediction, score FROM scored_rows
WHERE task = 'binary' AND label <> prediction
"""

RUN_EVALUATION_REPORT_SQL = """
WITH b AS (""" + BINARY_METRICS_SQL + """),
a AS (""" + AREA_UNDER_ROC_SQL.replace("WITH b AS", "WITH bb AS").replace("FROM b GROUP", "FROM bb GROUP") + """),
mc AS (""" + MULTICLASS_METRICS_SQL + """)
SELECT run_id, 'binary' AS task, metric, value FROM (
  SELECT b.run_id, 'accuracy' AS metric, b.correct_ratio AS value FROM b
  UNION ALL SELECT run_id, 'tp', CAST(tp AS DOUBLE) FROM b
  UNION ALL SELECT run_id, 'fp', CAST(fp AS DOUBLE) FROM b
  UNION ALL SELECT run_id, 'tn', CAST(tn AS DOUBLE) FROM b
  UNION ALL SELECT run_id, 'fn', CAST(fn AS DOUBLE) FROM b
  UNION ALL SELECT b.run_id, 'roc_area', a.area FROM b LEFT JOIN a USING (run_id))
UNION ALL
SELECT run_id, 'multiclass' AS task, metric, value FROM (
  SELECT run_id, 'accuracy' AS metric, accuracy AS value FROM mc
  UNION ALL SELECT run_id, 'weighted_precision', weighted_precision FROM mc
  UNION ALL SELECT run_id, 'weighted_recall', weighted_recall FROM mc
  UNION ALL SELECT run_id, 'weighted_f1', weighted_f1 FROM mc
  UNION ALL SELECT run_id, 'weighted_fpr', weighted_fpr FROM mc)
"""

HOURLY_CONFUSION_SQL = """
SELECT run_id, date_trunc('hour', scored_at) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
FROM scored_rows WHERE task = 'binary' AND label IS NOT NULL
GROUP BY run_id, window_start
"""

CSV_SINK_SQL = "SELECT * FROM scored_rows"
