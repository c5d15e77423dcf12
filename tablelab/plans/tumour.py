"""Tumour sample records: parsing, labels and binary classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.operators import features as feat
from tablelab.operators import metrics, models
from tablelab.sources.records import TUMOUR_FEATURES, binarize, parse_tumour_lines, tumour_records

TABLE = "tumour_lines"
SPLIT_SEED = 5043
COMPARED = ["logistic_regression", "naive_bayes", "decision_tree", "random_forest", "boosted_trees", "one_vs_rest"]


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_tumour_lines(lines(spark, base_dir), "line")


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not records (wrong field count, '?' or a malformed number), unchanged."""
    return tumour_records(lines(spark, base_dir), "line").where(~F.col("is_record")).select("line")


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed(spark, base_dir).select(*TUMOUR_FEATURES, binarize("clas").alias("label"))


def class_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.frequency_index(parsed(spark, base_dir), "clas", "label", "records").select("clas", "records", "label")


def labelled_records(raw_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Records with the raw line (split key), the nine features, the 0/1 label and ``features``."""
    recs = tumour_records(raw_lines, line_col).where("is_record")
    recs = recs.select(line_col, *TUMOUR_FEATURES, binarize("clas").alias("label"))
    # Records have all nine features by construction.
    return feat.assemble(TUMOUR_FEATURES, handle_invalid="keep").transform(recs)


def split(data: DataFrame, line_col: str = "line", seed: int = SPLIT_SEED):
    return feat.train_test_split(data, [line_col], (0.7, 0.3), seed)


def _fit_and_score(spark: SparkSession, base_dir: str, estimator) -> DataFrame:
    train, test = split(labelled_records(lines(spark, base_dir)))
    model = models.fit_persisted(estimator, train)
    return model.transform(test)


def logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _fit_and_score(spark, base_dir, models.logistic_regression())
    return scored.select("thickness", "bnuc", "label", models.probability_of(1).alias("probability"), "prediction")


def tree(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _fit_and_score(spark, base_dir, models.decision_tree(seed=SPLIT_SEED))
    return scored.select("thickness", "bnuc", "label", "prediction", models.probability_of(1).alias("probability"))


def boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _fit_and_score(spark, base_dir, models.boosted_trees(seed=SPLIT_SEED))
    return scored.select("thickness", "bnuc", "label", "prediction", models.probability_of(1).alias("probability"))


def _elastic_fit(spark: SparkSession, base_dir: str):
    train, test = split(labelled_records(lines(spark, base_dir)))
    train = models.training_frame(train)
    return models.elastic_net_logistic().fit(train), train, test


def elastic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    model, train, _ = _elastic_fit(spark, base_dir)
    train.unpersist()
    return spark.createDataFrame(models.coefficients(model, TUMOUR_FEATURES), "term STRING, coefficient DOUBLE")


def elastic_objective(spark: SparkSession, base_dir: str) -> DataFrame:
    model, train, _ = _elastic_fit(spark, base_dir)
    train.unpersist()
    return spark.createDataFrame(models.objective_history(model), "iteration INT, loss DOUBLE")


def classification_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, train an elastic-net logistic regression on 70%, tune the threshold by F1, report ROC areas.

    Side tables under ``out_dir``: quarantined lines, objective history,
    training ROC points, F1 per training threshold and held-out predictions at
    the chosen threshold. Returns (metric, value) rows.
    """
    out_dir = out_dir or scratch_path(spark, "tumour_job")
    raw = lines(spark, base_dir)
    tagged = tumour_records(raw, "line")
    tagged.where(~F.col("is_record")).select("line").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    data = labelled_records(raw)
    train, test = split(data)
    train = models.training_frame(train)
    model = models.elastic_net_logistic().fit(train)
    spark.createDataFrame(models.objective_history(model), "iteration INT, loss DOUBLE").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/objective_history")
    key = F.lit("train").alias("split")
    train_scores = model.transform(train).select(key, "label", models.probability_of(1).alias("score"))
    table = metrics.threshold_table(train_scores, ["split"]).persist()
    metrics.roc_curve(table, ["split"]).write.mode("overwrite").parquet(f"{out_dir}/train_roc")
    metrics.f1_by_threshold(table, ["split"]).write.mode("overwrite").parquet(f"{out_dir}/train_f1")
    best = metrics.best_threshold(table, ["split"]).first()
    train_area = metrics.roc_area_from_table(table, ["split"]).first()["area"]
    threshold = best["threshold"] if best else 0.5
    test_scores = model.transform(test).select(
        F.lit("test").alias("split"), "label", models.probability_of(1).alias("score")
    ).withColumn("prediction", (F.col("score") >= F.lit(threshold)).cast("double"))
    test_scores.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    held = spark.read.parquet(f"{out_dir}/test_predictions")
    test_area = metrics.roc_area_from_table(metrics.threshold_table(held, ["split"]), ["split"]).first()["area"]
    counts = data.count()
    n_test = held.count()
    n_train = train.count()
    table.unpersist()
    train.unpersist()
    rows = [
        ("records", float(counts)),
        ("train_rows", float(n_train)),
        ("test_rows", float(n_test)),
        ("train_roc_area", train_area),
        ("best_threshold", float(threshold)),
        ("best_f1", best["f1"] if best else None),
        ("test_roc_area", test_area),
    ]
    return spark.createDataFrame(rows, "metric STRING, value DOUBLE")


def penalty_search_job(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    regularisations=(0.3, 0.1, 0.01, 0.001),
    mixings=(0.8, 0.0),
    folds: int = 5,
) -> DataFrame:
    """Mean log loss of each penalty of the logistic regression on held-out records; a patient's records share a fold.

    Among equals the penalty that is listed first is best. The classifier with it, fitted on all records, is saved as
    ``model`` under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "tumour_penalties")
    patient = F.trim(F.split_part("line", F.lit(","), F.lit(1)))
    data = labelled_records(lines(spark, base_dir)).select("features", "label", F.pmod(F.xxhash64(patient), F.lit(folds)).cast("int").alias("fold"))
    data = models.training_frame(data)
    records = data.count()
    estimator = models.logistic_regression()
    pairs = [(r, m) for r in regularisations for m in mixings]
    grid = [{estimator.regParam: r, estimator.elasticNetParam: m} for r, m in pairs]
    search = CrossValidator(
        estimator=estimator, estimatorParamMaps=grid, evaluator=models.SummedLogLoss(), numFolds=folds, foldCol="fold", parallelism=len(grid)
    ).fit(data)
    data.unpersist()
    search.bestModel.write().overwrite().save(f"{out_dir}/model")
    losses = [float(mean) * folds / records for mean in search.avgMetrics]
    best = losses.index(min(losses))
    rows = [(r, m, records, loss, at == best) for at, ((r, m), loss) in enumerate(zip(pairs, losses, strict=True))]
    return spark.createDataFrame(rows, "regularisation DOUBLE, mixing DOUBLE, records BIGINT, log_loss DOUBLE, best BOOLEAN")


def model_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every binary classifier, fitted on the same 70% of the records and measured on the same others.

    One row per model: confusion cells, the share of correct predictions and the areas under both curves. Naive Bayes needs
    non-negative features; where a record has a negative one its row holds nulls.
    """
    data = labelled_records(lines(spark, base_dir))
    train, test = split(data)
    train = models.training_frame(train.select("features", "label"))
    smallest = data.agg(F.least(*[F.min(c) for c in TUMOUR_FEATURES]).alias("least")).first()["least"]
    scores = []
    for name in COMPARED:
        if name == "naive_bayes" and smallest is not None and smallest < 0:
            continue
        reg_param = 0.01 if name == "one_vs_rest" else 0.0
        model = models.classifier(name, len(TUMOUR_FEATURES), 2, SPLIT_SEED, reg_param).fit(train)
        # One-vs-rest has raw scores only; both kinds of score give the same order.
        score = "rawPrediction" if name == "one_vs_rest" else "probability"
        scores.append(model.transform(test).select(F.lit(name).alias("model"), "label", "prediction", models.probability_of(1, score).alias("score")))
    path = scratch_path(spark, "tumour_model_scores")
    reduce(DataFrame.unionByName, scores).write.parquet(path)
    train.unpersist()
    held = spark.read.parquet(path)
    table = metrics.threshold_table(held, ["model"])
    areas = metrics.roc_area_from_table(table, ["model"]).withColumnRenamed("area", "roc_area").join(
        metrics.pr_area_from_table(table, ["model"]).withColumnRenamed("area", "pr_area"), "model"
    )
    named = spark.createDataFrame([(name,) for name in COMPARED], "model STRING")
    cells = metrics.binary_cells(held, ["model"]).select("model", "total", "tp", "fp", "tn", "fn", "correct_ratio")
    return named.join(cells, "model", "left").join(areas, "model", "left")


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

_NAMES = TUMOUR_FEATURES + ["clas"]
_PARSED = (
    "SELECT "
    + ", ".join(f"CAST(trim(f[{i + 2}]) AS DOUBLE) AS {n}" for i, n in enumerate(_NAMES))
    + " FROM (SELECT string_split(line, ',') AS f FROM tumour_lines) WHERE len(f) = 11 AND f[7] <> '?' AND "
    + " AND ".join(f"regexp_matches(trim(f[{i}]), '^[+-]?[0-9]+([.][0-9]+)?$')" for i in range(2, 12))
)

PARSE_RECORDS_SQL = _PARSED

BINARIZE_LABEL_SQL = (
    "SELECT " + ", ".join(TUMOUR_FEATURES) + ", CASE WHEN clas = 4 THEN 1.0 ELSE 0.0 END AS label FROM (" + _PARSED + ")"
)

INDEX_LABEL_SQL = f"""
SELECT clas, count(*) AS records, CAST(row_number() OVER (ORDER BY count(*) DESC, clas) - 1 AS DOUBLE) AS label
FROM ({_PARSED}) GROUP BY clas
"""

TEXT_LINES_SQL = "SELECT line AS value FROM tumour_lines"

QUARANTINE_SQL = (
    "SELECT line FROM tumour_lines WHERE NOT coalesce(regexp_matches(line, "
    "'^[^,]*(, *[+-]?[0-9]+([.][0-9]+)? *){10}$'), false)"
)
