"""Classifiers and clustering with ``pyspark.ml``.

Each ``fit_*`` function trains on a DataFrame with ``features`` (vector) and
``label`` (double) columns and returns the fitted model. The defaults are the settings of the
original programs; settings they left alone keep Spark's defaults. Seeds are
always passed, so the same data and partitioning give the same model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.storagelevel import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PARTITIONS = 8
PARTITION_ROWS = 250_000
UNTIL_STILL = 2**31 - 1


def training_frame(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Persist a training table for an iterative fit, in an order that the rows alone decide.

    Iterative fits read their input once per iteration. Persisting (memory,
    spilling to disk) avoids re-reading and re-parsing the source each time.
    Seeded fits sample by partition and position, so rows are dealt out and
    sorted by their hash, into a number of partitions that follows from the
    number of rows: the same rows give the same model on any cluster. Only the
    columns in ``keep`` (default: all) are persisted.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    partitions = LEAST_PARTITIONS + df.count() // PARTITION_ROWS
    kept = df.select(*[F.col(f"`{c}`") for c in keep or df.columns], row.alias("_row"))
    return kept.repartition(partitions, "_row").sortWithinPartitions("_row").drop("_row").persist(StorageLevel.MEMORY_AND_DISK)


def fit_persisted(estimator, train: DataFrame):
    """Fit ``estimator`` on a persisted copy of ``train`` and release it afterwards."""
    frame = training_frame(train)
    try:
        return estimator.fit(frame)
    finally:
        frame.unpersist()


def logistic_regression(max_iter: int = 100, reg_param: float = 0.0, elastic_net: float = 0.0) -> LogisticRegression:
    """Unregularised by default (100 iterations)."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net)


def elastic_net_logistic(max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8) -> LogisticRegression:
    """Binary logistic regression with combined L1 and L2 penalties."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes; features must be non-negative."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


def decision_tree(seed: int = 5043, max_depth: int = 5, max_bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(seed: int = 5043, num_trees: int = 20, max_depth: int = 5) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)


def boosted_trees(seed: int = 5043, max_iter: int = 10, step: float = 0.1, max_depth: int = 5) -> GBTClassifier:
    """Gradient-boosted trees; binary labels only."""
    return GBTClassifier(maxIter=max_iter, stepSize=step, maxDepth=max_depth, seed=seed)


def perceptron(n_inputs: int, n_classes: int, hidden: Sequence[int] = (5, 4), seed: int = 1234,
               block_size: int = 128, max_iter: int = 100) -> MultilayerPerceptronClassifier:
    """Feed-forward network; the outer layer sizes come from the data."""
    return MultilayerPerceptronClassifier(
        layers=[int(n_inputs), *[int(h) for h in hidden], int(n_classes)],
        blockSize=block_size, seed=seed, maxIter=max_iter,
    )


def one_vs_rest(reg_param: float = 0.01) -> OneVsRest:
    """One logistic regression per class; the highest score wins (no probability column)."""
    return OneVsRest(classifier=LogisticRegression(regParam=reg_param))


def kmeans(k: int = 10, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> KMeans:
    """k-means with squared Euclidean distance (Spark's default stopping rule).

    ``max_iter=UNTIL_STILL`` with a tiny ``tol`` iterates until the centres
    stop moving, so every centre is the mean of its rows and every row sits
    at its nearest centre.
    """
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, predictionCol="cluster")


def classifier(name: str, n_inputs: int, n_classes: int, seed: int = 5043, reg_param: float = 0.0) -> Estimator:
    """The classifier of a given name for labels 0 to ``n_classes - 1``.

    Names: ``logistic_regression``, ``naive_bayes``, ``decision_tree``, ``random_forest``, ``boosted_trees``,
    ``perceptron`` and ``one_vs_rest`` (of logistic regressions). Boosted trees know two classes only, so with more they
    learn one class against the rest at a time. The perceptron gets standardised features, without which columns of large
    numbers drown the others.
    """
    if name == "boosted_trees" and n_classes > 2:
        return OneVsRest(classifier=boosted_trees(seed))
    if name == "perceptron":
        scaler = StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True)
        network = perceptron(n_inputs, max(n_classes, 2), seed=seed).setFeaturesCol("_scaled")
        return Pipeline(stages=[scaler, network])
    makers = {
        "logistic_regression": lambda: logistic_regression(reg_param=reg_param),
        "naive_bayes": naive_bayes,
        "decision_tree": lambda: decision_tree(seed),
        "random_forest": lambda: random_forest(seed),
        "boosted_trees": lambda: boosted_trees(seed),
        "one_vs_rest": lambda: one_vs_rest(reg_param),
    }
    if name not in makers:
        raise ValueError(f"unknown classifier {name!r}; known are perceptron, {', '.join(makers)}")
    return makers[name]()


def least_squares(label: str, max_iter: int = 1000, tol: float = 1e-12) -> LinearRegression:
    """Unpenalised least squares with intercept, solved from the normal equations.

    Indicator columns that determine one another leave many solutions, which predict the same for rows like the training
    rows. The solver then descends to one of them on the driver, which holds one number for each pair of columns.
    """
    return LinearRegression(labelCol=label, solver="normal", regParam=0.0, maxIter=max_iter, tol=tol, predictionCol="prediction")


class SummedLogLoss(Evaluator):
    """The sum of -ln(probability given to the true class) over all rows; folds of any size add up to the whole."""

    def _evaluate(self, dataset: DataFrame) -> float:
        given = F.get(vector_to_array(F.col("probability")), F.col("label").cast("int"))
        # ln(0) would be null and vanish from the sum.
        return dataset.agg(F.coalesce(F.sum(-F.ln(F.greatest(given, F.lit(1e-300)))), F.lit(0.0))).first()[0]

    def isLargerBetter(self) -> bool:
        return False


def probability_of(index: int, probability: str = "probability") -> Column:
    """Probability of class ``index`` from a probability vector."""
    return vector_to_array(F.col(probability))[int(index)]


def probability_of_prediction(probability: str = "probability", prediction: str = "prediction") -> Column:
    """Probability of the predicted class."""
    return F.element_at(vector_to_array(F.col(probability)), F.col(prediction).cast("int") + 1)


def objective_history(model) -> list[tuple[int, float]]:
    """(iteration, loss) pairs of a fitted logistic regression's training summary."""
    return [(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]


def coefficients(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(term, value) pairs of a binary logistic regression, intercept last."""
    vals = model.coefficients.toArray().tolist()
    return [(n, float(v)) for n, v in zip(names, vals)] + [("intercept", float(model.intercept))]


def cluster_centres(model, spark) -> DataFrame:
    """A small table (cluster INT, centre ARRAY<DOUBLE>) of a fitted k-means model."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster INT, centre ARRAY<DOUBLE>")


def cluster_means(assigned: DataFrame, features: str = "features", cluster: str = "cluster") -> DataFrame:
    """Mean feature vector of the rows assigned to each cluster."""
    arr = vector_to_array(F.col(features), "float64")
    exploded = assigned.select(F.col(cluster), F.posexplode(arr).alias("pos", "x"))
    means = exploded.groupBy(cluster, "pos").agg(F.avg("x").alias("x"))
    return means.groupBy(cluster).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"]).alias("centre")
    )
