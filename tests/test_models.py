"""Models recover a signal planted in rows the test builds itself."""

import random

import pytest
from pyspark.sql import functions as F

from tablelab.operators import features, models


@pytest.fixture(scope="module")
def binary_rows(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        y = float(rnd.random() < 0.4)
        base = 6.0 if y else 2.0
        rows.append((f"line-{i}", *[max(1.0, min(10.0, base + rnd.gauss(0, 1.5))) for _ in range(3)], y))
    df = spark.createDataFrame(rows, "line STRING, a DOUBLE, b DOUBLE, c DOUBLE, label DOUBLE")
    return features.assemble(["a", "b", "c"]).transform(df)


@pytest.fixture(scope="module")
def three_class_rows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(450):
        k = i % 3
        rows.append((f"s-{i}", *[abs(1.0 + (4.0 if j == k else 0.0) + rnd.gauss(0, 0.4)) for j in range(4)], float(k)))
    df = spark.createDataFrame(rows, "line STRING, p DOUBLE, q DOUBLE, r DOUBLE, s DOUBLE, label DOUBLE")
    return features.assemble(["p", "q", "r", "s"]).transform(df)


def accuracy(df):
    return df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


@pytest.mark.parametrize("make", [
    lambda: models.logistic_regression(),
    lambda: models.elastic_net_logistic(),
    lambda: models.decision_tree(seed=3),
    lambda: models.boosted_trees(seed=3),
])
def test_binary_models(binary_rows, make):
    train, test = features.train_test_split(binary_rows, ["line"], (0.7, 0.3), 5043)
    scored = make().fit(train).transform(test)
    assert accuracy(scored) > 0.85
    probs = [r[0] for r in scored.select(models.probability_of(1)).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


@pytest.mark.parametrize("make", [
    lambda: models.naive_bayes(),
    lambda: models.random_forest(seed=3),
    lambda: models.perceptron(4, 3),
    lambda: models.one_vs_rest(),
])
def test_multiclass_models(three_class_rows, make):
    train, test = features.train_test_split(three_class_rows, ["line"], (0.7, 0.3), 5043)
    scored = make().fit(train).transform(test)
    assert accuracy(scored) > 0.9


def test_objective_history_decreases(binary_rows):
    model = models.elastic_net_logistic().fit(binary_rows)
    hist = models.objective_history(model)
    assert hist[0][0] == 0 and len(hist) <= 11
    assert all(loss > 0 for _, loss in hist) and hist[-1][1] <= hist[0][1]
    terms = models.coefficients(model, ["a", "b", "c"])
    assert terms[-1][0] == "intercept" and any(v != 0 for _, v in terms[:-1])


def test_kmeans_recovers_planted_clusters(spark):
    rnd = random.Random(9)
    rows = [(float(10 * k + rnd.gauss(0, 0.3)), float(10 * k + rnd.gauss(0, 0.3))) for k in range(3) for _ in range(50)]
    df = features.assemble(["x", "y"]).transform(spark.createDataFrame(rows, "x DOUBLE, y DOUBLE"))
    assigned = models.kmeans(k=3, seed=1).fit(df).transform(df)
    per_cluster = assigned.groupBy("cluster").agg(F.countDistinct(F.round(F.col("x") / 10)).alias("blobs"))
    assert [r.blobs for r in per_cluster.collect()] == [1, 1, 1]
    means = {r.cluster: r.centre for r in models.cluster_means(assigned).collect()}
    assert len(means) == 3 and all(len(c) == 2 for c in means.values())


def test_converged_kmeans_centres_are_means_and_nearest(spark):
    import numpy as np
    from pyspark.ml.functions import vector_to_array
    rnd = random.Random(21)
    rows = [(rnd.uniform(0, 1), rnd.uniform(0, 100), rnd.expovariate(0.01)) for _ in range(400)]
    df = features.assemble(["a", "b", "c"]).transform(spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE"))
    model = models.kmeans(k=5, seed=1, max_iter=200, tol=0.0).fit(df)
    assigned = model.transform(df)
    means = {r.cluster: np.array(r.centre) for r in models.cluster_means(assigned).collect()}
    points = [(np.array(r.x), r.cluster) for r in assigned.select(vector_to_array("features").alias("x"), "cluster").collect()]
    centres = np.array([means[k] for k in sorted(means)])
    keys = sorted(means)
    for x, k in points:
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[keys.index(k)] <= d.min() + 1e-6 * (1 + d.min())


def test_training_rows_do_not_depend_on_their_layout(spark, binary_rows):
    def layout(df):
        frame = models.training_frame(df)
        rows = [(r.part, r.line) for r in frame.select(F.spark_partition_id().alias("part"), "line").collect()]
        frame.unpersist()
        return rows

    assert layout(binary_rows.repartition(3)) == layout(binary_rows.repartition(11))
