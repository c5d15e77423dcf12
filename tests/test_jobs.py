"""What the jobs return on the smallest tables, against values computed apart from Spark, and the laws that fitted models keep."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablelab.operators.evaluation import evaluate_classifier
from tablelab.plans import profiles, retail, specimens, tumour

NUMBERS = ["Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Establishment_Year"]
CATEGORIES = ["Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Size", "Outlet_Location_Type", "Outlet_Type"]


@pytest.fixture(scope="module")
def extracts(small_dir):
    return tuple(pd.read_parquet(f"{small_dir}/{name}.parquet") for name in ("retail_train", "retail_test"))


def one_hot(train, rows, column):
    """Training values by falling count, then text; null and unseen ones in the last slot."""
    counts = train[column].value_counts()
    order = {value: at for at, value in enumerate(sorted(counts.index, key=lambda value: (-counts[value], value)))}
    return np.eye(len(order) + 1)[[order.get(value, len(order)) for value in rows[column]]]


def test_approximate_profiles(spark, small_dir, extracts):
    train = extracts[0]
    found = {row.column_name: row.approx_distinct for row in retail.approx_distinct(spark, small_dir).collect()}
    assert found.keys() == set(train.columns)
    assert all(abs(found[c] - train[c].nunique()) <= 0.05 * train[c].nunique() for c in train.columns)
    quartiles = retail.approx_quartiles(spark, small_dir).collect()
    assert {row.column_name for row in quartiles} == {*NUMBERS, "Item_Outlet_Sales"}
    for row in quartiles:
        values = np.sort(train[row.column_name].dropna().to_numpy())
        for share, value in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            low, high = np.searchsorted(values, value), np.searchsorted(values, value, "right")
            rank = math.ceil(share * len(values))
            assert low < high and low + 1 - 0.01 * len(values) <= rank <= high + 0.01 * len(values)


def test_top_rows_are_the_largest_sales(spark, small_dir, extracts):
    found = retail.top_selling_rows(spark, small_dir).collect()
    rows = Counter(extracts[0][["Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"]].itertuples(index=False, name=None))
    assert [row.pos for row in found] == list(range(1, 21))
    assert [row.Item_Outlet_Sales for row in found] == sorted(extracts[0].Item_Outlet_Sales, reverse=True)[:20]
    assert not Counter((row.Item_Identifier, row.Outlet_Identifier, row.Item_Outlet_Sales) for row in found) - rows


def test_both_extracts_share_one_encoding(spark, small_dir, extracts):
    wanted = Counter()
    for source, rows in zip(("train", "test"), extracts, strict=True):
        rows = rows.dropna(subset=NUMBERS)
        features = np.hstack([rows[NUMBERS].to_numpy(float), *[one_hot(extracts[0], rows, c) for c in CATEGORIES]])
        wanted.update(zip([source] * len(rows), rows.Item_Identifier, rows.Outlet_Identifier, map(tuple, features.tolist()), strict=True))
    found = retail.shared_encoding(spark, small_dir).collect()
    assert Counter((row.source, row.Item_Identifier, row.Outlet_Identifier, tuple(row.features)) for row in found) == wanted


def test_clusters_of_scored_and_segmented_rows(spark, small_dir, scratch, extracts):
    train, test = extracts
    scored = retail.cluster_scoring(spark, small_dir).collect()
    kept = test.dropna(subset=["Item_Visibility", "Item_MRP", "Outlet_Establishment_Year"])
    assert Counter((row[0], row[1]) for row in scored) == Counter(zip(kept.Item_Identifier, kept.Outlet_Identifier, strict=True))
    assert {row.cluster for row in scored} <= set(range(10))

    found = retail.segmentation_job(spark, small_dir, scratch).toPandas()
    sizes = {"Supermarket Type1": "High", "Supermarket Type2": "small", "Supermarket Type3": "small", "Grocery Store": "Mediaum"}
    train = train.assign(
        Item_Weight=train.Item_Weight.fillna(train.Item_Weight.mean()).round(6),
        Outlet_Size1=train.Outlet_Size.where(train.Outlet_Size.notna(), train.Outlet_Type.map(sizes)),
    )
    columns = ["Item_Identifier", "Outlet_Identifier", "Item_Weight", "Outlet_Size1", "Item_Outlet_Sales"]
    own = Counter(found.round({"Item_Weight": 6})[columns].itertuples(index=False, name=None))
    whole = Counter(train[columns].itertuples(index=False, name=None))
    assert not own - whole and 0.65 < len(found) / len(train) < 0.75
    assert set(found.cluster) <= set(range(10)) and found.cluster.nunique() > 1
    # Sales outweigh all other features, so a cluster's sales lie together.
    assert found.groupby("cluster").Item_Outlet_Sales.std().max() < found.Item_Outlet_Sales.std()


def test_tumour_jobs_keep_their_laws(spark, small_dir, scratch):
    number = re.compile(r"\s*[+-]?\d+(\.\d+)?\s*")
    lines = [line.split(",") for line in pd.read_parquet(f"{small_dir}/tumour_lines.parquet").line]
    records = [f for f in lines if len(f) == 11 and f[6] != "?" and all(number.fullmatch(x) for x in f[1:])]
    found = {row.metric: row.value for row in tumour.classification_job(spark, small_dir, scratch).collect()}
    assert found["records"] == len(records) == found["train_rows"] + found["test_rows"]
    assert min(found["train_roc_area"], found["test_roc_area"]) > 0.85
    held = spark.read.parquet(f"{scratch}/test_predictions").toPandas()
    pairs = [(p > n) + (p == n) / 2 for p in held.score[held.label == 1] for n in held.score[held.label == 0]]
    assert found["test_roc_area"] == pytest.approx(np.mean(pairs))
    assert (held.prediction == (held.score >= found["best_threshold"])).all()
    f1 = spark.read.parquet(f"{scratch}/train_f1").toPandas()
    best = f1[np.isclose(f1.f1, f1.f1.max(), rtol=0, atol=0)]
    assert (found["best_f1"], found["best_threshold"]) == (best.f1.max(), best.threshold.max())

    models = {row.model: row for row in tumour.model_comparison_job(spark, small_dir).collect()}
    assert models.keys() == set(tumour.COMPARED)
    assert {(row.total, row.tp + row.fn) for row in models.values()} == {(found["test_rows"], int((held.label == 1).sum()))}
    for name, row in models.items():
        assert row.tp + row.fp + row.tn + row.fn == row.total and row.correct_ratio == (row.tp + row.tn) / row.total
        assert name == "naive_bayes" or min(row.correct_ratio, row.roc_area) >= 0.9


def test_naive_bayes_has_nulls_where_a_feature_is_negative(spark, tmp_path):
    chance = random.Random(6)
    lines = [f"{at},{','.join(str(chance.randint(1, 4) + 5 * (at % 2)) for _ in range(9))},{2 + 2 * (at % 2)}" for at in range(300)]
    lines.append("300,-1,1,1,1,1,1,1,1,1,2")
    spark.createDataFrame([(line,) for line in lines], "line STRING").write.parquet(str(tmp_path / "tumour_lines.parquet"))
    found = {row.model: row for row in tumour.model_comparison_job(spark, str(tmp_path)).collect()}
    assert set(found["naive_bayes"][1:]) == {None}
    assert all(row.correct_ratio > 0.95 for name, row in found.items() if name != "naive_bayes")


def test_one_vs_rest_job(spark, small_dir, scratch):
    decimal = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
    fields = [line.split(",") for line in pd.read_parquet(f"{small_dir}/specimen_lines.parquet").line]
    known = {"iris-setosa", "iris-versicolor", "iris-virginica"}
    usable = sum(len(f) == 5 and all(map(decimal.fullmatch, f[:4])) and f[4].lower() in known for f in fields)
    found = {row.metric: row.value for row in specimens.one_vs_rest_job(spark, small_dir, scratch).collect()}
    assert found["train_rows"] + found["test_rows"] == usable
    held = spark.read.parquet(f"{scratch}/predictions").toPandas()
    assert found["accuracy"] == pytest.approx((held.label == held.prediction).mean()) and found["accuracy"] >= 0.85
    assert found["weighted_recall"] == pytest.approx(found["accuracy"])


def test_curated_profiles_are_the_latest_usable_lines(spark, small_dir, scratch):
    latest = {}
    for number, line in pd.read_parquet(f"{small_dir}/profile_feed.parquet").sort_values("line_number").itertuples(index=False, name=None):
        try:
            value = json.loads(line.strip(" \t\r\n"), parse_constant=lambda name: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(value, dict) and isinstance(value.get("_id"), str):
            latest[value["_id"]] = (number, value)
    found = profiles.curation_job(spark, small_dir, scratch).collect()
    assert {row["_id"]: row.line_number for row in found} == {key: number for key, (number, _) in latest.items()}
    for row in found:
        value = latest[row["_id"]][1]
        age, gender, balance = value.get("age"), value.get("gender"), value.get("balance")
        assert row.age == (age if type(age) is int else None)
        assert row.gender == (gender if isinstance(gender, str) else None)
        if isinstance(balance, str) and re.fullmatch(r"-?\$?[\d,]+\.\d\d", balance):
            assert row.balance == float(balance.replace("$", "").replace(",", ""))


def test_sales_equal_a_direct_solution(spark, small_dir, scratch, extracts):
    """Outlets determine their size, type and year, so the indicator columns depend on one another."""
    train, test = extracts
    means = train[NUMBERS].mean()

    def design(rows):
        parts = [rows[NUMBERS].fillna(means).to_numpy(float) - means.to_numpy(), *[one_hot(train, rows, c) for c in CATEGORIES]]
        return np.hstack([np.ones((len(rows), 1)), *parts])

    solution = np.linalg.lstsq(design(train), train.Item_Outlet_Sales.to_numpy(), rcond=None)[0]
    wanted = test.assign(predicted_sales=design(test) @ solution)
    found = retail.sales_prediction_job(spark, small_dir, scratch).toPandas()
    assert list(found.columns) == list(wanted.columns)
    known = np.all([test[c].isin(train[c]) | test[c].isna() & train[c].isna().any() for c in CATEGORIES], axis=0)
    keys = ["Item_Identifier", "Outlet_Identifier", "Item_MRP", "Item_Visibility", "Item_Type", "Item_Fat_Content", "Item_Weight"]
    found, wanted = (df.sort_values(keys, ignore_index=True) for df in (found, wanted.assign(known=known)))
    pd.testing.assert_frame_equal(found[test.columns], wanted[test.columns], check_dtype=False)
    gap = (found.predicted_sales - wanted.predicted_sales)[wanted.known].abs()
    assert wanted.known.sum() > 100 and gap.max() < 0.01 * train.Item_Outlet_Sales.std()
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert 0 < errors.mae < errors.rmse == pytest.approx(errors.mse**0.5) and errors.rmse < train.Item_Outlet_Sales.std()


@pytest.fixture(scope="module")
def labelled(spark):
    """Shapes whose size and colour tell them apart, with odd rows; all made up for the test."""
    chance = random.Random(12)
    rows = []
    for at in range(900):
        kind = at % 3
        rows.append(("ring disc cone".split()[kind], "red green blue".split()[kind if at % 10 else 0], 1000.0 * kind + chance.uniform(0, 300), chance.random()))
    odd = [(None, "red", 1.0, 1.0), ("ring", "red", None, 1.0), ("ring", "red", math.nan, 1.0)]
    table = "shape STRING, colour STRING, size DOUBLE, noise DOUBLE"
    return spark.createDataFrame(rows[:600] + odd, table), spark.createDataFrame([*rows[600:], *odd, ("cube", None, 5.0, 0.5)], table)


@pytest.mark.parametrize("name", ["logistic_regression", "naive_bayes", "decision_tree", "random_forest", "boosted_trees", "perceptron", "one_vs_rest"])
def test_every_classifier_is_evaluated(labelled, scratch, name):
    train, test = labelled
    found = {row.metric: row.value for row in evaluate_classifier(train, test, "shape", ["colour"], ["size", "noise"], scratch, name).collect()}
    assert (found["train_rows"], found["test_rows"]) == (600, 301)
    assert 0.9 < found["accuracy"] < 1 and found["weighted_recall"] == pytest.approx(found["accuracy"])
    pair = [df.where("shape <> 'cone' OR shape IS NULL") for df in labelled]
    found = {row.metric: row.value for row in evaluate_classifier(*pair, "shape", [], ["size"], scratch, name).collect()}
    assert found["test_rows"] == 201 == found["tp"] + found["fp"] + found["tn"] + found["fn"]
    # A single column tells multinomial naive Bayes nothing.
    assert name == "naive_bayes" or found["accuracy"] == pytest.approx(200 / 201)


def test_only_categories(spark, labelled, scratch):
    found = evaluate_classifier(*labelled, "shape", ["colour"], [], scratch, "decision_tree").collect()
    assert dict(found)["train_rows"] == 602 and dict(found)["accuracy"] > 0.9
    with pytest.raises(ValueError, match="unknown classifier"):
        evaluate_classifier(*labelled, "shape", ["colour"], [], scratch, "oracle")
