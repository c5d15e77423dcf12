"""From raw training and test tables and lists of columns to an evaluated classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators import features as feat
from tablelab.operators import metrics, models

def usable_rows(df: DataFrame, label: str, numeric: Sequence[str]) -> DataFrame:
    """Rows with a label and without a null or NaN among the numeric columns."""
    for c in numeric:
        number = F.col(f"`{c}`").cast("double")
        df = df.where(number.isNotNull() & ~F.isnan(number))
    return df.where(F.col(f"`{label}`").isNotNull())


def _long(names: Sequence[str]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))


def evaluate_classifier(
    train: DataFrame,
    test: DataFrame,
    label: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    out_dir: str,
    classifier: str = "one_vs_rest",
    reg_param: float = 0.01,
    seed: int = 5043,
) -> DataFrame:
    """Fit a classifier of the given name on ``train`` and report (metric, value) rows for ``test``.

    Labels and categories are numbered on the training rows only. Null and unseen categories share an extra slot, and a
    label unseen in training counts as wrong. The first rows are ``train_rows`` and ``test_rows``. With two classes there
    follow tp, fp, tn and fn, for the rarer one as positive, and accuracy; with more, accuracy and the weighted precision,
    recall, F1 and false-positive rate. ``out_dir`` gets the tables ``confusion`` (label and prediction as text) and
    ``per_class``. Training rows of fewer than two classes raise an error.
    """
    spark = train.sparkSession
    train, test = (usable_rows(df, label, numeric).withColumn("_label", F.col(f"`{label}`").cast("string")) for df in (train, test))
    encoding = feat.fit_encoding(train, categorical, numeric)
    numbering = StringIndexer(inputCol="_label", outputCol="label", handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    classes = list(numbering.labels)
    if len(classes) < 2:
        raise ValueError(f"{label} has {len(classes)} classes in the training rows")
    known = {"ml_attr": {"type": "nominal", "vals": classes}}
    frame = models.training_frame(
        numbering.transform(encoding.transform(train)).select("features", F.col("label").alias("label", metadata=known))
    )
    n_train, width = frame.count(), frame.first()["features"].size
    model = models.classifier(classifier, width, len(classes), seed, reg_param).fit(frame)
    frame.unpersist()
    scored = model.transform(numbering.transform(encoding.transform(test)).select("features", "label"))
    counts = metrics.confusion_counts(scored.select(F.lit("test").alias("split"), "label", "prediction"), ["split"])
    names = F.array(*[F.lit(c) for c in classes])
    # Counts per label and prediction are few, and everything else follows from them.
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    named = [F.get(names, F.col(c).cast("int")).alias(c) for c in ("label", "prediction")]
    counts.select(*named, "rows").write.mode("overwrite").parquet(f"{out_dir}/confusion")
    per_class = metrics.per_class_metrics(counts, ["split"]).drop("split", "N")
    per_class.withColumn("class", F.get(names, F.col("class").cast("int"))).write.mode("overwrite").parquet(f"{out_dir}/per_class")
    sizes = counts.agg(F.lit(n_train).alias("train_rows"), F.coalesce(F.sum("rows"), F.lit(0)).alias("test_rows"))
    if len(classes) == 2:
        true, predicted = F.col("label"), F.col("prediction")
        cells = {"tp": (true == 1) & (predicted == 1), "fp": (true != 1) & (predicted == 1), "tn": (true == 0) & (predicted == 0)}
        sums = [F.sum(F.when(cell, F.col("rows")).otherwise(0)).alias(name) for name, cell in cells.items()]
        missed = F.sum(F.when((true != 0) & (predicted == 0), F.col("rows")).otherwise(0)).alias("fn")
        right = F.sum(F.when(true == predicted, F.col("rows")).otherwise(0))
        measured = counts.agg(*sums, missed, F.try_divide(right, F.sum("rows")).alias("accuracy"))
        reported = ["tp", "fp", "tn", "fn", "accuracy"]
    else:
        measured = metrics.multiclass_metrics(counts, ["split"])
        reported = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr"]
    return sizes.select(_long(["train_rows", "test_rows"])).unionByName(measured.select(_long(reported)))
