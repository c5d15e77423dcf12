"""Classifier evaluation on scored rows.

Every metric is derived from one of two small reductions of the scored rows:

- the confusion counts per (run, label, prediction), and
- the threshold table: per (run, distinct score), the positives and negatives
  at that score and their running totals in order of falling score.

The running totals are computed by :func:`running_totals` over score ranges
that hold about equally many scores each, so a run with many distinct scores is not
ordered in a single task, however its scores are distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.context import cut_lineage
from tablelab.operators.ordering import range_cuts, range_number, running_totals


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def confusion_counts(df: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (keys, label, prediction); rows with null label are excluded."""
    return (
        df.where(_c(label).isNotNull())
        .groupBy(*[_c(k) for k in keys], _c(label), _c(prediction))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def confusion_matrix(counts: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Labels down, predictions across, from confusion counts: one row per key and class.

    ``predictions`` lists the key's classes in ascending order (NaN last), which are all values seen as a
    label or as a prediction; ``rows`` has the count for each of them.
    """
    keys = list(keys)
    seen = counts.select(*keys, F.explode(F.array(_c(label), _c(prediction))).alias("class"))
    # Grouping takes all NaN for one value; collecting a set does not.
    classes = seen.distinct().groupBy(*keys).agg(F.array_sort(F.collect_list("class")).alias("predictions"))
    lines = classes.select(*keys, "predictions", F.explode("predictions").alias(label))
    cells = lines.select(*keys, "predictions", label, F.posexplode("predictions").alias("_place", prediction))
    return (
        cells.join(counts, [*keys, label, prediction], "left")
        .groupBy(*keys, label)
        .agg(
            F.first("predictions").alias("predictions"),
            F.array_sort(F.collect_list(F.struct("_place", F.coalesce("rows", F.lit(0)).alias("rows")))).alias("_cells"),
        )
        .select(*keys, label, "predictions", F.col("_cells.rows").alias("rows"))
    )


def binary_cells(df: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per key: total, correct, wrong, tp, fp, tn, fn and the correct and wrong ratios."""
    y, p = _c(label), _c(prediction)
    cells = (
        df.groupBy(*[_c(k) for k in keys])
        .agg(
            F.count(y).alias("total"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
        )
    )
    return cells.select(
        *keys,
        "total",
        (F.col("tp") + F.col("tn")).alias("correct"),
        (F.col("fp") + F.col("fn")).alias("wrong"),
        "tp",
        "fp",
        "tn",
        "fn",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("total")).alias("correct_ratio"),
        F.try_divide(F.col("fp") + F.col("fn"), F.col("total")).alias("wrong_ratio"),
    )


def threshold_table(
    df: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label", materialize: bool = True
) -> DataFrame:
    """Per (keys, distinct score), in order of falling score.

    Columns: keys, ``threshold``, ``pos``/``neg`` (rows at this score),
    ``cum_pos``/``cum_neg`` (rows with score >= threshold), ``idx`` (1 for the
    highest score), and the key totals ``P``/``N``. Rows with null label or
    score are excluded; a key with no other rows has one row with a null
    threshold. Label 1 is positive and label 0 negative. With
    ``materialize`` (the default) the per-score counts are checkpointed,
    which runs one job when the table is defined.
    """
    y, s = _c(label), _c(score)
    usable = y.isNotNull() & s.isNotNull()
    per_score = df.groupBy(*[_c(k) for k in keys], F.when(usable, s).alias("threshold")).agg(
        F.count_if(usable & (y == 1)).alias("pos"), F.count_if(usable & (y == 0)).alias("neg")
    )
    if materialize:
        # The per-score table feeds three branches; writing it once to the
        # checkpoint folder keeps the scored rows from being scanned again.
        per_score = cut_lineage(per_score)
    totals = per_score.groupBy(*[_c(k) for k in keys]).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), range_cuts(F.col("threshold")).alias("_cuts")
    )
    running = running_totals(
        per_score.where(F.col("threshold").isNotNull()).join(totals.select(*keys, "_cuts"), list(keys)),
        keys,
        order=[F.col("threshold").desc()],
        coarse=-range_number(F.col("threshold"), F.col("_cuts")),
        sums={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")},
        row_number="idx",
    ).drop("_cuts")
    totals = totals.drop("_cuts")
    return totals.join(running, list(keys), "left")


def roc_area_from_table(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact ROC area per key: the chance a positive outscores a negative, ties half.

    Equals the trapezoid area under the (FPR, TPR) points at every distinct
    score. Null when a key lacks positives or negatives.
    """
    above = F.col("cum_pos") - F.col("pos")
    return table.groupBy(*keys).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_u"), F.first("P").alias("P"), F.first("N").alias("N")
    ).select(*keys, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / F.col("P") / F.col("N")).alias("area"))


def pr_area_from_table(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trapezoid area under the precision-recall curve per key.

    The curve starts at recall 0 with the first threshold's precision; null
    when a key has no positives.
    """
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    recall = F.try_divide(tp, F.col("P"))
    prev_recall = F.try_divide(prev_tp, F.col("P"))
    precision = F.try_divide(tp, tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    return table.groupBy(*keys).agg(
        F.sum((recall - prev_recall) * (precision + prev_precision) / 2.0).alias("area")
    )


def f1_by_threshold(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """F1 at each distinct score when rows with score >= threshold are positive."""
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("P") - tp
    denom = 2 * tp + fp + fn
    f1 = F.when(denom > 0, (2 * tp).cast("double") / denom).otherwise(F.lit(0.0))
    return table.where(F.col("threshold").isNotNull()).select(
        *keys, "threshold", f1.alias("f1"), "cum_pos", "cum_neg", "P", "N"
    )


def best_threshold(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The threshold with the highest F1 per key (ties to the highest threshold) and its cells."""
    f1 = f1_by_threshold(table, keys).where(F.col("P") > 0)
    best = f1.groupBy(*keys).agg(
        F.max(F.struct("f1", "threshold", "cum_pos", "cum_neg", "P", "N")).alias("b")
    )
    return best.select(
        *keys,
        F.col("b.threshold").alias("threshold"),
        F.col("b.f1").alias("f1"),
        F.col("b.cum_pos").alias("tp"),
        F.col("b.cum_neg").alias("fp"),
        (F.col("b.N") - F.col("b.cum_neg")).alias("tn"),
        (F.col("b.P") - F.col("b.cum_pos")).alias("fn"),
    )


def roc_curve(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(FPR, TPR) points from (0, 0) to (1, 1), one per distinct score, for keys with both classes."""
    both = table.where((F.col("P") > 0) & (F.col("N") > 0))
    points = both.select(
        *keys,
        F.col("idx").alias("pt"),
        "threshold",
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = both.where(F.col("idx") == 1).select(
        *keys,
        F.lit(0).alias("pt"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def binned_roc_area(
    df: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label", bins: int = 1000
) -> DataFrame:
    """ROC area per key with scores grouped into at most ``bins`` equal-width bins of the key's own score range.

    One aggregation shrinks any run to at most ``bins`` rows per key; the
    ordering then touches only that small table. Scores in one bin count as
    ties, so the error is bounded by the mass that shares a bin.
    """
    y, s = _c(label), _c(score)
    usable = df.where(y.isNotNull() & s.isNotNull()).select(*[_c(k) for k in keys], s.alias("s"), y.alias("y"))
    spans = usable.groupBy(*keys).agg(F.min("s").alias("low"), F.max("s").alias("high"))
    place = F.coalesce(F.try_divide(F.col("s") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    per_bin = (
        usable.join(spans, list(keys))
        .groupBy(*keys, F.least(F.floor(place * bins), F.lit(bins - 1)).cast("int").alias("bin"))
        .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    )
    w = Window.partitionBy(*keys).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bin.withColumn("above", F.coalesce(F.sum("pos").over(w), F.lit(0)))
    return above.groupBy(*keys).agg(
        F.sum(F.col("neg") * (F.col("above") + F.col("pos") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).where((F.col("P") > 0) & (F.col("N") > 0)).select(*keys, (F.col("_u") / F.col("P") / F.col("N")).alias("area"))


def per_class_metrics(counts: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per (keys, class): n_true, n_pred, tp, precision, recall, f1, fpr.

    Built from confusion counts. A class appears when it occurs as a label or
    as a prediction. precision is 0 when never predicted; recall and f1 are
    null when the class never occurs as a label; fpr is null when every row
    has that label.
    """
    keys = list(keys)
    true, predicted, rows = F.col(label), F.col(prediction), F.col("rows")
    hit = F.when(true == predicted, rows).otherwise(0)
    none = F.lit(0).cast("bigint")
    sides = counts.select(
        *keys,
        F.inline(
            F.array(
                F.struct(true.alias("class"), rows.alias("n_true"), none.alias("n_pred"), hit.cast("bigint").alias("tp")),
                F.struct(predicted.alias("class"), none.alias("n_true"), rows.alias("n_pred"), none.alias("tp")),
            )
        ),
    )
    classes = sides.groupBy(*keys, "class").agg(*[F.sum(c).alias(c) for c in ("n_true", "n_pred", "tp")])
    t = classes.withColumn("_N", F.sum("n_true").over(Window.partitionBy(*keys)))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true"))
    t = t.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("recall").isNull(), F.lit(None)).when(
        F.col("precision") + F.col("recall") == 0, F.lit(0.0)
    ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    fpr = F.when(F.col("_N") - F.col("n_true") > 0, (F.col("n_pred") - F.col("tp")) / (F.col("_N") - F.col("n_true")))
    return t.select(
        *keys, F.col("class").cast("double").alias("class"), "n_true", "n_pred", "tp", "precision", "recall",
        f1.cast("double").alias("f1"), fpr.cast("double").alias("fpr"), F.col("_N").alias("N"),
    )


def multiclass_metrics(counts: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-size-weighted precision, recall, F1 and false-positive rate.

    Weights are n_c / N over classes seen as labels; a class never predicted
    has precision 0, and an fpr with a zero denominator counts as 0.
    """
    pc = per_class_metrics(counts, keys, label, prediction).where(F.col("n_true") > 0)
    w = F.col("n_true") / F.col("N")
    return pc.groupBy(*keys).agg(
        (F.sum("tp") / F.first("N")).alias("accuracy"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.col("f1")).alias("weighted_f1"),
        F.sum(w * F.coalesce(F.col("fpr"), F.lit(0.0))).alias("weighted_fpr"),
    )
