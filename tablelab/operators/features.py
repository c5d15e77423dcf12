"""Feature preparation with ``pyspark.ml`` stages.

Encoders are fitted on the training table only; the fitted model then
transforms every split, so training and scoring rows share one encoding and
one vector width. Category numbering is by falling frequency, ties in
ascending text order; null and unseen values take the extra index k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.context import cut_lineage
from tablelab.operators.ordering import running_totals
from tablelab.operators.profiling import value_frequencies

def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def category_indexer(columns: Sequence[str], suffix: str = "_index") -> StringIndexer:
    """One multi-column indexer: frequency order, ties by text, null/unseen -> k."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}{suffix}" for c in columns],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def one_hot_encoder(columns: Sequence[str], index_suffix: str = "_index", suffix: str = "_vec") -> OneHotEncoder:
    """One-hot vectors of width k + 1; the last slot is null or unseen."""
    return OneHotEncoder(
        inputCols=[f"{c}{index_suffix}" for c in columns],
        outputCols=[f"{c}{suffix}" for c in columns],
        handleInvalid="keep",
        dropLast=True,
    )


def fit_category_indexer(train: DataFrame, columns: Sequence[str]):
    return category_indexer(columns).fit(train)


def index_categories(rows: DataFrame, train: DataFrame, columns: Sequence[str], suffix: str = "_index") -> DataFrame:
    """Number categories as :func:`category_indexer` does, for columns whose values grow with the data.

    The values and their numbers stay in a distributed table that is joined to ``rows``; the driver learns
    only how many there are.
    """
    counts = value_frequencies(train, columns).where(F.col("value").isNotNull())
    codes = cut_lineage(
        running_totals(
            counts,
            ["column_name"],
            order=[F.col("rows").desc(), F.col("value")],
            coarse=F.struct(-F.col("rows"), F.substring("value", 1, 4)),
            row_number="place",
        )
    )
    sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    for c in columns:
        size = sizes.get(c, 0)
        own = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), (F.col("place") - 1.0).alias("_code"))
        known = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        rows = (
            rows.join(own, _c(c).cast("string") == F.col("_value"), "left")
            .withColumn(f"{c}{suffix}", F.coalesce("_code", F.lit(float(size))).alias(f"{c}{suffix}", metadata=known))
            .drop("_value", "_code")
        )
    return rows


def code_count(indexed: DataFrame, column: str) -> int:
    """How many codes a column of :func:`index_categories` can hold, the one for null and unseen values included."""
    return indexed.schema[column].metadata["ml_attr"]["num_vals"]


def encoding_pipeline(categorical: Sequence[str], numeric: Sequence[str], output: str = "features") -> Pipeline:
    """Index and one-hot the categorical columns, then assemble numeric columns followed by the vectors.

    Rows with a null or NaN numeric input are skipped by the assembler.
    """
    stages = []
    if categorical:
        stages += [category_indexer(categorical), one_hot_encoder(categorical)]
    stages.append(
        VectorAssembler(
            inputCols=list(numeric) + [f"{c}_vec" for c in categorical], outputCol=output, handleInvalid="skip"
        )
    )
    return Pipeline(stages=stages)


def fit_encoding(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], output: str = "features") -> PipelineModel:
    """Fit :func:`encoding_pipeline` on training rows only."""
    return encoding_pipeline(categorical, numeric, output).fit(train)


def as_array(vec: str) -> Column:
    """A vector column as ARRAY<DOUBLE>."""
    return vector_to_array(_c(vec), "float64")


def assemble(numeric: Sequence[str], output: str = "features", handle_invalid: str = "skip") -> VectorAssembler:
    """Concatenate numeric columns into a vector.

    ``skip`` drops rows with a null or NaN input. Inputs that are complete by
    construction can use ``keep``, which adds no filter to the plan.
    """
    return VectorAssembler(inputCols=list(numeric), outputCol=output, handleInvalid=handle_invalid)


def slice_and_scale(df: DataFrame, numeric: Sequence[str], indices: Sequence[int], output: str = "scaled") -> DataFrame:
    """Assemble ``numeric``, keep ``indices`` in the given order, standardise each to mean 0, sd 1.

    Rows with a missing input are skipped. The standard deviation has divisor
    n - 1; a constant position becomes 0.0.
    """
    pipeline = Pipeline(
        stages=[
            assemble(numeric, "_assembled"),
            VectorSlicer(inputCol="_assembled", outputCol="_sliced", indices=list(indices)),
            StandardScaler(inputCol="_sliced", outputCol=output, withMean=True, withStd=True),
        ]
    )
    model = pipeline.fit(df)
    return model.transform(df).drop("_assembled", "_sliced")


def frequency_index(df: DataFrame, column: str, output: str = "label", count: str = "records") -> DataFrame:
    """Number the distinct values of ``column`` by falling count, ties by ascending value.

    Returns one row per distinct value with its count and index (a DOUBLE,
    as ML labels are). Only the distinct values are ordered.
    """
    counts = df.groupBy(_c(column)).agg(F.count(F.lit(1)).alias(count))
    w = Window.orderBy(F.col(count).desc(), _c(column).asc())
    return counts.withColumn(output, (F.row_number().over(w) - 1).cast("double"))


def hash_fraction(seed: int, keys: Sequence[Column]) -> Column:
    """A value in [0, 1) fixed by the seed and the key columns alone."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def split_column(keys: Sequence[Column], weights: Sequence[float] = (0.7, 0.3), seed: int = 5043,
                 names: Sequence[str] = ("train", "test")) -> Column:
    """Split name per row from a hash of the seed and key columns.

    Unlike ``randomSplit`` the assignment does not depend on partitioning or
    row order, and equal keys always share a split.
    """
    total = float(sum(weights))
    u = hash_fraction(seed, keys)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def train_test_split(df: DataFrame, keys: Sequence[str] | None = None, weights: Sequence[float] = (0.7, 0.3),
                     seed: int = 5043) -> tuple[DataFrame, DataFrame]:
    """Seeded two-way split decided by the key columns (default: every column)."""
    cols = [_c(k) for k in (keys or df.columns)]
    tagged = df.withColumn("_split", split_column(cols, weights, seed))
    return (
        tagged.where(F.col("_split") == "train").drop("_split"),
        tagged.where(F.col("_split") == "test").drop("_split"),
    )
