"""Retail sales extract: profiling, cleaning, features and clustering."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.functions.scalars import OUTLET_SIZE_BY_TYPE
from tablelab.operators import features as feat
from tablelab.operators import clusters, imputation, models, profiling, selection
from tablelab.operators.drift import column_drift
from tablelab.operators.evaluation import evaluate_classifier

TRAIN = "retail_train"
TEST = "retail_test"

NUMERIC = ["Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Establishment_Year", "Item_Outlet_Sales"]
# Columns profiled by the frequency table, in the retail program's order.
FREQUENCY_COLUMNS = [
    "Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Establishment_Year",
    "Outlet_Size", "Outlet_Location_Type", "Outlet_Type",
]
CORRELATION_PAIRS = [
    ("Item_MRP", "Item_Outlet_Sales"),
    ("Item_Weight", "Item_MRP"),
    ("Item_Visibility", "Item_Outlet_Sales"),
    ("Outlet_Establishment_Year", "Item_Outlet_Sales"),
]
ENCODED = ["Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Size", "Outlet_Location_Type", "Outlet_Type"]
SEGMENT_CATEGORICAL = [
    "Item_Identifier", "Item_Fat_Content", "Item_Type", "Outlet_Identifier",
    "Outlet_Size1", "Outlet_Location_Type", "Outlet_Type",
]
SEGMENT_NUMERIC = ["Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Establishment_Year", "Item_Outlet_Sales"]
# The item catalogue grows with the data; all other categories have few values.
SEGMENT_GROWING = ["Item_Identifier"]
SEGMENT_SEED = 99999999
CLASSIFIED_CATEGORICAL = ["Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Size", "Outlet_Location_Type"]
CLASSIFIED_NUMERIC = ["Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Establishment_Year"]


def train(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRAIN)


def column_variances(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.variances(train(spark, base_dir))


def column_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(train(spark, base_dir))


def category_frequencies(spark: SparkSession, base_dir: str, columns=FREQUENCY_COLUMNS) -> DataFrame:
    return profiling.value_frequencies(train(spark, base_dir), columns)


def numeric_correlations(spark: SparkSession, base_dir: str, pairs=CORRELATION_PAIRS) -> DataFrame:
    return profiling.pair_correlations(train(spark, base_dir), pairs)


def outlet_size_values(spark: SparkSession, base_dir: str, column: str = "Outlet_Size") -> DataFrame:
    return profiling.distinct_values(train(spark, base_dir), column)


def item_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.sorted_counts(train(spark, base_dir), "Item_Type")


def approx_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(train(spark, base_dir))


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_quartiles(train(spark, base_dir), NUMERIC)


def sales_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.project(
        train(spark, base_dir),
        {"Item_Identifier": "item", "Outlet_Identifier": "outlet", "Item_MRP": "mrp", "Item_Outlet_Sales": "sales"},
        {"source": "train"},
    )


def rows_missing_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    df = train(spark, base_dir)
    return df.where(F.col("Item_Weight").isNull()).select("Item_Identifier", "Outlet_Identifier", "Outlet_Type")


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.complete_rows(train(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.shape(train(spark, base_dir))


def missing_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_audit(train(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.summary_stats(train(spark, base_dir), NUMERIC, exact=True)


def exact_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_counts(train(spark, base_dir))


def top_selling_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return selection.top_rows(
        train(spark, base_dir), F.col("Item_Outlet_Sales").desc_nulls_last(), n,
        ["Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"],
    )


def examples_per_outlet_type(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    cols = ["Outlet_Type", "Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"]
    return selection.rows_per_group(
        train(spark, base_dir), ["Outlet_Type"], n,
        [F.col("Item_Identifier"), F.col("Outlet_Identifier"), F.col("Item_Outlet_Sales")], cols,
    )


def weight_mean_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    filled, report = imputation.fill_mean(train(spark, base_dir), "Item_Weight", "Item_Weight_filled")
    report.write.mode("overwrite").parquet(scratch_path(spark, "weight_fill_report"))
    return filled.select("Item_Identifier", "Outlet_Identifier", "Item_Weight", "Item_Weight_filled")


def outlet_size_fill(spark: SparkSession, base_dir: str, mapping=OUTLET_SIZE_BY_TYPE, default=None) -> DataFrame:
    df = imputation.fill_from_lookup(train(spark, base_dir), "Outlet_Size", "Outlet_Type", mapping, "Outlet_Size1", default)
    return df.select("Outlet_Identifier", "Outlet_Type", "Outlet_Size", "Outlet_Size1")


def whole_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven-row profile of the training extract, text columns included."""
    return profiling.profile_table(train(spark, base_dir))


def category_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["Item_Fat_Content", "Item_Type", "Outlet_Size"]
    model = feat.fit_category_indexer(train(spark, base_dir), cols)
    out = model.transform(read_table(spark, base_dir, TEST))
    return out.select("Item_Identifier", "Outlet_Identifier", *[f"{c}_index" for c in cols])


def category_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["Item_Fat_Content", "Outlet_Size"]
    model = Pipeline(stages=[feat.category_indexer(cols), feat.one_hot_encoder(cols)]).fit(train(spark, base_dir))
    out = model.transform(read_table(spark, base_dir, TEST))
    return out.select("Item_Identifier", "Outlet_Identifier", *[feat.as_array(f"{c}_vec").alias(f"{c}_vec") for c in cols])


def assembled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    df = train(spark, base_dir)
    model = feat.fit_encoding(df, ["Outlet_Type"], ["Item_Weight", "Item_Visibility", "Item_MRP"])
    return model.transform(df).select("Item_Identifier", "Outlet_Identifier", feat.as_array("features").alias("features"))


def scaled_slice(spark: SparkSession, base_dir: str, indices=(1, 2)) -> DataFrame:
    numeric = ["Item_Weight", "Item_Visibility", "Item_MRP", "Item_Outlet_Sales"]
    out = feat.slice_and_scale(train(spark, base_dir), numeric, indices, "scaled")
    return out.select("Item_Identifier", "Outlet_Identifier", feat.as_array("scaled").alias("scaled"))


def shared_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    tr = train(spark, base_dir)
    te = read_table(spark, base_dir, TEST)
    numeric = ["Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Establishment_Year"]
    model = feat.fit_encoding(tr, ENCODED, numeric)
    cols = ["Item_Identifier", "Outlet_Identifier", feat.as_array("features").alias("features")]
    return model.transform(tr).select(F.lit("train").alias("source"), *cols).unionByName(
        model.transform(te).select(F.lit("test").alias("source"), *cols)
    )


def sales_clusters(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    df = train(spark, base_dir)
    assembler = feat.assemble(["Item_Visibility", "Item_MRP", "Item_Outlet_Sales"])
    data = assembler.transform(df)
    points = models.training_frame(data, ["features"])
    try:
        start = models.kmeans(k=k, seed=seed).fit(points).clusterCenters()
        centres = clusters.settled_centres(points, "features", np.stack(start))
    finally:
        points.unpersist()
    return data.withColumn("_nearest", clusters.nearest_centre("features", centres)).select(
        "Item_Identifier", "Outlet_Identifier", "_nearest.cluster", "_nearest.centre"
    )


def fit_cluster_scoring_model(train_df: DataFrame, k: int = 10, seed: int = 1) -> PipelineModel:
    """Encoding plus k-means, fitted on training rows only."""
    numeric = ["Item_Visibility", "Item_MRP", "Outlet_Establishment_Year"]
    encoding = feat.fit_encoding(train_df, ENCODED, numeric)
    clusters = models.fit_persisted(models.kmeans(k=k, seed=seed), encoding.transform(train_df).select("features"))
    return PipelineModel(stages=[*encoding.stages, clusters])


def cluster_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    model = fit_cluster_scoring_model(train(spark, base_dir))
    path = scratch_path(spark, "retail_cluster_model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(read_table(spark, base_dir, TEST))
    return scored.select("Item_Identifier", "Outlet_Identifier", F.col("cluster").cast("int").alias("cluster"))


def segmentation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Profile, clean, split, encode and cluster the retail training extract.

    Side tables written under ``out_dir``: shape, profile, fill report,
    four example rows per cluster, and the cluster assignments (whose
    re-read is returned).
    """
    out_dir = out_dir or scratch_path(spark, "retail_segmentation")
    raw = train(spark, base_dir)
    profiling.shape(raw).write.mode("overwrite").parquet(f"{out_dir}/shape")
    profiling.profile_table(raw).write.mode("overwrite").parquet(f"{out_dir}/profile")
    # The split reads the raw columns, so that no other row can move a row to the other side.
    split = feat.split_column([F.col(f"`{c}`") for c in raw.columns], (0.7, 0.3), SEGMENT_SEED)
    filled, report = imputation.fill_mean(raw.withColumn("_split", split), "Item_Weight", "_weight")
    report.write.mode("overwrite").parquet(f"{out_dir}/fill_report")
    cleaned = filled.withColumn("Item_Weight", F.col("_weight")).drop("_weight")
    cleaned = imputation.fill_from_lookup(cleaned, "Outlet_Size", "Outlet_Type", OUTLET_SIZE_BY_TYPE, "Outlet_Size1")
    training = cleaned.where(F.col("_split") == "train").drop("_split")
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in SEGMENT_NUMERIC]
    indexed = feat.index_categories(training.where(reduce(and_, known)), training, SEGMENT_CATEGORICAL)
    fixed = {f"{c}_index": feat.code_count(indexed, f"{c}_index") for c in SEGMENT_CATEGORICAL if c not in SEGMENT_GROWING}
    encoded = models.training_frame(indexed.select(
        "Item_Identifier", "Outlet_Identifier", *SEGMENT_NUMERIC, "Outlet_Size1", *[f"{c}_index" for c in SEGMENT_CATEGORICAL]
    ))
    clustered = clusters.cluster_rows(encoded, SEGMENT_NUMERIC, fixed, [f"{c}_index" for c in SEGMENT_GROWING], k)
    assigned = clustered.select(
        "Item_Identifier", "Outlet_Identifier", "Item_Weight", "Outlet_Size1", "Item_Outlet_Sales",
        F.col("cluster").cast("int").alias("cluster"),
    )
    assigned.write.mode("overwrite").parquet(f"{out_dir}/assignments")
    encoded.unpersist()
    result = spark.read.parquet(f"{out_dir}/assignments")
    selection.rows_per_group(
        result, ["cluster"], 4, [F.col("Item_Identifier"), F.col("Outlet_Identifier")], result.columns
    ).write.mode("overwrite").parquet(f"{out_dir}/examples")
    return result


def classification_job(
    spark: SparkSession,
    base_dir: str,
    label: str = "Outlet_Type",
    categorical=CLASSIFIED_CATEGORICAL,
    numeric=CLASSIFIED_NUMERIC,
    classifier: str = "one_vs_rest",
    out_dir: str | None = None,
) -> DataFrame:
    """Learn ``label`` from the listed columns of the training extract and evaluate the classifier on the scoring extract."""
    tables = [read_table(spark, base_dir, name) for name in (TRAIN, TEST)]
    out_dir = out_dir or scratch_path(spark, "retail_classification")
    return evaluate_classifier(*tables, label, categorical, numeric, out_dir, classifier)


def _fit_sales(rows: DataFrame, means: dict[str, float]) -> PipelineModel:
    """Encoding and least squares of sales; a missing category is an indicator of its own."""
    filled = rows.fillna(means)
    encoding = feat.fit_encoding(filled, ENCODED, list(means))
    data = encoding.transform(filled).select("features", "Item_Outlet_Sales")
    return PipelineModel(stages=[*encoding.stages, models.least_squares("Item_Outlet_Sales").fit(data)])


def sales_prediction_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring extract with ``predicted_sales``, by least squares on all columns of the training extract but the item code.

    Missing numbers count as the training mean of their column. The table ``errors`` under ``out_dir`` has the mean squared, root mean squared and mean
    absolute error on 30% of the training rows, from a fit on the others.
    """
    out_dir = out_dir or scratch_path(spark, "retail_sales_prediction")
    sales = F.col("Item_Outlet_Sales")
    known = train(spark, base_dir).where(sales.isNotNull() & ~F.isnan(sales))
    numbers = [F.col(c).cast("double").alias(c) for c in CLASSIFIED_NUMERIC]
    given = train(spark, base_dir).agg(*[F.avg(F.when(~F.isnan(c), c)).alias(name) for c, name in zip(numbers, CLASSIFIED_NUMERIC, strict=True)])
    # A column without any number gives no information, whatever stands in it.
    means = {c: m if m is not None else 0.0 for c, m in given.first().asDict().items()}
    typed = known.withColumns({c: F.col(c).cast("double") for c in CLASSIFIED_NUMERIC})
    learnt, held = feat.train_test_split(typed)
    error = F.col("prediction") - sales
    scored = _fit_sales(learnt, means).transform(held.fillna(means))
    errors = scored.agg(F.avg(error * error).alias("mse"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"))
    errors.write.mode("overwrite").parquet(f"{out_dir}/errors")
    rows = read_table(spark, base_dir, TEST)
    copies = {f"_{c}": F.col(c) for c in CLASSIFIED_NUMERIC}
    prepared = rows.withColumns(copies).withColumns({c: F.col(c).cast("double") for c in CLASSIFIED_NUMERIC}).fillna(means)
    predicted = _fit_sales(typed, means).transform(prepared)
    return predicted.select(*[F.col(f"_{c}" if c in CLASSIFIED_NUMERIC else c).alias(c) for c in rows.columns], F.col("prediction").alias("predicted_sales"))


def extract_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each column of the scoring extract has moved from the training extract."""
    found = column_drift(*[read_table(spark, base_dir, name) for name in (TRAIN, TEST)])
    return found.withColumnsRenamed({"first_nulls": "train_nulls", "second_nulls": "test_nulls"})


def item_catalogue_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per product of both extracts, each field the value on most of its rows, the smallest among equals.

    Fat content is spelled in one way first. ``conflicts`` counts the fields with more than one value. ``out_dir`` gets both
    extracts as ``train`` and ``test`` with missing weights filled from the catalogue, else with the training mean.
    """
    out_dir = out_dir or scratch_path(spark, "retail_item_catalogue")
    extracts = {"train": train(spark, base_dir), "test": read_table(spark, base_dir, TEST)}
    fat = F.trim("Item_Fat_Content")
    spelled = F.when(F.lower(fat).isin("low fat", "lf"), "Low Fat").when(F.lower(fat).isin("regular", "reg"), "Regular").otherwise(fat)
    weight = F.col("Item_Weight").cast("double")
    fields = {
        "Item_Weight": F.when(~F.isnan(weight), weight + F.lit(0.0)),
        "Item_Type": F.trim("Item_Type"),
        "Item_Fat_Content": spelled,
    }
    sides = [df.select("Item_Identifier", *[v.alias(c) for c, v in fields.items()], F.lit(n).alias("source")) for n, df in extracts.items()]
    conflicts = [F.coalesce((F.min(c) != F.max(c)).cast("int"), F.lit(0)) for c in fields]
    path = f"{out_dir}/catalogue"
    sides[0].unionByName(sides[1]).groupBy("Item_Identifier").agg(
        *[F.mode(c, True).alias(c) for c in fields],
        *[F.count_if(F.col("source") == n).alias(f"{n}_rows") for n in extracts],
        sum(conflicts, F.lit(0)).alias("conflicts"),
    ).write.mode("overwrite").parquet(path)
    catalogue = spark.read.parquet(path)
    mean = extracts["train"].agg(F.avg(fields["Item_Weight"]).alias("mean")).first()["mean"]
    known = catalogue.select(F.col("Item_Identifier").alias("_item"), F.col("Item_Weight").alias("_weight"))
    for name, df in extracts.items():
        filled = F.coalesce(fields["Item_Weight"], "_weight", F.lit(mean).cast("double"))
        joined = df.join(known, F.col("Item_Identifier").eqNullSafe(F.col("_item")), "left")
        joined.withColumn("Item_Weight", filled).select(*df.columns).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return catalogue


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

RETAIL_COLUMNS = [
    "Item_Identifier", "Item_Weight", "Item_Fat_Content", "Item_Visibility", "Item_Type", "Item_MRP",
    "Outlet_Identifier", "Outlet_Establishment_Year", "Outlet_Size", "Outlet_Location_Type", "Outlet_Type",
    "Item_Outlet_Sales",
]

VARIANCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, var_samp({c}) AS variance FROM retail_train"
    if c in NUMERIC
    else f"SELECT '{c}' AS column_name, CAST(NULL AS DOUBLE) AS variance"
    for c in RETAIL_COLUMNS
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM retail_train"
    for c in RETAIL_COLUMNS
)

VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM retail_train GROUP BY 2"
    for c in FREQUENCY_COLUMNS
)

PAIR_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count({a} + {b}) AS n,
       CASE WHEN count({a} + {b}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS correlation
FROM retail_train"""
    for a, b in CORRELATION_PAIRS
)

DISTINCT_VALUES_SQL = """
SELECT value, count(*) OVER () AS n_values
FROM (SELECT DISTINCT CAST(Outlet_Size AS VARCHAR) AS value FROM retail_train)
"""

SORTED_COUNTS_SQL = """
SELECT Item_Type, rows, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM (SELECT Item_Type, count(*) AS rows FROM retail_train GROUP BY Item_Type)
"""

PROJECT_SQL = """
SELECT Item_Identifier AS item, Outlet_Identifier AS outlet, Item_MRP AS mrp, Item_Outlet_Sales AS sales,
       'train' AS source
FROM retail_train
"""

FILTER_NULL_SQL = """
SELECT Item_Identifier, Outlet_Identifier, Outlet_Type FROM retail_train WHERE Item_Weight IS NULL
"""

COMPLETE_ROWS_SQL = (
    "SELECT * FROM retail_train WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in RETAIL_COLUMNS)
    + " AND "
    + " AND ".join(f"NOT isnan({c})" for c in ["Item_Weight", "Item_Visibility", "Item_MRP", "Item_Outlet_Sales"])
)

SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(12 AS INTEGER) AS n_columns FROM retail_train"

NULL_AUDIT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE NOT ({COMPLETE_ROWS_SQL.split(' WHERE ', 1)[1]})) AS rows_with_missing,
       count(*) FILTER (WHERE {COMPLETE_ROWS_SQL.split(' WHERE ', 1)[1]}) AS complete_rows
FROM retail_train
"""

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min,
       CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS q25, CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS median,
       CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM retail_train"""
    for c in NUMERIC
)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM retail_train" for c in RETAIL_COLUMNS
)

IMPUTE_MEAN_SQL = """
SELECT Item_Identifier, Outlet_Identifier, Item_Weight,
       coalesce(Item_Weight, (SELECT avg(Item_Weight) FROM retail_train)) AS Item_Weight_filled
FROM retail_train
"""

IMPUTE_LOOKUP_SQL = """
SELECT Outlet_Identifier, Outlet_Type, Outlet_Size,
       coalesce(Outlet_Size, CASE Outlet_Type WHEN 'Supermarket Type1' THEN 'High'
                                              WHEN 'Supermarket Type2' THEN 'small'
                                              WHEN 'Supermarket Type3' THEN 'small'
                                              WHEN 'Grocery Store' THEN 'Mediaum' END) AS Outlet_Size1
FROM retail_train
"""

TOP_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Item_Outlet_Sales DESC) AS INTEGER) AS pos,
       Item_Identifier, Outlet_Identifier, Item_Outlet_Sales
FROM retail_train ORDER BY Item_Outlet_Sales DESC LIMIT 20
"""


def _index_cte(col: str) -> str:
    return f"""{col}_f AS (SELECT {col} AS v, count(*) AS c FROM retail_train WHERE {col} IS NOT NULL GROUP BY 1),
{col}_i AS (SELECT v, row_number() OVER (ORDER BY c DESC, v) - 1 AS idx FROM {col}_f),
{col}_k AS (SELECT count(*) AS k FROM {col}_f)"""


def _index_of(col: str) -> str:
    return f"coalesce({col}_i.idx, {col}_k.k)"


def _index_joins(col: str, alias: str = "t") -> str:
    return f" LEFT JOIN {col}_i ON {alias}.{col} = {col}_i.v CROSS JOIN {col}_k"


def _one_hot_of(col: str) -> str:
    return f"list_transform(range({col}_k.k + 1), lambda i: CASE WHEN i = {_index_of(col)} THEN 1.0 ELSE 0.0 END)"


INDEX_CATEGORIES_SQL = (
    "WITH "
    + ",\n".join(_index_cte(c) for c in ["Item_Fat_Content", "Item_Type", "Outlet_Size"])
    + "\nSELECT t.Item_Identifier, t.Outlet_Identifier, "
    + ", ".join(f"CAST({_index_of(c)} AS DOUBLE) AS {c}_index" for c in ["Item_Fat_Content", "Item_Type", "Outlet_Size"])
    + " FROM retail_test t"
    + "".join(_index_joins(c) for c in ["Item_Fat_Content", "Item_Type", "Outlet_Size"])
)

ONE_HOT_SQL = (
    "WITH "
    + ",\n".join(_index_cte(c) for c in ["Item_Fat_Content", "Outlet_Size"])
    + "\nSELECT t.Item_Identifier, t.Outlet_Identifier, "
    + ", ".join(f"CAST({_one_hot_of(c)} AS DOUBLE[]) AS {c}_vec" for c in ["Item_Fat_Content", "Outlet_Size"])
    + " FROM retail_test t"
    + "".join(_index_joins(c) for c in ["Item_Fat_Content", "Outlet_Size"])
)

ASSEMBLE_FEATURES_SQL = (
    "WITH "
    + _index_cte("Outlet_Type")
    + "\nSELECT t.Item_Identifier, t.Outlet_Identifier, "
    + "CAST(list_concat([t.Item_Weight, t.Item_Visibility, t.Item_MRP], "
    + _one_hot_of("Outlet_Type")
    + ") AS DOUBLE[]) AS features FROM retail_train t"
    + _index_joins("Outlet_Type")
    + " WHERE t.Item_Weight IS NOT NULL AND t.Item_Visibility IS NOT NULL AND t.Item_MRP IS NOT NULL"
)

SLICE_AND_SCALE_SQL = """
WITH kept AS (
  SELECT * FROM retail_train
  WHERE Item_Weight IS NOT NULL AND Item_Visibility IS NOT NULL AND Item_MRP IS NOT NULL
    AND Item_Outlet_Sales IS NOT NULL),
s AS (SELECT avg(Item_Visibility) AS mv, stddev_samp(Item_Visibility) AS sv,
             avg(Item_MRP) AS mm, stddev_samp(Item_MRP) AS sm FROM kept)
SELECT Item_Identifier, Outlet_Identifier,
       [CASE WHEN sv > 0 THEN (Item_Visibility - mv) / sv ELSE 0.0 END,
        CASE WHEN sm > 0 THEN (Item_MRP - mm) / sm ELSE 0.0 END] AS scaled
FROM kept, s
"""

_DRIFT_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS c, {number} AS n, {text} AS t, {source} AS b FROM {table}"
    for c in RETAIL_COLUMNS[:-1]
    for number, text in [(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0::DOUBLE END", "NULL") if c in NUMERIC else ("NULL::DOUBLE", c)]
    for source, table in enumerate(["retail_train", "retail_test"])
)

EXTRACT_DRIFT_SQL = f"""
WITH v AS ({_DRIFT_VALUES}),
r AS (SELECT c, count(*) FILTER (b = 0) AS ra, count(*) FILTER (b = 1) AS rb,
             count(coalesce(t, n::VARCHAR)) FILTER (b = 0) AS a, count(coalesce(t, n::VARCHAR)) FILTER (b = 1) AS b FROM v GROUP BY c),
k AS (SELECT c, n, t, count(*) FILTER (b = 0) AS ka, count(*) FILTER (b = 1) AS kb FROM v
      WHERE n IS NOT NULL OR t IS NOT NULL GROUP BY c, n, t),
s AS (SELECT *, sum(ka) OVER w AS sa, sum(kb) OVER w AS sb FROM k WINDOW w AS (PARTITION BY c ORDER BY n RANGE UNBOUNDED PRECEDING))
SELECT c AS column_name, 1 - any_value(a) / any_value(ra) AS train_nulls, 1 - any_value(b) / any_value(rb) AS test_nulls,
       sum(CASE WHEN ka = 0 THEN kb ELSE 0 END) / any_value(b) AS unseen,
       CASE WHEN any_value(t) IS NULL THEN max(abs(sa / a - sb / b)) ELSE sum(abs(ka / a - kb / b)) / 2 END AS distance
FROM s JOIN r USING (c) GROUP BY c
"""

_ITEM_ROWS = "\nUNION ALL\n".join(
    f"""SELECT Item_Identifier, {source} AS test, CASE WHEN isnan(Item_Weight) THEN NULL ELSE Item_Weight END AS w, trim(Item_Type, ' ') AS k,
       CASE WHEN lower(trim(Item_Fat_Content, ' ')) IN ('low fat', 'lf') THEN 'Low Fat'
            WHEN lower(trim(Item_Fat_Content, ' ')) IN ('regular', 'reg') THEN 'Regular' ELSE trim(Item_Fat_Content, ' ') END AS f FROM {table}"""
    for source, table in enumerate(["retail_train", "retail_test"])
)


def _usual(c: str) -> str:
    return f"""{c}_v AS (SELECT Item_Identifier, {c}, row_number() OVER (PARTITION BY Item_Identifier ORDER BY count(*) DESC, {c}) AS place
      FROM r WHERE {c} IS NOT NULL GROUP BY Item_Identifier, {c})"""


ITEM_CATALOGUE_SQL = f"""
WITH r AS ({_ITEM_ROWS}), {_usual("w")}, {_usual("k")}, {_usual("f")},
g AS (SELECT Item_Identifier, count(*) FILTER (test = 0) AS train_rows, count(*) FILTER (test = 1) AS test_rows,
             (count(DISTINCT w) > 1)::INT + (count(DISTINCT k) > 1)::INT + (count(DISTINCT f) > 1)::INT AS conflicts FROM r GROUP BY Item_Identifier)
SELECT g.Item_Identifier, w AS Item_Weight, k AS Item_Type, f AS Item_Fat_Content, train_rows, test_rows, conflicts
FROM g LEFT JOIN w_v ON g.Item_Identifier = w_v.Item_Identifier AND w_v.place = 1
       LEFT JOIN k_v ON g.Item_Identifier = k_v.Item_Identifier AND k_v.place = 1
       LEFT JOIN f_v ON g.Item_Identifier = f_v.Item_Identifier AND f_v.place = 1
"""
