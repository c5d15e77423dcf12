"""Person profiles delivered as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.context import read_table, scratch_path
from tablelab.functions.scalars import age_bucket, age_group_label, clean_text, parse_currency
from tablelab.functions.sql import register_age_group, register_size_for_type
from tablelab.sources.records import json_object_fields, parse_profiles
from tablelab.sources.views import register_view

TABLE = "profile_json"
FEED = "profile_feed"


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_profiles(read_table(spark, base_dir, TABLE), "line")


def _histogram(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(age_bucket("age").alias("bucket")).agg(F.count(F.lit(1)).alias("total"))
    return counts.select("bucket", age_group_label("bucket").alias("age_group"), "total")


def active_age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active profiles per ten-year age bucket, with ``ord`` by bucket, null bucket last."""
    h = _histogram(profiles(spark, base_dir).where("is_active"))
    # At most twelve buckets are numbered here.
    place = F.row_number().over(Window.orderBy(F.col("bucket").asc_nulls_last()))
    return h.select("bucket", "age_group", "total", place.alias("ord"))


def eye_colour_counts(spark: SparkSession, base_dir: str, gender: str = "male") -> DataFrame:
    """Among profiles of one gender (exact text), non-null eye colours counted per value."""
    p = profiles(spark, base_dir).where(F.col("gender") == F.lit(gender))
    return p.groupBy("eyeColor").agg(F.count("eyeColor").alias("count"))


def cleaned_about(spark: SparkSession, base_dir: str) -> DataFrame:
    p = profiles(spark, base_dir)
    return p.select("_id", "about", clean_text("about").alias("about_cleaned"))


def unreadable_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines that are not one JSON object, unchanged, with their line number."""
    feed = read_table(spark, base_dir, FEED)
    return feed.where(json_object_fields("line").isNull()).select("line_number", "line")


def curation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest version of each delivered profile, typed and cleaned, written to ``out_dir/profiles`` and read back.

    A profile is taken wholly from its usable line with the highest number, so
    the result does not depend on the order of the lines. Unusable lines (not
    one JSON object, or without a text ``_id``) go to ``out_dir/quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "profile_curation")
    names = ["_id", "age", "gender", "balance", "about"]
    fields = read_table(spark, base_dir, FEED).select("line_number", "line", json_object_fields("line", names).alias("fields"))

    def text(name: str) -> Column:
        value = F.col("fields")[name]
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    age = F.col("fields.age")
    typed = fields.select(
        "line_number",
        "line",
        text("_id").alias("_id"),
        F.struct(
            "line_number",
            F.when(F.schema_of_variant(age) == "BIGINT", F.try_variant_get(age, "$", "bigint")).alias("age"),
            text("gender").alias("gender"),
            text("balance").alias("balance"),
            text("about").alias("about"),
        ).alias("version"),
    )
    typed.where("_id IS NULL").select("line_number", "line").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    latest = typed.where("_id IS NOT NULL").groupBy("_id").agg(F.max_by("version", "line_number").alias("v"))
    latest.select(
        "_id", "v.line_number", "v.age", "v.gender", parse_currency(F.col("v.balance")).alias("balance"),
        clean_text(F.col("v.about")).alias("about_cleaned"),
    ).write.mode("overwrite").parquet(f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/profiles")


def age_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    p = profiles(spark, base_dir)
    b = age_bucket("age")
    return p.select("_id", "age", b.alias("bucket"), age_group_label(b).alias("age_group"))


def sql_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the SQL functions ``age_group`` and ``size_for_type`` by name to the tables."""
    register_age_group(spark)
    register_size_for_type(spark)
    register_view(profiles(spark, base_dir), "profiles")
    register_view(read_table(spark, base_dir, "retail_train"), "retail")
    return spark.sql(
        """SELECT DISTINCT 'age_group' AS fn, CAST(age AS STRING) AS arg, age_group(age) AS result
           FROM profiles WHERE age IS NOT NULL
           UNION
           SELECT DISTINCT 'size_for_type' AS fn, Outlet_Type AS arg, size_for_type(Outlet_Type) AS result
           FROM retail"""
    )


def age_histogram_job(spark: SparkSession, base_dir: str, gender: str = "male", out_dir: str | None = None) -> DataFrame:
    """Profiles of one gender per ten-year age group, through a named view and SQL functions.

    The gender is a bound parameter. Side table under ``out_dir``: non-null
    eye colours per value among the same gender.
    """
    out_dir = out_dir or scratch_path(spark, "age_histogram")
    register_age_group(spark)
    register_view(profiles(spark, base_dir), "profiles")
    spark.sql(
        "SELECT eyeColor, count(eyeColor) AS count FROM profiles WHERE gender = :g GROUP BY eyeColor",
        args={"g": gender},
    ).write.mode("overwrite").parquet(f"{out_dir}/eye_colours")
    return spark.sql(
        """SELECT CASE WHEN age >= 0 THEN CAST(least((age - 1) / 10, 10) AS INT) END AS bucket,
                  age_group(age) AS age_group, count(1) AS total
           FROM profiles WHERE gender = :g
           GROUP BY 1, 2 ORDER BY bucket NULLS LAST""",
        args={"g": gender},
    )


# Reference SQL (DuckDB dialect) stating what the queries above return, with
# each table registered as a view under its own name.

_PROFILES = """
p AS (
  SELECT json_extract_string(line, '$._id') AS _id,
         CASE WHEN json_type(line, '$.age') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(line, '$.age') AS BIGINT) END AS age,
         json_extract_string(line, '$.gender') AS gender,
         json_extract_string(line, '$.eyeColor') AS eyeColor,
         coalesce(json_type(line, '$.isActive') = 'BOOLEAN' AND json_extract_string(line, '$.isActive') = 'true',
                  false) AS is_active,
         json_extract_string(line, '$.about') AS about
  FROM profile_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
b AS (SELECT *, CASE WHEN age >= 0 THEN least(CAST(trunc((age - 1) / 10) AS INTEGER), 10) END AS bucket FROM p)
"""

_LABEL = "['0-10', '11-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71-80', '81-90', '91-100', '>100'][bucket + 1]"

BUCKET_HISTOGRAM_SQL = f"""
WITH {_PROFILES},
h AS (SELECT bucket, count(*) AS total FROM b WHERE is_active GROUP BY bucket)
SELECT bucket, {_LABEL} AS age_group, total,
       CAST(row_number() OVER (ORDER BY bucket NULLS LAST) AS INTEGER) AS ord
FROM h
"""

FILTERED_CATEGORY_COUNT_SQL = f"""
WITH {_PROFILES}
SELECT eyeColor, count(eyeColor) AS count FROM b WHERE gender = 'male' GROUP BY eyeColor
"""

BUCKETIZE_SQL = f"""
WITH {_PROFILES}
SELECT _id, age, bucket, {_LABEL} AS age_group FROM b
"""

CLEAN_TEXT_SQL = f"""
WITH {_PROFILES}
SELECT _id, about,
       regexp_replace(
         regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(about, 'https?://\\S*', '', 'g'),
             '[^A-Za-z0-9]', ' ', 'g'),
           '\\b[0-9]+\\b', '', 'g'),
         '\\b[A-Za-z0-9]{{1,2}}\\b', '', 'g'),
       '\\s+', ' ', 'g') AS about_cleaned
FROM b
"""

AGE_HISTOGRAM_JOB_SQL = f"""
WITH {_PROFILES}
SELECT bucket, {_LABEL} AS age_group, count(*) AS total FROM b WHERE gender = 'male' GROUP BY bucket
"""

PROFILE_HISTOGRAM_STREAM_SQL = f"""
WITH {_PROFILES}
SELECT gender, bucket, {_LABEL} AS age_group, count(*) AS total FROM b GROUP BY gender, bucket
"""

SQL_FUNCTIONS_SQL = f"""
WITH {_PROFILES}
SELECT DISTINCT 'age_group' AS fn, CAST(age AS VARCHAR) AS arg, {_LABEL} AS result FROM b WHERE age IS NOT NULL
UNION
SELECT DISTINCT 'size_for_type' AS fn, Outlet_Type AS arg,
       CASE Outlet_Type WHEN 'Supermarket Type1' THEN 'High' WHEN 'Supermarket Type2' THEN 'small'
                        WHEN 'Supermarket Type3' THEN 'small' WHEN 'Grocery Store' THEN 'Mediaum' END AS result
FROM retail_train
"""

JSON_LINES_SQL = """
SELECT json_extract_string(line, '$._id') AS _id,
       CASE WHEN json_type(line, '$.age') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(line, '$.age') AS BIGINT) END AS age,
       json_extract_string(line, '$.gender') AS gender,
       json_extract_string(line, '$.eyeColor') AS eyeColor,
       json_extract_string(line, '$.name.first') AS name_first,
       json_extract_string(line, '$.name.last') AS name_last,
       CASE WHEN json_type(line, '$.tags') = 'ARRAY' THEN json_extract_string(line, '$.tags[*]') END AS tags,
       CAST(NULL AS VARCHAR) AS corrupt
FROM profile_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, line
FROM profile_json WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""
