"""Parquet tables with declared schemas.

Reading with a declared schema keeps column types stable across files and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fifteen screening features, in table order.
SCREENING_FEATURES = [
    "age_years", "sex_male", "education", "smoker", "cigs_per_day", "on_bp_meds",
    "had_stroke", "hypertensive", "diabetic", "total_chol", "systolic_bp",
    "diastolic_bp", "bmi", "resting_hr", "glucose",
]

_INT_FEATURES = {"sex_male", "education", "smoker", "on_bp_meds", "had_stroke",
                 "hypertensive", "diabetic"}

SCREENINGS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("clinic_id", T.IntegerType()),
        T.StructField("visit_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.IntegerType() if c in _INT_FEATURES else T.DoubleType())
        for c in SCREENING_FEATURES
    ]
    + [
        T.StructField("event_10y", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

SCHEMAS = {
    "screenings": SCREENINGS_SCHEMA,
    "clinics": T.StructType([
        T.StructField("clinic_id", T.IntegerType()),
        T.StructField("clinic_name", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("beds", T.IntegerType()),
    ]),
    "outcome_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("event_10y", T.IntegerType()),
        T.StructField("reported_ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]),
    "upload_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "study_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "study_files": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("id_column", T.StringType()),
        T.StructField("label_column", T.StringType()),
    ]),
    "panel_cells": T.StructType([
        T.StructField("feature_id", T.IntegerType()),
        T.StructField("panel_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "panel_deliveries": T.StructType([
        T.StructField("delivery_id", T.LongType()),
        T.StructField("panel_id", T.LongType()),
        T.StructField("feature_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("reported_ts", T.TimestampType()),
    ]),
    "lab_tests": T.StructType([
        T.StructField("feature_id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("role", T.StringType()),
    ]),
    "fit_settings": T.StructType([
        T.StructField("setting_id", T.IntegerType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("n_blocks", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("tol", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]),
    "model_coefficients": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "labels": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("toxic", T.IntegerType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` (one Parquet file or folder per table)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
