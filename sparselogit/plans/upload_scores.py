"""Uploaded files returned to their sites with a predicted risk for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.functions.expressions import is_finite, sigmoid
from sparselogit.operators.scoring import coefficient_vector, with_class
from sparselogit.plans.screening_data import FEATURE_NAMES
from sparselogit.plans.uploads import field, judged_lines
from sparselogit.session import scratch_path
from sparselogit.sources.csv import csv_scan
from sparselogit.sources.tables import read_table
from sparselogit.sources.versions import last_version, next_version

SCORE_COLUMNS = "line_no bigint, record_id bigint, probability double, prediction int, reason string, file_name string"


def scored_lines(lines: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Every kept or bad line with its probability and class, or the reason why it has none.

    Columns are found by name in each file's own header; a feature with coefficient zero
    need not be there. Blank lines and repeated headers have no row.
    """
    used = {name: b for name, b in coefficients.items() if name != "constant" and b != 0}
    values = {name: field(name).try_cast("double") for name in used}
    margin, complete = F.lit(float(coefficients.get("constant", 0.0))), F.lit(True)
    for name, b in used.items():
        margin, complete = margin + F.lit(float(b)) * values[name], complete & is_finite(values[name])
    has_columns = F.forall(F.array(*[F.lit(n) for n in used]).cast("array<string>"), lambda n: F.array_contains("clean_names", n))
    bad = F.col("reason").isNotNull()
    reason = F.when(bad, "bad line").when(~has_columns, "missing column").when(~complete, "missing value")
    judged = judged_lines(lines).select(
        "file_name", "line_no", F.when(~bad, field("record_id").try_cast("bigint")).alias("record_id"),
        margin.alias("margin"), reason.alias("reason"))
    return with_class(judged.withColumn("probability", F.when(F.col("reason").isNull(), sigmoid(F.col("margin"))))).select(
        "file_name", "line_no", "record_id", "probability", "prediction", "reason")


def write_scored_files(spark: SparkSession, scored: DataFrame, target: str) -> DataFrame:
    """Write one CSV with a header per uploaded file, in `file_name=<name>` below the new version at
    `target`, and read all of them back.

    A file's lines go to one task, as one CSV has one writer. It sorts them by number, on disk
    where memory is short, and writes them one after another.
    """
    # Spark sorts anew by file name alone, and so mixes up the lines, if that column can be NULL.
    named = scored.withColumn("file_name", F.coalesce("file_name", F.lit("")))
    named.repartition("file_name").sortWithinPartitions("file_name", "line_no").write.partitionBy("file_name").option(
        "header", True).csv(next_version(spark, target))
    return csv_scan(spark, last_version(spark, target), schema=SCORE_COLUMNS, null_value="")


def score_upload_files(spark: SparkSession, data_dir: str, model_id: int = 3, target: str | None = None) -> DataFrame:
    """Score all uploaded files with a saved model. With a `target` path, a rerun replaces the files there."""
    beta = coefficient_vector(read_table(spark, data_dir, "model_coefficients"), model_id, FEATURE_NAMES)
    scored = scored_lines(read_table(spark, data_dir, "upload_lines"), dict(zip(FEATURE_NAMES, beta)))
    return write_scored_files(spark, scored, target or scratch_path(spark, "scored-uploads")).select(scored.columns)
