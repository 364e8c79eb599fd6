"""Prepare study files that share no columns, all in the same jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.functions.expressions import is_finite
from sparselogit.operators.datasets import encode_table_labels, split_tables
from sparselogit.operators.reshape import to_feature_major
from sparselogit.plans.screening_data import materialize
from sparselogit.sources.tables import read_table
from sparselogit.sources.uploads import INTEGER_RE, NUMBER_RE, headers, clean_line


def study_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: names without dots, positions of the id and the label, and the
    reason to reject the file (NULL when it can be used)."""
    named = files.join(headers(lines), "file_name", "left").select(
        "file_name", "clean_names",
        F.array_position("names", F.col("id_column")).cast("int").alias("id_at"),
        F.array_position("names", F.col("label_column")).cast("int").alias("label_at"))
    reason = (F.when(F.col("clean_names").isNull(), "no_header")
              .when(F.size(F.array_distinct("clean_names")) < F.size("clean_names"), "name_collision")
              .when(F.col("id_at") == 0, "no_id_column")
              .when(F.col("label_at") == 0, "no_label_column"))
    return named.withColumn("reason", reason)


def study_rows(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Complete lines of the accepted files: file_name, line_no, row_id, features
    (a constant 1 first), label as written.  Lines with a wrong field count or a
    missing, non-numeric or infinite field go."""
    accepted = heads.filter(F.col("reason").isNull())
    fields = lines.filter("line_no > 1").select(
        "file_name", "line_no", F.split(clean_line(F.col("line")), ",", -1).alias("fields"))
    whole = fields.join(accepted, "file_name").filter(F.size("fields") == F.size("clean_names"))
    number = F.transform("fields", lambda v: F.when(v.rlike(NUMBER_RE), v.try_cast("double")))
    row_id = F.element_at("fields", F.col("id_at"))
    parsed = whole.select(
        "file_name", "line_no", F.when(row_id.rlike(INTEGER_RE), row_id.try_cast("bigint")).alias("row_id"),
        number.alias("numbers"), "id_at", "label_at")
    complete = parsed.filter(F.col("row_id").isNotNull() & F.forall("numbers", is_finite))
    others = F.filter("numbers", lambda v, i: (i + 1 != F.col("id_at")) & (i + 1 != F.col("label_at")))
    return complete.select(
        "file_name", "line_no", "row_id", F.concat(F.array(F.lit(1.0)), others).alias("features"),
        F.element_at("numbers", F.col("label_at")).cast("int").alias("label"))


def prepare_studies(spark: SparkSession, lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prepared rows with their split, rejected files with the reason)."""
    heads = study_headers(lines, files)
    rows = materialize(spark, encode_table_labels(study_rows(lines, heads), "file_name"), "study-rows")
    return (split_tables(rows, "file_name", ["line_no"]),
            heads.filter(F.col("reason").isNotNull()).select("file_name", "reason"))


def prepare_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode and split every study file by its own id and label columns.

    Also written: rejected files with the reason; training parts feature-major
    with the label last; test parts with one row per observation, its values
    under the file's own column names."""
    lines, files = read_table(spark, data_dir, "study_lines"), read_table(spark, data_dir, "study_files")
    rows, rejected = prepare_studies(spark, lines, files)
    rows = materialize(spark, rows, "studies-prepared")
    materialize(spark, rejected, "studies-rejected")
    train = rows.filter("split = 'train'")
    # The file's name travels with the row id, as ids may repeat between files.
    cells = to_feature_major(train.withColumn("row_id", F.struct("file_name", "line_no", "row_id")))
    materialize(spark, cells.select("row_id.*", "feature_id", "value"), "studies-train-feature-major")
    heads = study_headers(lines, files)
    names = F.filter("clean_names", lambda n, i: (i + 1 != F.col("id_at")) & (i + 1 != F.col("label_at")))
    test = rows.filter("split = 'test'").join(heads, "file_name").select(
        "file_name", "line_no", "row_id",
        F.map_from_arrays(F.concat(F.array(F.lit("constant")), names), "features").alias("values"), "label")
    materialize(spark, test, "studies-test")
    return rows.select("file_name", "line_no", "row_id", "features", "label", "split")
