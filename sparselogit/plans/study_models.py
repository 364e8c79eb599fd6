"""A model of its own for every uploaded study file, all trained in the same passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.functions.expressions import sigmoid
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans.screening_data import materialize
from sparselogit.plans.studies import prepare_studies, study_headers
from sparselogit.sources.tables import read_table


def study_models(spark: SparkSession, lines: DataFrame, files: DataFrame, penalty: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """(coefficients of every file's model, files without a model and the reason).

    Files differ in their features, so shorter rows are padded with zeros, which get no
    coefficient. One row per file and feature, with the objective reached and the file's
    lines and correct classes; a file that can't be used never affects the others.
    """
    rows, rejected = prepare_studies(spark, lines, files)
    rows = materialize(spark, rows, "study-observations")
    counts = rows.groupBy("file_name").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
        F.max(F.size("features")).alias("width"), F.bool_and(F.coalesce(F.col("label").isin(-1, 1), F.lit(False))).alias("binary"))
    judged = files.select("file_name").join(rejected, "file_name", "left").join(counts, "file_name", "left").select(
        "file_name", "n_train", "n_test", "width",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(~F.col("binary"), F.lit("bad_label"))
        .when(F.coalesce("n_train", F.lit(0)) == 0, F.lit("no_training_line")).alias("reason"))
    judged = materialize(spark, judged, "study-files-judged")
    # One number for each file that gets a model.
    usable = [r.asDict() for r in judged.filter("reason is null").orderBy("file_name").collect()]
    width = max((r["width"] for r in usable), default=1)
    keys = spark.createDataFrame([(k, r["file_name"]) for k, r in enumerate(usable)], "model_key long, file_name string")
    padded = F.concat("features", F.array_repeat(F.lit(0.0), width - F.size("features"))).alias("features")
    keyed = rows.join(keys, "file_name").select("model_key", "split", "label", padded)
    fitted = fit_many(keyed.filter("split = 'train'"), Layout(width), penalty, tol=1e-7)
    models = materialize(spark, spark.createDataFrame(
        [(k, r["file_name"], fitted[k].beta.tolist(), fitted[k].objective, r["n_train"], r["n_test"]) for k, r in enumerate(usable)],
        "model_key long, file_name string, beta array<double>, objective double, n_train long, n_test long"), "study-models")
    margin = F.aggregate(F.zip_with("features", "beta", lambda x, b: x * b), F.lit(0.0), lambda a, b: a + b)
    hits = keyed.filter("split = 'test'").join(models.select("model_key", "beta"), "model_key").groupBy("model_key").agg(
        F.count_if(F.when(sigmoid(margin) > 0.5, 1).otherwise(-1) == F.col("label")).alias("n_correct"))
    names = F.filter("clean_names", lambda n, i: (i + 1 != F.col("id_at")) & (i + 1 != F.col("label_at")))
    named = study_headers(lines, files).select("file_name", F.concat(F.array(F.lit("constant")), names).alias("names"))
    table = models.join(named, "file_name").join(hits, "model_key", "left").select(
        "file_name", F.posexplode("names").alias("feature_id", "feature"), "beta", "objective", "n_train", "n_test",
        F.coalesce("n_correct", F.lit(0)).alias("n_correct"))
    return (table.select("file_name", "feature_id", "feature", F.get("beta", "feature_id").alias("coefficient"), "objective",
                         "n_train", "n_test", "n_correct"),
            judged.filter("reason is not null").select("file_name", "reason"))


def fit_study_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study file's coefficients with its feature names, written; files without a model are written apart."""
    models, without = study_models(spark, read_table(spark, data_dir, "study_lines"), read_table(spark, data_dir, "study_files"))
    materialize(spark, without, "studies-without-model")
    return materialize(spark, models, "study-coefficients")
