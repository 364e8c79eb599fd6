"""Train once, save the fitted pipeline, and score with what was loaded."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.operators.estimator import FeatureArray, SparseLogisticClassifier
from sparselogit.operators.prepare import first_failure, hash_split
from sparselogit.plans.screening_data import LABEL, current_screenings, materialize
from sparselogit.session import scratch_path
from sparselogit.sources.tables import SCREENING_FEATURES, read_table


def fit_screening_pipeline(current: DataFrame, penalty: float = 1.0) -> PipelineModel:
    """Feature preparation and estimator, fitted as one on the training part of
    the current screening rows."""
    usable = current.filter(first_failure(SCREENING_FEATURES, LABEL).isNull())
    train = hash_split(usable, "record_id").filter("split = 'train'").withColumn(
        "label", (F.col(LABEL) * 2 - 1).cast("int"))
    return Pipeline(stages=[FeatureArray(SCREENING_FEATURES), SparseLogisticClassifier(penalty)]).fit(train)


def save_and_reload_model(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Probability and class of every screening record from a model that was
    saved at `target` (a fresh folder by default; an older model there is
    replaced) and loaded again."""
    current = materialize(spark, current_screenings(read_table(spark, data_dir, "screenings")), "current-screenings")
    path = target or scratch_path(spark, "screening-pipeline")
    fit_screening_pipeline(current).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(current.drop(LABEL)).select("record_id", "probability", "prediction")
