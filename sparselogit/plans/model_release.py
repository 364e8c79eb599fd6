"""Retrain the screening model on the latest outcomes and keep the better model in use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.functions.expressions import softplus
from sparselogit.operators import scoring
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans.screening_data import FEATURE_NAMES, split_observations
from sparselogit.plans.screening_quality import screenings_with_updated_labels
from sparselogit.session import ensure_checkpoint_dir
from sparselogit.sources.tables import read_table
from sparselogit.sources.versions import publish

MODEL_IN_USE = 3


def compare_models(test: DataFrame, models: dict[str, list[float]]) -> dict[str, tuple[int, float | None, int]]:
    """(rows, mean logistic loss, correct classes) of each model on the same rows; no loss without rows."""
    found = {}
    for name, beta in models.items():
        r = scoring.predict_label(test, beta).agg(
            F.count("*").alias("n"), F.avg(softplus(-F.col("label") * F.col("margin"))).alias("loss"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct")).first()
        found[name] = (r["n"], r["loss"], r["correct"])
    return found


def publish_better_model(spark: SparkSession, data_dir: str, target: str | None = None, penalty: float = 1.0) -> DataFrame:
    """One row for the model in use and one for the retrained candidate, on the same test rows.

    The one with the lower loss is published: its named coefficients become the new
    version of the table at `target` (by default `models/screening` below the shared
    checkpoint folder). On a tie, or without test rows, the current model stays."""
    obs = split_observations(spark, screenings_with_updated_labels(spark, data_dir))
    train = obs.filter("split = 'train'").select(F.lit(0).alias("model_key"), "features", "label")
    fit = fit_many(train, Layout(len(FEATURE_NAMES)), penalty, tol=1e-7).get(0)
    models = {"current": scoring.coefficient_vector(read_table(spark, data_dir, "model_coefficients"), MODEL_IN_USE, FEATURE_NAMES),
              "candidate": (fit.beta if fit else np.zeros(len(FEATURE_NAMES))).tolist()}
    found = compare_models(obs.filter("split = 'test'"), models)
    better = bool(fit) and found["current"][0] > 0 and found["candidate"][1] < found["current"][1]
    chosen = "candidate" if better else "current"
    publish(spark.createDataFrame(list(zip(FEATURE_NAMES, map(float, models[chosen]))), "feature string, coefficient double"),
            target or f"{ensure_checkpoint_dir(spark).rstrip('/')}/models/screening")
    return spark.createDataFrame([(name, *found[name], name == chosen) for name in models],
                                 "model string, n_test bigint, log_loss double, n_correct bigint, published boolean")
