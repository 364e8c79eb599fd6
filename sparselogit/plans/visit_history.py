"""The screening model with features from each person's earlier visits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselogit.operators.scoring import accuracy, predict_label
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans.screening_data import FEATURE_NAMES, materialize, prepare_observations
from sparselogit.sources.tables import read_table

HISTORY_FEATURES = ["earlier_visits", "systolic_change"]
_SYSTOLIC = FEATURE_NAMES.index("systolic_bp")


def with_history(obs: DataFrame) -> DataFrame:
    """Appends two features from the same person's strictly earlier visits: their
    number, and the change of systolic pressure since the latest of them (ties:
    the largest row_id; 0 without one).  Labels of earlier visits are not read.
    """
    visits = obs.withColumn("_at", F.unix_micros("visit_ts")).withColumn(
        "_pressure", F.col("features")[_SYSTOLIC])
    earlier = Window.partitionBy("subject_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.struct("_at", "row_id", "_pressure")).over(earlier)
    counted = visits.withColumn("_n", F.count(F.lit(1)).over(earlier).cast("double")).withColumn("_last", last)
    change = F.coalesce(F.col("_pressure") - F.col("_last._pressure"), F.lit(0.0))
    return counted.withColumn("features", F.concat("features", F.array("_n", change))).select(obs.columns)


def visit_history_model(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Training mean and coefficient of every feature, with the held-out accuracy."""
    prepared = prepare_observations(spark, read_table(spark, data_dir, "screenings"), keep=["subject_id", "visit_ts"])
    obs = materialize(spark, with_history(prepared).select("features", "label", "split"), "visit-history")
    names = FEATURE_NAMES + HISTORY_FEATURES
    train = obs.filter("split = 'train'")
    fitted = fit_many(train.withColumn("model_key", F.lit(0)), Layout(len(names)), penalty)
    beta = fitted[0].beta if fitted else np.zeros(len(names))
    means = train.agg(*[F.avg(F.col("features")[j]) for j in range(len(names))]).first()
    test = accuracy(predict_label(obs.filter("split = 'test'"), beta.tolist())).first()
    return spark.createDataFrame(
        [(n, m, float(b) + 0.0, test["n"], test["n_correct"]) for n, m, b in zip(names, means, beta)],
        "feature string, mean double, coefficient double, n_test bigint, n_correct bigint")
