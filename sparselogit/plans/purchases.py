"""From a raw event log to a model of who buys on a given day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.operators.scoring import accuracy, predict_label
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans.screening_data import materialize
from sparselogit.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000


def daily_counts(events: DataFrame) -> DataFrame:
    """(user_id, day, event_type, n): days count from 1970-01-01 in UTC. Identical rows count
    once; rows without a time, a user or a type are left out."""
    known = events.filter("ts is not null and user_id is not null and event_type is not null").dropDuplicates()
    day = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)).alias("day")
    return known.groupBy("user_id", day, "event_type").agg(F.count(F.lit(1)).alias("n"))


def activity_observations(daily: DataFrame, target: str = "purchase", days: int = 7) -> tuple[DataFrame, list[str]]:
    """(observations, feature names): one row per user and day with activity on the `days` days before it.

    Features are a constant and the user's number of events of each type on those days; the label
    is +1 if the user has a `target` event on the day itself. The last `days` days are the test part.
    Days without a full history in the log are left out.

    Every daily count is sent to the days that it describes and added up there, so a very
    active user is spread over as many groups as days. Only the names of the event types
    and the first and last day reach the Spark driver.
    """
    types = sorted(r["event_type"] for r in daily.select("event_type").distinct().collect())
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = (span["first"] or 0) + days, span["last"] or 0
    told = daily.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(days)))).withColumn("day", F.col("day") + F.col("ago"))
    earlier = F.col("ago") > 0
    counts = [F.coalesce(F.sum(F.when(earlier & (F.col("event_type") == t), F.col("n"))), F.lit(0)).cast("double") for t in types]
    rows = told.filter(F.col("day").between(first, last)).groupBy("user_id", "day").agg(
        F.array(F.lit(1.0), *counts).alias("features"), F.max(earlier).alias("active"),
        F.max(~earlier & (F.col("event_type") == target)).alias("hit"))
    return rows.filter("active").select(
        "user_id", "day", "features", F.when(F.col("hit"), 1).otherwise(-1).alias("label"),
        F.when(F.col("day") > last - days, "test").otherwise("train").alias("split")), ["constant"] + [f"n_{t}" for t in types]


def purchase_model(spark: SparkSession, events: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Training mean and coefficient of every feature, with the sizes of both parts and the test rows classified correctly."""
    rows, names = activity_observations(materialize(spark, daily_counts(events), "daily-events"))
    rows = materialize(spark, rows, "purchase-observations")
    train = rows.filter("split = 'train'")
    fitted = fit_many(train.withColumn("model_key", F.lit(0)), Layout(len(names)), penalty, tol=1e-8)
    beta = fitted[0].beta if fitted else np.zeros(len(names))
    known = train.agg(F.count(F.lit(1)), *[F.avg(F.col("features")[j]) for j in range(len(names))]).first()
    test = accuracy(predict_label(rows.filter("split = 'test'"), beta.tolist())).first()
    return spark.createDataFrame(
        [(name, mean, float(b) + 0.0, known[0], test["n"], test["n_correct"]) for name, mean, b in zip(names, known[1:], beta)],
        "feature string, mean double, coefficient double, n_train bigint, n_test bigint, n_correct bigint")


def purchase_model_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which activity of the last seven days predicts that a user buys."""
    return purchase_model(spark, read_table(spark, data_dir, "events"))
