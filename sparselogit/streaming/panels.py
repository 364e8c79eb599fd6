"""Continuous scoring of lab panels whose results arrive one by one, get
corrected and get withdrawn.

Streaming state keeps, per panel, the result that holds for each test of the
model; every panel with news is scored again and its row replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.functions.expressions import is_finite, sigmoid
from sparselogit.plans.panels import PANEL_MODEL, panel_coefficients
from sparselogit.session import scratch_path
from sparselogit.streaming.screenings import ChangeLog, run_to_end, stream_table


def newest_results(tests: list[int]) -> list[Column]:
    """For each test an aggregate that holds its latest result: (reported, delivery_id, points)."""
    result = F.struct("reported", "delivery_id", "points")
    return [F.max(F.when(F.col("feature_id") == test, result)).alias(f"test_{test}") for test in tests]


def rescore(tests: list[int]) -> Column:
    """The sum of the held results' points, in test order whatever order results came in.

    What the additions round off is summed up too, so a huge value such as 99999 takes
    no digits from the others.
    """
    def add(sums: Column, x: Column) -> Column:
        before = sums["total"]
        total = before + x
        lost = F.when(F.abs(before) >= F.abs(x), (before - total) + x).otherwise((x - total) + before)
        return F.struct(total.alias("total"), (sums["lost"] + lost).alias("lost"))

    points = F.array_compact(F.array(F.lit(None).cast("double"), *[F.col(f"test_{test}.points") for test in tests]))
    none = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("lost"))
    return F.aggregate(points, none, add, lambda sums: sums["total"] + sums["lost"])


def score_panel_stream(spark: SparkSession, deliveries: DataFrame, coefficients: DataFrame, table: str,
                       checkpoint: str) -> DataFrame:
    """Score each panel of `deliveries` with (feature_id, coefficient), feature 0 the intercept.

    Of a test's results the one reported last holds (ties: the largest
    delivery_id).  A withdrawn one (NULL) counts as 0, like a test that was never
    delivered; a NaN or infinite one of a test in the model makes the score NULL.
    Deliveries without panel, test, time or delivery_id are left out.

    The state in `checkpoint` has a place for each test of the model: a model with
    other tests needs a new one.
    """
    log = ChangeLog(table)
    model = coefficients.select("feature_id", "coefficient").collect()
    intercept = next((float(r["coefficient"]) for r in model if r["feature_id"] == 0), 0.0)
    tests = sorted({r["feature_id"] for r in model if r["coefficient"] is not None and (r["feature_id"] or 0) > 0})
    weights = coefficients.filter("feature_id > 0 and coefficient is not null")

    # Infinite points mark a score that cannot be given; they survive any sum.
    points = (F.when(F.col("coefficient").isNull() | F.col("value").isNull(), 0.0)
              .when(is_finite(F.col("value")), F.col("coefficient") * F.col("value"))
              .otherwise(float("inf")))
    results = (deliveries.dropna(subset=["panel_id", "feature_id", "reported_ts", "delivery_id"])
               .join(weights, "feature_id", "left")
               .select("panel_id", "feature_id", F.unix_micros("reported_ts").alias("reported"), "delivery_id",
                       points.alias("points")))
    # The constant stands for the list of results where the model has an intercept only.
    held = results.groupBy("panel_id").agg(F.lit(0), *newest_results(tests))
    scored = held.select("panel_id", rescore(tests).alias("points"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        margin = F.when(is_finite(F.col("points")), F.col("points") + F.lit(intercept))
        p = sigmoid(margin)
        log.write(changed.select(
            "panel_id", margin.alias("margin"), p.alias("probability"),
            F.when(p > 0.5, F.lit(1)).when(p.isNotNull(), F.lit(-1)).cast("int").alias("prediction")), batch_id)

    run_to_end(scored, sink, checkpoint)
    return log.latest(spark, "panel_id", "panel_id bigint, margin double, probability double, prediction int")


def stream_panel_scores(spark: SparkSession, data_dir: str, model_id: int = PANEL_MODEL) -> DataFrame:
    """Score lab panels with a saved model as their results stream in."""
    base = scratch_path(spark, "stream-panels")
    return score_panel_stream(spark, stream_table(spark, data_dir, "panel_deliveries"),
                              panel_coefficients(spark, data_dir, model_id), f"{base}/scores", f"{base}/checkpoint")


# DuckDB statement of the scores after all deliveries (tests compare with it).
PANEL_SCORES_SQL = f"""
WITH weights AS (
  SELECT t.feature_id, any_value(m.coefficient) AS c
  FROM model_coefficients m JOIN lab_tests t ON t.code = m.feature
  WHERE m.model_id = {PANEL_MODEL} GROUP BY t.feature_id),
held AS (
  SELECT panel_id, feature_id, value FROM panel_deliveries
  QUALIFY row_number() OVER (PARTITION BY panel_id, feature_id ORDER BY reported_ts DESC, delivery_id DESC) = 1),
margins AS (
  SELECT panel_id,
         CASE WHEN coalesce(bool_and(isfinite(value)) FILTER (WHERE c IS NOT NULL AND value IS NOT NULL), true)
              THEN coalesce(sum(c * value) FILTER (WHERE isfinite(value)), 0)
                   + coalesce((SELECT c FROM weights WHERE feature_id = 0), 0) END AS margin
  FROM held LEFT JOIN weights USING (feature_id) GROUP BY panel_id)
SELECT panel_id, margin, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN margin IS NULL THEN NULL WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1 ELSE -1 END AS prediction
FROM margins
"""
