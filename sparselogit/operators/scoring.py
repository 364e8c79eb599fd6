"""Per-row model statistics and their sums at a fixed coefficient vector.

Rows carry ``features`` (array<double>, the constant first) and ``label``
(+1/-1).  Coefficients are a short list of floats unrolled into the
expressions, so each job is a single scan with whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselogit.functions.expressions import dot, sigmoid, softplus


def coefficient_vector(model_table: DataFrame, model_id: int, names: Sequence[str]) -> list[float]:
    """Coefficients of one saved model in the order of `names` (absent = 0).

    The model table has one row per (model_id, feature); repeated rows are
    copies.  Only that model's rows reach the Spark driver.
    """
    rows = (model_table.filter(F.col("model_id") == model_id)
            .groupBy("feature").agg(F.first("coefficient").alias("c")).collect())
    by_name = {r["feature"]: float(r["c"]) for r in rows}
    return [by_name.get(n, 0.0) for n in names]


def with_margin(obs: DataFrame, beta: Sequence[float]) -> DataFrame:
    return obs.withColumn("margin", dot(F.col("features"), beta))


def predict_proba(obs: DataFrame, beta: Sequence[float]) -> DataFrame:
    """Adds margin = x.beta and probability = 1/(1 + exp(-margin))."""
    return with_margin(obs, beta).withColumn("probability", sigmoid(F.col("margin")))


def with_prediction(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds probability and prediction to rows that have their margin."""
    return with_class(scored.withColumn("probability", sigmoid(F.col("margin"))), threshold)


def predict_label(obs: DataFrame, beta: Sequence[float], threshold: float = 0.5) -> DataFrame:
    """Adds margin, probability and prediction."""
    return with_class(predict_proba(obs, beta), threshold)


def with_class(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds prediction = +1 if probability > threshold else -1.

    The probability is compared, not the margin: a tiny positive margin can
    round to probability 0.5, which predicts -1.
    """
    return scored.withColumn(
        "prediction",
        F.when(F.col("probability") > threshold, F.lit(1))
        .when(F.col("probability").isNotNull(), F.lit(-1)).cast("int"))


def working_response(obs: DataFrame, beta: Sequence[float]) -> DataFrame:
    """Adds residual r = (y + 1)/2 - p, weight w = p(1 - p) and response z = r / w
    (NULL when w = 0) of the quadratic approximation."""
    p = sigmoid(dot(F.col("features"), beta))
    out = obs.withColumn("_p", p)
    out = out.withColumn("residual", (F.col("label") + 1) / 2.0 - F.col("_p"))
    out = out.withColumn("weight", F.col("_p") * (1.0 - F.col("_p")))
    out = out.withColumn("response", F.try_divide(F.col("residual"), F.nullif(F.col("weight"), F.lit(0.0))))
    return out.drop("_p")


def penalized_log_loss(obs: DataFrame, beta: Sequence[float], lam: float) -> DataFrame:
    """One row: n, loss = sum ln(1 + exp(-y x.beta)), penalty = lam * |beta|_1,
    objective = loss + penalty."""
    m = dot(F.col("features"), beta)
    penalty = float(lam) * sum(abs(b) for b in beta)
    agg = obs.agg(F.count(F.lit(1)).alias("n"),
                  F.coalesce(F.sum(softplus(-F.col("label") * m)), F.lit(0.0)).alias("loss"))
    return agg.select(F.col("n").cast("bigint"), "loss", F.lit(penalty).alias("penalty"),
                      (F.col("loss") + F.lit(penalty)).alias("objective"))


def gradient_sums(obs: DataFrame, beta: Sequence[float]) -> DataFrame:
    """One row: g_j = sum_i x_ij ((y_i + 1)/2 - p_i) for every feature j."""
    d = len(beta)
    r = (F.col("label") + 1) / 2.0 - sigmoid(dot(F.col("features"), beta))
    base = obs.select("features", r.alias("r"))
    return base.agg(*[F.coalesce(F.sum(F.col("features").getItem(j) * F.col("r")), F.lit(0.0))
                      .alias(f"g{j}") for j in range(d)])


def loss_gradient(obs: DataFrame, beta: Sequence[float], names: Sequence[str]) -> DataFrame:
    """(feature_id, feature, gradient): the gradient of the summed loss, -g."""
    d = len(beta)
    g = gradient_sums(obs, beta)
    stack = F.explode(F.array(*[
        F.struct(F.lit(j).alias("feature_id"), F.lit(names[j]).alias("feature"),
                 (-F.col(f"g{j}") + 0.0).alias("gradient")) for j in range(d)]))
    return g.select(stack.alias("s")).select("s.*")


def weighted_gram(obs: DataFrame, beta: Sequence[float]) -> DataFrame:
    """(j, k, h) for j <= k: h = sum_i w_i x_ij x_ik with w = p(1 - p)."""
    d = len(beta)
    p = sigmoid(dot(F.col("features"), beta))
    base = obs.select("features", (p * (1.0 - p)).alias("w"))
    x = F.col("features")
    pairs = [(j, k) for j in range(d) for k in range(j, d)]
    agg = base.agg(*[F.coalesce(F.sum(F.col("w") * x.getItem(j) * x.getItem(k)), F.lit(0.0))
                     .alias(f"h{j}_{k}") for j, k in pairs])
    stack = F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), F.lit(k).alias("k"), F.col(f"h{j}_{k}").alias("h"))
        for j, k in pairs]))
    return agg.select(stack.alias("s")).select("s.*")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, n_correct, accuracy."""
    hit = (F.col(prediction) == F.col(label)).cast("int")
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("n_correct"))
    return agg.select(F.col("n").cast("bigint"), F.col("n_correct").cast("bigint"),
                      F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double"))
                      .alias("accuracy"))
