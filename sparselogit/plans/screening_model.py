"""Model statistics, training and evaluation jobs over prepared screenings.

Every job reads the raw screenings through ``prepare_observations`` and a saved
model from ``model_coefficients`` where it needs one.  Coefficient vectors are
model-sized lists; all row work stays in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselogit.functions.expressions import softplus
from sparselogit.operators import scoring
from sparselogit.operators.reshape import from_feature_major, split_label_row
from sparselogit.operators.training import (
    FitState, Layout, SparseLogisticRegression, block_direction, compute_stats, fit_many,
    line_search_many, objective_value,
)
from sparselogit.plans.screening_data import (
    FEATURE_NAMES, MODEL_ONE_SQL, PREPARED_SCREENINGS_SQL, assemble_flat, materialize, prepared,
    write_test_part, write_training_part,
)
from sparselogit.session import scratch_path
from sparselogit.sources.tables import read_table

SAVED_MODEL = 1
SAVED_DIRECTION = 2


def saved_model(spark: SparkSession, data_dir: str, model_id: int = SAVED_MODEL) -> list[float]:
    return scoring.coefficient_vector(read_table(spark, data_dir, "model_coefficients"),
                                      model_id, FEATURE_NAMES)


def _train(spark, data_dir) -> DataFrame:
    return prepared(spark, data_dir).filter(F.col("split") == "train")


def _test(spark, data_dir) -> DataFrame:
    return prepared(spark, data_dir).filter(F.col("split") == "test")


def _rows(spark: SparkSession, values: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(values, schema)


# ---------------------------------------------------------------------------
# Fixed-model statistics
# ---------------------------------------------------------------------------

def predict_proba_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and event probability of every prepared observation under model 1."""
    beta = saved_model(spark, data_dir)
    return scoring.predict_proba(prepared(spark, data_dir), beta).select("row_id", "margin", "probability")


def working_response_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, weight and working response of each training row under model 1."""
    beta = saved_model(spark, data_dir)
    return scoring.working_response(_train(spark, data_dir), beta).select(
        "row_id", "residual", "weight", "response")


def penalized_log_loss_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed logistic loss, L1 penalty (lambda 1) and objective of model 1 on the training rows."""
    beta = saved_model(spark, data_dir)
    return scoring.penalized_log_loss(_train(spark, data_dir), beta, 1.0)


def loss_gradient_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the summed loss at model 1, one row per coefficient."""
    beta = saved_model(spark, data_dir)
    return scoring.loss_gradient(_train(spark, data_dir), beta, FEATURE_NAMES)


def weighted_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted cross-products sum w x_j x_k (j <= k) at model 1."""
    beta = saved_model(spark, data_dir)
    return scoring.weighted_gram(_train(spark, data_dir), beta)


def kkt_check(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Distance of model 1 from the optimality conditions of the penalised objective."""
    beta = saved_model(spark, data_dir)
    g = scoring.gradient_sums(_train(spark, data_dir), beta)
    b = F.lit
    rows = []
    for j, name in enumerate(FEATURE_NAMES):
        gj = F.col(f"g{j}")
        if beta[j] != 0:
            viol = F.abs(gj - b(lam * float(np.sign(beta[j]))))
        else:
            viol = F.greatest(F.abs(gj) - b(lam), b(0.0))
        rows.append(F.struct(b(j).alias("feature_id"), b(name).alias("feature"),
                             b(float(beta[j])).alias("coefficient"), (gj + 0.0).alias("g"),
                             (viol + 0.0).alias("violation")))
    return g.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def lambda_max_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest penalty at which every coefficient (intercept included) is zero."""
    tr = _train(spark, data_dir)
    d = len(FEATURE_NAMES)
    g = tr.agg(*[F.sum(F.col("features").getItem(j) * F.col("label") / 2.0).alias(f"g{j}")
                 for j in range(d)])
    items = F.array(*[F.struct(F.abs(F.coalesce(F.col(f"g{j}"), F.lit(0.0))).alias("v"),
                               (-F.lit(j)).alias("neg_j"), F.lit(FEATURE_NAMES[j]).alias("feature"))
                      for j in range(d)])
    best = g.select(F.array_max(items).alias("m"))
    return best.select(F.col("m.v").alias("lambda_max"), F.col("m.feature").alias("feature"))


def _fixed_stats(spark, data_dir, beta):
    tr = _train(spark, data_dir).select(F.lit(0).cast("long").alias("model_key"), "label", "features")
    return tr, compute_stats(tr, Layout(len(beta)), {0: np.asarray(beta, float)})[0]


def block_coordinate_step_screenings(spark: SparkSession, data_dir: str, lam: float = 1.0,
                                     n_blocks: int = 4) -> DataFrame:
    """One soft-thresholded coordinate sweep per block (block = j mod 4) at model 1."""
    beta = np.asarray(saved_model(spark, data_dir))
    _, st = _fixed_stats(spark, data_dir, beta)
    delta = block_direction(st.g, st.H, beta, lam, n_blocks, sweeps=1)
    return _rows(spark, [(j, j % n_blocks, float(delta[j]) + 0.0) for j in range(len(beta))],
                 "feature_id int, block_id int, delta double")


def line_search_screenings(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Grid step then Armijo halving along direction model 2 from model 1."""
    beta = np.asarray(saved_model(spark, data_dir))
    delta = np.asarray(saved_model(spark, data_dir, SAVED_DIRECTION))
    tr, st = _fixed_stats(spark, data_dir, beta)
    f0 = objective_value(st.loss, beta, lam)
    res = line_search_many(tr, Layout(len(beta)), {0: lam}, {0: (beta, delta)}, {0: f0}, {0: st.g})
    step = res[0]
    return _rows(spark, [(float(step.alpha_init), step.alpha, int(step.backtracks), bool(step.accepted),
                          float(step.objective))],
                 "alpha_init double, alpha double, backtracks int, accepted boolean, objective double")


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------

def _train_from_feature_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared parts, then read the training part back feature-major
    and rebuild observations from it (the label is the last feature row)."""
    obs = prepared(spark, data_dir)
    cells = spark.read.parquet(write_training_part(obs, scratch_path(spark, "prepared-parts")))
    feats, labels, label_id = split_label_row(cells)
    rebuilt = from_feature_major(feats, labels, label_id)
    return rebuilt.select("row_id", "features", F.col("label_value").cast("int").alias("label"))


def fit_screening_model(spark: SparkSession, data_dir: str, lam: float = 1.0, n_blocks: int = 1,
                        max_iter: int = 500, tol: float = 1e-4) -> DataFrame:
    """Train on the prepared training part and publish the coefficient table."""
    train = _train_from_feature_major(spark, data_dir)
    model = SparseLogisticRegression(lam, n_blocks, max_iter, tol).fit(train, FEATURE_NAMES)
    table = model.coefficient_table(spark)
    return materialize(spark, table, "coefficients")


def objective_trace(spark: SparkSession, data_dir: str, setting_id: int = 12) -> DataFrame:
    """Iterations of the one-sweep block method from zero: step and objective."""
    s = read_table(spark, data_dir, "fit_settings").filter(F.col("setting_id") == setting_id).first()
    rows = _train(spark, data_dir).select(F.lit(0).cast("long").alias("model_key"), "label", "features")
    res = fit_many(rows, Layout(len(FEATURE_NAMES)), s["lambda"], s["n_blocks"], s["max_iter"],
                   s["tol"], sweeps=1)[0]
    return _rows(spark, [(t.iteration, t.alpha, float(t.objective), t.n_nonzero) for t in res.trace],
                 "iteration int, alpha double, objective double, n_nonzero int")


def resume_interrupted_fit(spark: SparkSession, data_dir: str, setting_id: int = 1,
                           interrupt_after: int = 2) -> DataFrame:
    """Run a fit that stops after `interrupt_after` iterations, then resume it
    from its last complete save to the end."""
    s = read_table(spark, data_dir, "fit_settings").filter(F.col("setting_id") == setting_id).first()
    rows = _train(spark, data_dir).select(F.lit(0).cast("long").alias("model_key"), "label", "features")
    rows = materialize(spark, rows, "fit-input")
    state = FitState(spark, scratch_path(spark, "fit-state"))
    layout = Layout(len(FEATURE_NAMES))
    fit_many(rows, layout, s["lambda"], s["n_blocks"], s["max_iter"], s["tol"], state=state,
             stop_after=interrupt_after)
    res = fit_many(rows, layout, s["lambda"], s["n_blocks"], s["max_iter"], s["tol"],
                   state=FitState(spark, state.path))[0]
    return _rows(spark, [(n, float(b) + 0.0, float(res.objective), int(res.iterations))
                         for n, b in zip(FEATURE_NAMES, res.beta)],
                 "feature string, coefficient double, objective double, iterations int")


# ---------------------------------------------------------------------------
# Evaluation of a saved model on the test part
# ---------------------------------------------------------------------------

def scored_test(spark: SparkSession, data_dir: str, model_id: int = SAVED_MODEL) -> DataFrame:
    beta = saved_model(spark, data_dir, model_id)
    return scoring.predict_label(_test(spark, data_dir), beta)


def evaluate_screening_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out rows model 1 classifies correctly.

    The test part is written flat, read back by column name, scored, and the
    predictions are written keyed by row_id before they are counted.
    """
    obs = prepared(spark, data_dir)
    test = assemble_flat(spark.read.parquet(write_test_part(obs, scratch_path(spark, "prepared-parts"))))
    beta = saved_model(spark, data_dir)
    preds = scoring.predict_label(test, beta).select("row_id", "label", "margin", "probability", "prediction")
    stored = materialize(spark, preds, "test-predictions")
    return scoring.accuracy(stored)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows by true and predicted class, all four cells present."""
    counts = scored_test(spark, data_dir).groupBy("label", "prediction").count()
    cells = _rows(spark, [(a, b) for a in (-1, 1) for b in (-1, 1)], "label int, prediction int")
    return cells.join(F.broadcast(counts), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n"))


def accuracy_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per clinic of model 1."""
    scored = scored_test(spark, data_dir)
    per = scored.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("int")).cast("bigint").alias("n_correct"))
    clinics = read_table(spark, data_dir, "clinics").select("clinic_id", "clinic_name")
    return per.join(clinics, "clinic_id", "left").select(
        "clinic_id", "clinic_name", F.col("n").cast("bigint"), "n_correct",
        (F.col("n_correct") / F.col("n")).alias("accuracy"))


def held_out_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average logistic loss and Brier score of model 1 on the test part."""
    s = scored_test(spark, data_dir)
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(softplus(-F.col("label") * F.col("margin"))).alias("log_loss"),
        F.avg(F.pow(F.col("probability") - (F.col("label") + 1) / 2.0, 2)).alias("brier"))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed event share in ten bands."""
    s = scored_test(spark, data_dir)
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return s.groupBy(band.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("probability").alias("mean_p"),
        F.avg((F.col("label") == 1).cast("double")).alias("observed"))


# Decision thresholds of the sweep: 0.05, 0.10, ..., 0.95.
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and accuracy at 19 thresholds, in one pass."""
    s = scored_test(spark, data_dir)
    pos = F.col("label") == 1
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(THRESHOLDS):
        up = F.col("probability") > F.lit(t)
        aggs += [F.sum((up & pos).cast("long")).alias(f"tp{i}"), F.sum((up & ~pos).cast("long")).alias(f"fp{i}"),
                 F.sum((~up & ~pos).cast("long")).alias(f"tn{i}"), F.sum((~up & pos).cast("long")).alias(f"fn{i}")]
    wide = s.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"),
                              F.coalesce(F.col(f"tp{i}"), F.lit(0)).alias("tp"),
                              F.coalesce(F.col(f"fp{i}"), F.lit(0)).alias("fp"),
                              F.coalesce(F.col(f"tn{i}"), F.lit(0)).alias("tn"),
                              F.coalesce(F.col(f"fn{i}"), F.lit(0)).alias("fn")) for i, t in enumerate(THRESHOLDS)])
    long = wide.select("n", F.explode(rows).alias("r")).select("n", "r.*")
    return long.select(
        "threshold", "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")).alias("accuracy"))


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the training part's most common label (-1 on a tie)."""
    obs = prepared(spark, data_dir)
    counts = obs.agg(
        F.sum(((F.col("split") == "train") & (F.col("label") == 1)).cast("long")).alias("tp"),
        F.sum(((F.col("split") == "train") & (F.col("label") == -1)).cast("long")).alias("tn"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"),
        F.sum(((F.col("split") == "test") & (F.col("label") == 1)).cast("long")).alias("test_pos"),
        F.sum(((F.col("split") == "test") & (F.col("label") == -1)).cast("long")).alias("test_neg"))
    maj = F.when(F.coalesce(F.col("tp"), F.lit(0)) > F.coalesce(F.col("tn"), F.lit(0)), F.lit(1)).otherwise(F.lit(-1))
    n_correct = F.when(maj == 1, F.col("test_pos")).otherwise(F.col("test_neg"))
    return counts.select(
        maj.cast("int").alias("majority_label"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(n_correct, F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(n_correct.cast("double"), F.col("n_test").cast("double")).alias("accuracy"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows by split and label, with each label's share of its split."""
    obs = prepared(spark, data_dir)
    counts = obs.groupBy("split", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with visits in both the training and the test part."""
    obs = prepared(spark, data_dir)
    per = obs.groupBy("subject_id").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"))
    return per.filter((F.col("n_train") > 0) & (F.col("n_test") > 0))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of model 1's margins on the test part."""
    return exact_auc(spark, scored_test(spark, data_dir), "margin")


def exact_auc(spark: SparkSession, scored: DataFrame, score: str, parts: int | None = None) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ordered correctly,
    ties counting one half.

    Rows are first reduced to one row per distinct score.  Those are range
    partitioned by score (equal scores share a partition), each partition
    takes a running sum of negatives, and a per-partition offset (one number
    per partition) makes the sums global.  No step sorts all scores in one
    task.
    """
    per = scored.groupBy(score).agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == -1).cast("long")).alias("neg"))
    n_parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = per.repartitionByRange(n_parts, score).withColumn("pid", F.spark_partition_id())
    w = Window.partitionBy("pid").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = materialize(spark, ranged.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0))),
                        "auc-ranks")
    totals = local.groupBy("pid").agg(F.sum("neg").alias("neg"), F.min(score).alias("lo")).collect()
    offsets, running = [], 0
    for r in sorted(totals, key=lambda r: r["lo"]):
        offsets.append((r["pid"], running))
        running += r["neg"]
    off = spark.createDataFrame(offsets or [(0, 0)], "pid int, offset long")
    ranked = local.join(F.broadcast(off), "pid")
    tot = ranked.agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("offset") + F.col("below") + F.col("neg") / 2.0)).alias("wins"))
    return tot.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


# Quantiles of the scores that bound the bins of the estimated ROC area.
AUC_QUANTILES = 1000


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of model 1's probabilities on the test part, estimated from bins of scores."""
    return binned_auc(spark, scored_test(spark, data_dir), "probability")


def binned_auc(spark: SparkSession, scored: DataFrame, score: str, quantiles: int = AUC_QUANTILES) -> DataFrame:
    """ROC area within about 1 / `quantiles` + 0.0002 of the exact one, however the scores are distributed.

    Bins lie between approximate quantiles of the scores, and every quantile has a bin of its
    own for the rows that equal it. A positive and a negative in one bin count one half, which
    is exact for equal scores. The bins between quantiles hold few rows each, so few pairs are
    misjudged. Two passes over the rows, and no sort of them.
    """
    at = [i / quantiles for i in range(quantiles + 1)]
    found = scored.agg(F.percentile_approx(score, at, 10_000)).first()[0]
    edges = [float("-inf"), *sorted(set(found or [0.5])), float("inf")]
    binned = Bucketizer(splits=edges, inputCol=score, outputCol="bin").transform(scored)
    above = F.col(score) > F.get(F.lit(edges), F.col("bin").cast("int"))
    per = binned.groupBy("bin", above.alias("above")).agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == -1).cast("long")).alias("neg"))
    # At most two rows per quantile.
    w = Window.orderBy("bin", "above").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    tot = ranked.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                     F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"))
    return tot.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature on the training rows."""
    tr = _train(spark, data_dir)
    x = F.col("features")
    aggs = []
    for j, name in enumerate(FEATURE_NAMES[1:], start=1):
        aggs += [F.count(x.getItem(j)).alias(f"n{j}"), F.avg(x.getItem(j)).alias(f"mean{j}"),
                 F.stddev_samp(x.getItem(j)).alias(f"sd{j}"), F.min(x.getItem(j)).alias(f"min{j}"),
                 F.max(x.getItem(j)).alias(f"max{j}")]
    wide = tr.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"n{j}").cast("bigint").alias("n"),
                              F.col(f"mean{j}").alias("mean"), F.col(f"sd{j}").alias("stddev"),
                              F.col(f"min{j}").alias("min"), F.col(f"max{j}").alias("max"))
                     for j, name in enumerate(FEATURE_NAMES[1:], start=1)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale features 1-15 with training-part means and sample deviations."""
    obs = prepared(spark, data_dir)
    x = F.col("features")
    d = len(FEATURE_NAMES)
    st = obs.filter(F.col("split") == "train").agg(
        *[F.avg(x.getItem(j)).alias(f"m{j}") for j in range(1, d)],
        *[F.stddev_samp(x.getItem(j)).alias(f"s{j}") for j in range(1, d)]).first()
    elems = [F.lit(1.0)]
    for j in range(1, d):
        m, s = st[f"m{j}"] or 0.0, st[f"s{j}"]
        if s is None or s == 0 or s != s:
            elems.append(F.lit(0.0))
        else:
            elems.append((x.getItem(j) - F.lit(m)) / F.lit(s))
    return obs.select("row_id", F.array(*elems).alias("features"), "label", "split")


def approx_feature_quantiles(spark: SparkSession, data_dir: str, rel_error: float = 0.0005) -> DataFrame:
    """Quantiles 0.01, 0.25, 0.5, 0.75, 0.99 of every feature over the training
    rows from one pass of Spark's Greenwald-Khanna summaries."""
    tr = _train(spark, data_dir)
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    acc = int(round(1.0 / rel_error))
    x = F.col("features")
    wide = tr.agg(*[F.percentile_approx(x.getItem(j), qs, acc).alias(f"q{j}")
                    for j in range(1, len(FEATURE_NAMES))])
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(q).alias("q"),
                              F.col(f"q{j}").getItem(i).alias("value"))
                     for j, name in enumerate(FEATURE_NAMES[1:], start=1) for i, q in enumerate(qs)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs above (tests compare with them)
# ---------------------------------------------------------------------------

_SCORED = PREPARED_SCREENINGS_SQL + MODEL_ONE_SQL
_SOFTPLUS = "(greatest(t, 0) + ln(1 + exp(-abs(t))))"

TEST_ACCURACY_SQL = _SCORED + """
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM scored_p WHERE split = 'test'"""

CONFUSION_MATRIX_SQL = _SCORED + """
SELECT l.label, q.prediction, count(s.row_id) AS n
FROM (VALUES (-1), (1)) l(label) CROSS JOIN (VALUES (-1), (1)) q(prediction)
LEFT JOIN (SELECT * FROM scored_p WHERE split = 'test') s
  ON s.label = l.label AND s.prediction = q.prediction
GROUP BY l.label, q.prediction"""

ACCURACY_BY_CLINIC_SQL = _SCORED + """
SELECT s.clinic_id, any_value(c.clinic_name) AS clinic_name, count(*) AS n,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM scored_p s LEFT JOIN clinics c USING (clinic_id)
WHERE split = 'test' GROUP BY s.clinic_id"""

HELD_OUT_LOG_LOSS_SQL = _SCORED + """
SELECT count(*) AS n,
       avg(greatest(-label * margin, 0) + ln(1 + exp(-abs(-label * margin)))) AS log_loss,
       avg(pow(probability - (label + 1) / 2, 2)) AS brier
FROM scored_p WHERE split = 'test'"""

CALIBRATION_SQL = _SCORED + """
SELECT least(floor(10 * probability), 9)::INTEGER AS bin, count(*) AS n, avg(probability) AS mean_p,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed
FROM scored_p WHERE split = 'test' GROUP BY 1"""

ROC_AUC_SQL = _SCORED + """,
t AS (SELECT margin, label FROM scored_p WHERE split = 'test'),
rk AS (SELECT label, rank() OVER (ORDER BY margin) AS lo,
              count(*) OVER (PARTITION BY margin) AS ties FROM t)
SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = -1) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = -1) > 0 THEN
         (sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END)
          - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = -1)) END AS auc
FROM rk"""

PREDICTED_PROBABILITIES_SQL = _SCORED + "SELECT row_id, margin, probability FROM scored_p"

PENALIZED_LOSS_SQL = _SCORED + """
SELECT count(*) AS n,
       sum(greatest(-label * margin, 0) + ln(1 + exp(-abs(-label * margin)))) AS loss,
       any_value(""" + " + ".join(f"abs(b{j})" for j in range(len(FEATURE_NAMES))) + """) AS penalty,
       sum(greatest(-label * margin, 0) + ln(1 + exp(-abs(-label * margin))))
         + any_value(""" + " + ".join(f"abs(b{j})" for j in range(len(FEATURE_NAMES))) + """) AS objective
FROM scored_p, b WHERE split = 'train'"""

WORKING_RESPONSE_SQL = _SCORED + """
SELECT row_id, (label + 1) / 2 - probability AS residual, probability * (1 - probability) AS weight,
       CASE WHEN probability * (1 - probability) <> 0
            THEN ((label + 1) / 2 - probability) / (probability * (1 - probability)) END AS response
FROM scored_p WHERE split = 'train'"""

LOSS_GRADIENT_SQL = _SCORED + """,
u AS (SELECT unnest(range(0, 16)) AS j),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"({j}, '{n}')" for j, n in enumerate(FEATURE_NAMES)) + """) v(j, feature))
SELECT u.j::INTEGER AS feature_id, names.feature,
       -sum(s.features[u.j + 1] * ((s.label + 1) / 2 - s.probability)) AS gradient
FROM u JOIN names USING (j) CROSS JOIN (SELECT * FROM scored_p WHERE split = 'train') s
GROUP BY u.j, names.feature"""

WEIGHTED_GRAM_SQL = _SCORED + """,
pairs AS (SELECT a.j, b.k FROM (SELECT unnest(range(0, 16)) AS j) a, (SELECT unnest(range(0, 16)) AS k) b
          WHERE a.j <= b.k)
SELECT pairs.j::INTEGER AS j, pairs.k::INTEGER AS k,
       sum(s.probability * (1 - s.probability) * s.features[pairs.j + 1] * s.features[pairs.k + 1]) AS h
FROM pairs CROSS JOIN (SELECT * FROM scored_p WHERE split = 'train') s GROUP BY pairs.j, pairs.k"""

CLASS_BALANCE_SQL = PREPARED_SCREENINGS_SQL + """
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM prepared GROUP BY split, label"""

SPLIT_LEAKAGE_SQL = PREPARED_SCREENINGS_SQL + """
SELECT subject_id, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test
FROM prepared GROUP BY subject_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0"""

MAJORITY_BASELINE_SQL = PREPARED_SCREENINGS_SQL + """,
m AS (SELECT CASE WHEN count(*) FILTER (WHERE split = 'train' AND label = 1)
                     > count(*) FILTER (WHERE split = 'train' AND label = -1) THEN 1 ELSE -1 END AS maj
      FROM prepared)
SELECT maj AS majority_label, count(*) AS n_test, count(*) FILTER (WHERE label = maj) AS n_correct,
       count(*) FILTER (WHERE label = maj) / count(*) AS accuracy
FROM prepared, m WHERE split = 'test' GROUP BY maj"""

FEATURE_SUMMARY_SQL = PREPARED_SCREENINGS_SQL + """,
u AS (SELECT unnest(range(1, 16)) AS j),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"({j}, '{n}')" for j, n in enumerate(FEATURE_NAMES) if j) + """) v(j, feature))
SELECT names.feature, count(p.features[u.j + 1]) AS n, avg(p.features[u.j + 1]) AS mean,
       stddev_samp(p.features[u.j + 1]) AS stddev, min(p.features[u.j + 1]) AS min,
       max(p.features[u.j + 1]) AS max
FROM u JOIN names USING (j) CROSS JOIN (SELECT * FROM prepared WHERE split = 'train') p
GROUP BY names.feature"""

OPTIMALITY_SQL = _SCORED + """,
c AS (SELECT unnest(range(0, 16)) AS j, unnest([""" + ", ".join(f"b{j}" for j in range(len(FEATURE_NAMES))) + """]) AS beta,
             unnest([""" + ", ".join(f"'{n}'" for n in FEATURE_NAMES) + """]) AS feature FROM b),
g AS (SELECT c.j, sum(s.features[c.j + 1] * ((s.label + 1) / 2 - s.probability)) AS g
      FROM c CROSS JOIN (SELECT * FROM scored_p WHERE split = 'train') s GROUP BY c.j)
SELECT j::INTEGER AS feature_id, feature, beta, g,
       CASE WHEN beta <> 0 THEN abs(g - sign(beta)) ELSE greatest(abs(g) - 1, 0) END AS violation
FROM c JOIN g USING (j)"""

LARGEST_PENALTY_SQL = PREPARED_SCREENINGS_SQL + """,
g AS (SELECT j, abs(sum(features[j + 1] * label / 2)) AS v FROM (SELECT unnest(range(0, 16)) AS j)
      CROSS JOIN (SELECT * FROM prepared WHERE split = 'train') GROUP BY j)
SELECT v AS lambda_max, [""" + ", ".join(f"'{n}'" for n in FEATURE_NAMES) + """][j + 1] AS feature FROM g ORDER BY v DESC, j LIMIT 1"""

THRESHOLDS_SQL = _SCORED + """,
t AS (SELECT round(0.05 * unnest(range(1, 20)), 2)::DOUBLE AS threshold),
n AS (SELECT threshold, count(*) FILTER (WHERE probability > threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE probability > threshold AND label = -1) AS fp,
             count(*) FILTER (WHERE probability <= threshold AND label = -1) AS tn,
             count(*) FILTER (WHERE probability <= threshold AND label = 1) AS fn
      FROM t CROSS JOIN (SELECT * FROM scored_p WHERE split = 'test') GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy FROM n"""

STANDARDIZED_SQL = PREPARED_SCREENINGS_SQL + """,
t AS (SELECT """ + ", ".join(f"avg(features[{j + 1}]) AS m{j}, stddev_samp(features[{j + 1}]) AS s{j}"
                              for j in range(1, len(FEATURE_NAMES))) + """ FROM prepared WHERE split = 'train')
SELECT row_id, [1.0::DOUBLE, """ + ", ".join(f"coalesce((features[{j + 1}] - m{j}) / nullif(s{j}, 0), 0)"
                                     for j in range(1, len(FEATURE_NAMES))) + """], label, split FROM prepared CROSS JOIN t"""
