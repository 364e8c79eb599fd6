"""Training on an eight-row table whose statistics are known in closed form,
and the optimality conditions on real tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparselogit.operators.training import (
    FitState, Layout, SparseLogisticRegression, block_direction, compute_stats, expected_decrease,
    fit_many, line_search_many, objective_value,
)

# Eight observations with features [1, x1, x2] and labels +/-1.
EIGHT = [(1, 2.0, 0.0, 1), (2, 1.0, 1.0, 1), (3, 3.0, 1.0, 1), (4, -1.0, 0.0, 1),
         (5, 0.0, 1.0, 1), (6, -2.0, 0.0, -1), (7, 1.0, 0.0, -1), (8, -1.0, 1.0, -1)]
LAYOUT = Layout(3)


@pytest.fixture(scope="module")
def eight(spark):
    df = spark.createDataFrame(EIGHT, "row_id long, x1 double, x2 double, label int")
    return df.select("row_id", F.array(F.lit(1.0), "x1", "x2").alias("features"), "label",
                     F.lit(0).cast("long").alias("model_key")).repartition(3)


def test_statistics_at_zero(eight):
    st = compute_stats(eight, LAYOUT, {0: np.zeros(3)})[0]
    assert st.n == 8
    assert math.isclose(st.loss, 8 * math.log(2), rel_tol=1e-12)
    np.testing.assert_allclose(st.g, [1, 3.5, 1], atol=1e-12)
    np.testing.assert_allclose(st.H, [[2, 0.75, 1], [0.75, 5.25, 0.75], [1, 0.75, 1]], atol=1e-12)


@pytest.mark.parametrize("lam,m,delta,dd,alpha,f_after", [
    (0.25, 1, [0.375, 0.565476, 0], -2.119048, 1.0, 4.457284),
    (0.25, 2, [0.375, 0.619048, 0.375], -2.574405, 0.95, 4.452228),
    (0.25, 3, [0.375, 0.619048, 0.75], -2.855655, 0.8, 4.527979),
    (1.0, 1, [0, 0.476190, 0], -1.190476, 1.0, 4.921666),
    (1.0, 3, [0, 0.476190, 0], -1.190476, 1.0, 4.921666),
])
def test_first_block_step(eight, lam, m, delta, dd, alpha, f_after):
    beta = np.zeros(3)
    st = compute_stats(eight, LAYOUT, {0: beta})[0]
    d = block_direction(st.g, st.H, beta, lam, m, sweeps=1)
    np.testing.assert_allclose(d, delta, atol=1e-6)
    assert math.isclose(expected_decrease(st.g, beta, d, lam), dd, abs_tol=1e-6)
    f0 = objective_value(st.loss, beta, lam)
    step = line_search_many(eight, LAYOUT, {0: lam}, {0: (beta, d)}, {0: f0}, {0: st.g})[0]
    assert step.accepted and math.isclose(step.alpha, alpha, abs_tol=1e-12)
    assert math.isclose(step.objective, f_after, abs_tol=1e-6)


def test_soft_threshold_clamps_to_zero(eight):
    st = compute_stats(eight, LAYOUT, {0: np.zeros(3)})[0]
    d = block_direction(st.g, st.H, np.zeros(3), 1.0, 1, sweeps=1)
    assert d[2] == 0.0 and d[0] == 0.0


def test_backtracking_from_a_long_direction(eight):
    beta, delta = np.zeros(3), np.array([0.0, 1000.0, 0.0])
    st = compute_stats(eight, LAYOUT, {0: beta})[0]
    f0 = objective_value(st.loss, beta, 1.0)
    step = line_search_many(eight, LAYOUT, {0: 1.0}, {0: (beta, delta)}, {0: f0}, {0: st.g})[0]
    assert step.alpha_init == 0.01 and step.backtracks == 4
    assert math.isclose(step.alpha, 0.000625, rel_tol=1e-12)


@pytest.mark.parametrize("lam,beta,f", [
    (0.25, [0, 0.736840, 0.463510], 4.352227),
    (1.0, [0, 0.535235, 0], 4.915061),
    (3.5, [0, 0, 0], 5.545177),
])
@pytest.mark.parametrize("blocks", [1, 2, 3, 16])
def test_optimum(eight, lam, beta, f, blocks):
    r = fit_many(eight, LAYOUT, lam, blocks, 500, 1e-12)[0]
    np.testing.assert_allclose(r.beta, beta, atol=2e-5)
    assert math.isclose(r.objective, f, abs_tol=1e-5)
    assert r.converged


def test_one_sweep_iterations_never_increase_objective(eight):
    r = fit_many(eight, LAYOUT, 0.25, 2, 50, 1e-12, sweeps=1)[0]
    values = [t.objective for t in r.trace]
    assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_models_trained_together_equal_separate_fits(eight):
    both = eight.select(F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long"))).alias("model_key"),
                        "label", "features")
    res = fit_many(both, LAYOUT, {0: 0.25, 1: 1.0}, 1, 500, 1e-12)
    for key, lam in ((0, 0.25), (1, 1.0)):
        alone = fit_many(eight, LAYOUT, lam, 1, 500, 1e-12)[0]
        np.testing.assert_allclose(res[key].beta, alone.beta, atol=1e-9)


def test_labels_must_be_plus_minus_one(spark):
    bad = spark.createDataFrame([(0, [1.0, 2.0], 2), (0, [1.0, 1.0], 1)], "model_key long, features array<double>, label int")
    with pytest.raises(ValueError):
        fit_many(bad, Layout(2), 1.0)


def test_all_zero_feature_gets_zero(spark, eight):
    rows = eight.select("model_key", "label", F.concat("features", F.array(F.lit(0.0))).alias("features"))
    r = fit_many(rows, Layout(4), 1.0, 1, 500, 1e-12)[0]
    assert r.beta[3] == 0.0 and np.all(np.isfinite(r.beta))


def test_resume_gives_the_uninterrupted_run(spark, eight, tmp_path):
    whole = fit_many(eight, LAYOUT, 0.25, 2, 500, 1e-12, sweeps=1)[0]
    for k in (1, 2, 5):
        state = FitState(spark, str(tmp_path / f"state{k}"))
        fit_many(eight, LAYOUT, 0.25, 2, 500, 1e-12, sweeps=1, state=state, stop_after=k)
        assert state.complete_saves()[-1] == k
        resumed = fit_many(eight, LAYOUT, 0.25, 2, 500, 1e-12, sweeps=1,
                           state=FitState(spark, state.path))[0]
        np.testing.assert_allclose(resumed.beta, whole.beta, rtol=1e-9, atol=1e-12)
        assert resumed.iterations == whole.iterations


def test_half_written_save_is_ignored(spark, eight, tmp_path):
    state = FitState(spark, str(tmp_path / "state"))
    fit_many(eight, LAYOUT, 0.25, 1, 500, 1e-12, state=state, stop_after=2)
    (tmp_path / "state" / "iter=000003").mkdir()
    (tmp_path / "state" / "iter=000003" / "part-0.txt").write_text("{")
    assert state.complete_saves() == [1, 2]


def test_screening_fit_satisfies_optimality(spark, data_root):
    from sparselogit.plans.screening_data import FEATURE_NAMES, training_rows

    train = training_rows(spark, os.path.join(data_root, "sf0.01")).select("row_id", "features", "label")
    model = SparseLogisticRegression(lam=1.0).fit(train, FEATURE_NAMES)
    rows = train.withColumn("model_key", F.lit(0).cast("long"))
    st = compute_stats(rows, Layout(16), {0: model.coefficients})[0]
    b = model.coefficients
    viol = np.where(b != 0, np.abs(st.g - np.sign(b)), np.maximum(np.abs(st.g) - 1.0, 0))
    # Gradient entries scale with the raw feature values (up to a few hundred).
    scale = np.sqrt(np.diag(st.H))
    assert np.max(viol / np.maximum(scale, 1.0)) < 1e-2
    assert model.result.converged
