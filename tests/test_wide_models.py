"""Block fits, active features and wide models against plain NumPy. All rows are made up here."""

import numpy as np
import pytest
from numpy_models import block_descent, minimum, objective
from pyspark.sql import functions as F

from sparselogit.operators import training
from sparselogit.operators.training import Layout, active_groups, fit_many, optimality_gap

PICK = np.random.default_rng(4)


def sparse(spark, X, y):
    rows = [([int(j) for j in np.flatnonzero(x)], [float(v) for v in x[x != 0]], int(label)) for x, label in zip(X, y)]
    return spark.createDataFrame(rows, "indices array<int>, values array<double>, label int") \
        .withColumn("model_key", F.lit(0)).repartition(3)


@pytest.fixture(scope="module")
def narrow():
    X = np.column_stack([np.ones(300), PICK.normal(size=(300, 5)) * [1, 20, 1, 3, 1]])
    X[:, 3] += X[:, 1]
    return X, np.where(X[:, 1] + 0.1 * X[:, 2] + PICK.normal(size=300) > 0.5, 1, -1)


@pytest.fixture(scope="module")
def wide():
    """Forty times more features than rows."""
    X = (PICK.random((100, 4000)) < 0.02).astype(float)
    X[:, 0] = 1
    return X, np.where(X[:, 1:30].sum(axis=1) + PICK.normal(size=100) / 4 > 0.6, 1, -1)


def test_most_iterations_of_a_block_fit_take_one_pass(narrow):
    X, y = narrow

    class Blocks:
        """All rows in one block, counting the passes over them."""

        passes = 0

        def getNumPartitions(self):
            return 1

        def mapPartitions(self, function):
            Blocks.passes += 1
            self.sums = list(function(iter([(training.DenseRows(X), y)])))
            return self

        def treeReduce(self, add, depth):
            return self.sums[0]

    fit = training.fit_block_sweeps(Blocks(), Layout(6), 1.0, 2, tol=1e-7)
    beta, _, iterations = block_descent(X, y, 1.0, 2, 500, 1e-7)
    assert fit.iterations == iterations > 10
    assert Blocks.passes < 1.6 * iterations
    np.testing.assert_allclose(fit.beta, beta, rtol=1e-6, atol=1e-9)


def test_blocks_send_only_their_own_curvature():
    class Spy(Exception):
        pass

    sizes = {}

    def count(rows, layout, models, statistics):
        x = training.DenseRows(np.ones((2, 256)))
        sizes["sent"] = len(statistics(0, x, np.ones(2)))
        raise Spy

    for blocks in (1, 16):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Spy):
            patch.setattr(training, "sum_by_model", count)
            training.find_directions(None, Layout(256), {0: np.zeros(256)}, {0: 1.0}, blocks, sweeps=1)
        sizes[blocks] = sizes["sent"] - 258
    assert sizes[1] > 15 * sizes[16]


def test_wide_rows_reach_the_minimum_with_few_active_features(spark, wide):
    X, y = wide
    rows, layout = sparse(spark, X, y), Layout(X.shape[1], sparse=True)
    fit = fit_many(rows, layout, 0.5, tol=1e-8)[0]
    best = minimum(X, y, 0.5)
    assert abs(fit.objective - best) < 1e-5 * best
    assert abs(objective(X, y, fit.beta, 0.5) - fit.objective) < 1e-8 * best
    gaps = optimality_gap(rows, layout, {0: fit.beta}, {0: 0.5})
    assert gaps[0] < 1e-4
    # The bound holds for other coefficients too, and sees that they aren't optimal.
    rough = 0.7 * fit.beta
    above = 1 - best / objective(X, y, rough, 0.5)
    assert above <= optimality_gap(rows, layout, {0: rough}, {0: 0.5})[0]


def test_active_features_come_in_order_of_their_gradient():
    beta, g = np.zeros(5000), np.linspace(0, 50, 5000)
    beta[7] = 1.0
    groups, waiting = active_groups(beta, g, 1.0)
    assert waiting and [7, *range(5000 - 256, 5000)] == np.concatenate(groups).tolist()
    groups, waiting = active_groups(np.ones(5000), g, 1.0)
    assert not waiting and max(map(len, groups)) <= training.GROUP_FEATURES
    assert sorted(np.concatenate(groups).tolist()) == list(range(5000))


def test_softplus_sums_equal_a_plain_sum():
    m, t, steps = PICK.normal(size=1300) * 300, PICK.normal(size=1300) * 50, np.array([0.01, 0.5, 1.0])
    np.testing.assert_allclose(training.softplus_sums(m, t, steps), np.logaddexp(0, m + steps[:, None] * t).sum(axis=1))
