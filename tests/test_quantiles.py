"""Estimated quantiles are training values whose rank is close to the one asked for."""

import os

import numpy as np
from helpers import duck

from sparselogit.plans.screening_data import FEATURE_NAMES, PREPARED_SCREENINGS_SQL
from sparselogit.plans.screening_model import approx_feature_quantiles


def test_quantiles_are_training_values_of_about_the_right_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    train = np.array([r[0] for r in duck(data_dir, PREPARED_SCREENINGS_SQL + "SELECT features FROM prepared WHERE split = 'train'")])
    got = approx_feature_quantiles(spark, data_dir).collect()
    assert {(r["feature"], r["q"]) for r in got} == {(f, q) for f in FEATURE_NAMES[1:] for q in (0.01, 0.25, 0.5, 0.75, 0.99)}
    n = len(train)
    for r in got:
        values = np.sort(train[:, FEATURE_NAMES.index(r["feature"])])
        first, last = np.searchsorted(values, r["value"], "left") + 1, np.searchsorted(values, r["value"], "right")
        assert first <= last, "not a training value"
        assert first - 0.001 * n - 1 <= r["q"] * n <= last + 0.001 * n + 1
