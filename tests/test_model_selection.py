"""Jobs that train many models at once against separate single fits."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparselogit.operators.training import Layout, fit_many


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _single_fit(spark, rows, lam):
    data = rows.select(F.lit(0).cast("long").alias("model_key"), "label", "features")
    return fit_many(data, Layout(16), lam)[0]


def test_exact_auc_against_all_pairs(spark):
    from sparselogit.plans.screening_model import exact_auc

    rng = np.random.default_rng(7)
    scores = np.round(rng.normal(size=300), 1)
    labels = np.where(rng.random(300) < 0.4, 1, -1)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(scores, labels)], "margin double, label int")
    pos, neg = scores[labels == 1], scores[labels == -1]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    for parts in (1, 3, 8):
        got = exact_auc(spark, df, "margin", parts).first()
        assert abs(got["auc"] - brute) < 1e-12
        assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))


def test_binned_auc_is_close_for_crowded_scores_and_rare_positives(spark):
    from sparselogit.plans.screening_model import binned_auc, exact_auc

    rng = np.random.default_rng(8)
    n = 20_000
    # Half of all scores are one value, the others crowd just below it or near 0.
    scores = np.where(rng.random(n) < 0.5, 1e-6, np.where(rng.random(n) < 0.5, 1e-6 - rng.random(n) * 1e-9, rng.random(n) * 1e-7))
    for share in (0.5, 0.001):
        labels = np.where(rng.random(n) < share * (1 + (scores < 1e-6)), 1, -1)
        df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(scores, labels)], "probability double, label int")
        got, want = binned_auc(spark, df, "probability").first(), exact_auc(spark, df, "probability").first()
        assert abs(got["auc"] - want["auc"]) < 0.0012
        assert (got["n_pos"], got["n_neg"]) == (want["n_pos"], want["n_neg"])
    assert tuple(binned_auc(spark, df.limit(0), "probability").first()) == (0, 0, None)
