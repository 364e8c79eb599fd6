"""The document quality model against plain NumPy on features from DuckDB."""

import hashlib
import math
import os

import numpy as np
import pytest
from helpers import duck
from numpy_models import minimum, objective

from sparselogit.plans.documents import DOCUMENT_FEATURES, DOCUMENT_FEATURES_SQL, document_quality_model

COMPLETE = DOCUMENT_FEATURES_SQL + "SELECT doc_id, x1, x2, x3, label FROM docs WHERE x1 + x2 + x3 + label IS NOT NULL"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_quality_model_is_the_minimum_on_the_training_part(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = sorted(duck(data_dir, COMPLETE), key=lambda r: (hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:8], r[0]))
    X, y = np.array([[1, *r[1:4]] for r in rows], float), np.array([r[4] for r in rows], float)
    held = math.ceil(len(rows) / 5)
    got = {r["feature"]: r for r in document_quality_model(spark, data_dir).collect()}
    beta = np.array([got[f]["coefficient"] for f in DOCUMENT_FEATURES])
    assert objective(X[held:], y[held:], beta, 1.0) <= minimum(X[held:], y[held:], 1.0) * (1 + 1e-5)
    correct = int((np.where(X[:held] @ beta > 0, 1, -1) == y[:held]).sum())
    assert {(r["n_test"], r["n_correct"]) for r in got.values()} == {(held, correct)}
