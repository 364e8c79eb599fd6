"""Models per study file and the release of a retrained model, against plain NumPy."""

import os

import numpy as np
import pytest
from numpy_models import minimum, objective

from sparselogit.plans.model_release import publish_better_model
from sparselogit.plans.screening_data import FEATURE_NAMES, split_observations
from sparselogit.plans.screening_quality import screenings_with_updated_labels
from sparselogit.plans.studies import prepare_studies
from sparselogit.plans.study_models import study_models
from sparselogit.sources.versions import read_published


def test_every_study_file_has_its_own_minimum(spark):
    # Made-up files: a usable one, one with more features, one with three labels and one without lines.
    pick = np.random.default_rng(2)
    files = {"a": ["id,y,x.1"], "b": ["u,v,w,id,y"], "c": ["id,y,x"], "d": ["id,y,x"], "e": ["id,x"]}
    for i in range(80):
        u, v, w = pick.normal(size=3)
        files["a"].append(f"{i},{int(u + pick.normal() > 0)},{u}")
        files["b"].append(f"{u},{v},{w},{i},{1 if u - v + pick.normal() > 0 else -1}")
        files["c"].append(f"{i},{i % 3},{u}")
    lines = spark.createDataFrame([(f, n, x) for f, rows in files.items() for n, x in enumerate(rows, 1)],
                                  "file_name string, line_no long, line string")
    named = spark.createDataFrame([(f, "id", "y") for f in files], "file_name string, id_column string, label_column string")
    models, without = study_models(spark, lines, named)
    assert dict(map(tuple, without.collect())) == {"c": "bad_label", "d": "no_training_line", "e": "no_label_column"}
    rows = prepare_studies(spark, lines, named)[0].toPandas()
    got = models.orderBy("feature_id").toPandas()
    assert {f: g.feature.tolist() for f, g in got.groupby("file_name")} == {"a": ["constant", "x_1"], "b": ["constant", "u", "v", "w"]}
    for f, g in got.groupby("file_name"):
        part = {s: (np.array(p.features.tolist()), p.label.to_numpy()) for s, p in rows[rows.file_name == f].groupby("split")}
        beta = g.coefficient.to_numpy()
        assert objective(*part["train"], beta, 1.0) == pytest.approx(g.objective[g.index[0]], rel=1e-9)
        assert g.objective.max() <= minimum(*part["train"], 1.0) * (1 + 1e-6)
        X, y = part["test"]
        assert set(zip(g.n_train, g.n_test, g.n_correct)) == {(64, 16, int((np.where(X @ beta > 0, 1, -1) == y).sum()))}


def test_the_model_with_the_lower_loss_is_published(spark, data_root, tmp_path):
    data_dir, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "model")
    got = {r["model"]: r for r in publish_better_model(spark, data_dir, target).collect()}
    obs = split_observations(spark, screenings_with_updated_labels(spark, data_dir)).toPandas()
    test = obs[obs.split == "test"]
    X, y = np.array(test.features.tolist()), test.label.to_numpy()
    chosen = min(got.values(), key=lambda r: (r["log_loss"], r["model"] != "current"))
    assert [r["published"] for r in got.values()].count(True) == 1 and chosen["published"]
    beta = {r["feature"]: r["coefficient"] for r in read_published(spark, target).collect()}
    margin = X @ np.array([beta[f] for f in FEATURE_NAMES])
    assert chosen["log_loss"] == pytest.approx(np.logaddexp(0, -y * margin).mean())
    assert (chosen["n_test"], chosen["n_correct"]) == (len(y), (np.where(margin > 0, 1, -1) == y).sum())
