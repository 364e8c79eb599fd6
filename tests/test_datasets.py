"""Preparing any labelled table, saved pipelines, the yearly backtest, random
halves and the word model, against brute-force versions on small rows."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import duck
from sparselogit.operators.datasets import prepare_dataset
from sparselogit.operators.training import Layout, fit_many
from sparselogit.plans import backtest, saved_model, studies, visit_history
from sparselogit.plans.screening_data import current_screenings
from sparselogit.sources.tables import SCREENING_FEATURES, read_table


def _hash(row_id):
    return int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16)


def _test_part(keys):
    """The ceil(n / 5) smallest (hash, id, ...) of a list of keys that begin with the id."""
    return set(sorted(keys, key=lambda k: (_hash(k[0]), *k))[:math.ceil(len(keys) / 5)])


def test_prepare_any_table(spark):
    rows = [(i, i % 2, float(i), i * 2) for i in range(40)] + [(7, 1, 7.5, 3), (41, None, 1.0, 1),
                                                               (42, 1, float("nan"), 1), (43, 1, float("inf"), 1)]
    df = spark.createDataFrame(rows, "`case.no` long, outcome int, `a.b` double, c int")
    train, test = prepare_dataset(df, "case.no", "outcome")
    good = [(r[0], (1.0, r[2], float(r[3])), 2 * r[1] - 1) for r in rows[:41]]
    expected = _test_part(good)
    assert test.columns == ["case_no", "constant", "a_b", "c", "outcome"]
    assert {(r[0], tuple(r[1:4]), r[4]) for r in test.collect()} == expected
    assert {(r["row_id"], tuple(r["features"]), r["label"]) for r in train.collect()} == set(good) - expected


@pytest.mark.parametrize("columns,names", [("id long, y int, `a.b` int, a_b int", ("id", "y")),
                                           ("id long, y int", ("id", "z"))])
def test_unusable_tables_fail(spark, columns, names):
    with pytest.raises(ValueError):
        prepare_dataset(spark.createDataFrame([], columns), *names)


def test_study_files(spark):
    # Made-up files: one with zero labels, one with -1/+1 labels, three to reject.
    good = ["a.x,ID,y"] + [f"{i}.5,{100 + i},{i % 2}" for i in range(11)] + [
        "NA,1,0", ",2,0", "NaN,3,1", "x,4,1", "1e999,5,1", "1,6", "1,7,1,9", "2d,8,1"]
    files = {"good": good, "signs": ["y,ID,b", "-1,5,2", "1,5,2", "1,6,3"], "clash": ["a.b,a_b,ID,y", "1,2,3,0"],
             "no_id": ["a,y", "1,0"], "no_label": ["a,ID", "1,0"]}
    lines = spark.createDataFrame([(f, n, t) for f, ts in files.items() for n, t in enumerate(ts, 1)],
                                  "file_name string, line_no long, line string")
    names = spark.createDataFrame([(f, "ID", "y") for f in [*files, "absent"]],
                                  "file_name string, id_column string, label_column string")
    rows, rejected = studies.prepare_studies(spark, lines, names)
    want = {("good", i + 2, 100 + i, (1.0, i + 0.5), 2 * (i % 2) - 1) for i in range(11)} | {
        ("signs", 2, 5, (1.0, 2.0), -1), ("signs", 3, 5, (1.0, 2.0), 1), ("signs", 4, 6, (1.0, 3.0), 1)}
    got = rows.collect()
    assert {(r["file_name"], r["line_no"], r["row_id"], tuple(r["features"]), r["label"]) for r in got} == want
    for name in ("good", "signs"):
        keys = [(r[2], r[1]) for r in want if r[0] == name]
        assert {(r["row_id"], r["line_no"]) for r in got
                if r["file_name"] == name and r["split"] == "test"} == _test_part(keys)
    assert {tuple(r) for r in rejected.collect()} == {
        ("clash", "name_collision"), ("no_id", "no_id_column"), ("no_label", "no_label_column"), ("absent", "no_header")}


def test_saved_pipeline_scores_like_the_fitted_one(spark, data_root, tmp_path):
    cur = current_screenings(read_table(spark, os.path.join(data_root, "sf0.001"), "screenings")).persist()
    fitted = saved_model.fit_screening_pipeline(cur)
    path = str(tmp_path / "model")
    fitted.write().save(path)
    fitted.write().overwrite().save(path)
    unlabelled = cur.drop("event_10y")
    columns = ["record_id", "probability", "prediction"]
    before = sorted(fitted.transform(unlabelled).select(columns).collect())
    after = sorted(PipelineModel.load(path).transform(unlabelled).select(columns).collect())
    assert before == after and len(after) == cur.count()
    assert any(r["probability"] is None for r in after) and any(r["prediction"] == -1 for r in after)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backtest_knows_only_the_past(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = backtest.yearly_backtest(spark, folder).collect()
    assert sorted((r["year"], r["n_train"], r["n_test"]) for r in got) == sorted(duck(folder, backtest.YEARLY_COUNTS_SQL))
    assert all(0 < r["log_loss"] < 5 for r in got)


def test_a_row_that_trains_several_models_equals_separate_fits(spark):
    rng = np.random.default_rng(3)
    rows = [([1.0, float(a), float(b)], int(y), i) for i, (a, b, y) in enumerate(
        zip(rng.normal(size=90), rng.normal(size=90), rng.choice([-1, 1], 90)))]
    df = spark.createDataFrame(rows, "features array<double>, label int, i int")
    several = df.withColumn("model_keys", F.filter(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: F.col("i") % 3 != k))
    together = fit_many(several, Layout(3), 0.5, {0: 1, 1: 2, 2: 3}, tol=1e-10)
    for k in range(3):
        alone = fit_many(df.filter(F.col("i") % 3 != k).withColumn("model_key", F.lit(k)), Layout(3), 0.5, tol=1e-10)
        np.testing.assert_allclose(together[k].beta, alone[k].beta, atol=1e-6)
        assert together[k].n_rows == 60


def test_history_looks_back_only(spark):
    # (row id, subject, second of the visit, systolic pressure), with equal times and an absent past.
    visits = [(1, 1, 10, 120.0), (2, 1, 10, 130.0), (3, 1, 20, 125.0), (4, 1, 5, 100.0), (5, 2, 1, 90.0), (6, 1, 20, 150.0)]
    at = 1 + SCREENING_FEATURES.index("systolic_bp")
    df = spark.createDataFrame([(i, s, t, [1.0] + [p if j == at else 0.0 for j in range(1, 16)]) for i, s, t, p in visits],
                               "row_id long, subject_id long, t long, features array<double>")
    out = visit_history.with_history(df.withColumn("visit_ts", F.timestamp_seconds("t")))
    for r in out.collect():
        past = [v for v in visits if v[1] == r["subject_id"] and v[2] < r["t"]]
        last = max(past, key=lambda v: (v[2], v[0]), default=None)
        assert r["features"][16:] == [len(past), r["features"][at] - last[3] if last else 0.0]
