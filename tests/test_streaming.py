"""Streaming jobs over deliveries arriving in several files and across a restart
must end in the same tables as the batch jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparselogit.plans.screening_data import FEATURE_NAMES
from sparselogit.plans.screening_quality import apply_outcome_updates, score_new_screenings
from sparselogit.sources.tables import SCHEMAS, read_table
from sparselogit.streaming import panels
from sparselogit.streaming import screenings as S
from tests.helpers import assert_same_rows, duck


def _arrivals(spark, data_dir, name, order, folder, parts=4):
    """Write a table as `parts` files in arrival order; returns the file folders in order."""
    df = read_table(spark, data_dir, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    out = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(spark, paths, target):
    """Copy the given arrival folders' files into the stream's source folder."""
    import shutil
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(target, os.path.basename(p) + "-" + f))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _stream(spark, folder, name="screenings"):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_ingest_across_batches_and_restart(spark, odd_dir, tmp_path):
    parts = _arrivals(spark, odd_dir, "screenings", "received_ts", str(tmp_path / "arrivals"))
    src, base = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(spark, parts[:2], src)
    S.ingest(spark, _stream(spark, src), f"{base}/t", f"{base}/q", f"{base}/ck")
    _feed(spark, parts[2:], src)
    got = S.ingest(spark, _stream(spark, src), f"{base}/t", f"{base}/q", f"{base}/ck")
    one = S.stream_ingest_screenings(spark, odd_dir)
    assert_same_rows(got.collect(), [tuple(r) for r in one.collect()])
    quarantined = spark.read.parquet(f"{base}/q/batch=*").select("record_id").distinct().count()
    assert quarantined >= got.filter(~F.col("valid")).count()


def test_scores_match_batch_scoring(spark, odd_dir, tmp_path):
    parts = _arrivals(spark, odd_dir, "screenings", "received_ts", str(tmp_path / "arrivals"))
    src = str(tmp_path / "src")
    _feed(spark, parts, src)
    from sparselogit.operators.scoring import coefficient_vector
    beta = coefficient_vector(read_table(spark, odd_dir, "model_coefficients"), 1, FEATURE_NAMES)
    got = S.score_stream(spark, _stream(spark, src), beta, str(tmp_path / "p"), str(tmp_path / "ck"))
    want = score_new_screenings(spark, odd_dir)
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


def test_outcome_upserts_any_order(spark, odd_dir, tmp_path):
    # Reports arrive newest first: the winner must not depend on arrival order.
    parts = _arrivals(spark, odd_dir, "outcome_updates", F.col("reported_ts").desc(),
                      str(tmp_path / "arrivals"))
    src = str(tmp_path / "src")
    _feed(spark, parts, src)
    from sparselogit.plans.screening_data import current_screenings
    current = current_screenings(read_table(spark, odd_dir, "screenings"))
    got = S.outcome_upserts(spark, _stream(spark, src, "outcome_updates"), current,
                            str(tmp_path / "w"), str(tmp_path / "ck"))
    want = apply_outcome_updates(spark, odd_dir)
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


def test_weekly_accuracy_batches_equal_one_pass(spark, odd_dir, tmp_path):
    parts = _arrivals(spark, odd_dir, "screenings", "received_ts", str(tmp_path / "arrivals"))
    src = str(tmp_path / "src")
    _feed(spark, parts, src)
    from sparselogit.operators.scoring import coefficient_vector
    beta = coefficient_vector(read_table(spark, odd_dir, "model_coefficients"), 1, FEATURE_NAMES)
    got = S.weekly_accuracy(spark, _stream(spark, src), beta, str(tmp_path / "wk"))
    want = S.stream_weekly_accuracy(spark, odd_dir)
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_panel_scores_match_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(panels.stream_panel_scores(spark, data_dir).collect(), duck(data_dir, panels.PANEL_SCORES_SQL))


def test_panel_scores_follow_corrections_and_withdrawals(spark, tmp_path):
    """Results in two runs of the stream; the older ones arrive last."""
    def deliver(number, rows):
        spark.createDataFrame(rows, "delivery_id bigint, panel_id bigint, feature_id int, value double, day int") \
            .selectExpr("delivery_id", "panel_id", "feature_id", "value",
                        "timestamp_seconds(day * 86400) as reported_ts") \
            .coalesce(1).write.parquet(str(tmp_path / "src" / f"part={number}"))

    def scores():
        stream = _stream(spark, str(tmp_path / "src" / "part=*"), "panel_deliveries")
        got = panels.score_panel_stream(spark, stream, weights, str(tmp_path / "scores"), str(tmp_path / "ck"))
        return {r["panel_id"]: (r["margin"], r["prediction"]) for r in got.collect()}

    weights = spark.createDataFrame([(0, -1.0), (1, 2.0), (2, 0.5)], "feature_id int, coefficient double")
    nan = float("nan")
    deliver(1, [(1, 10, 1, 3.0, 5), (2, 10, 2, 4.0, 5), (3, 20, 1, nan, 5), (4, 30, 9, nan, 5), (5, 40, 1, 1.0, 5),
                (5, 40, 1, 1.0, 5)])
    assert scores() == {10: (7.0, 1), 20: (None, None), 30: (-1.0, -1), 40: (1.0, 1)}
    # 10: one test withdrawn, an old value late; 20: corrected; 40: same time, larger delivery_id.
    deliver(2, [(6, 10, 1, None, 6), (7, 10, 2, 99.0, 4), (8, 20, 1, 0.0, 6), (9, 40, 1, -1.0, 5)])
    assert scores() == {10: (1.0, 1), 20: (-1.0, -1), 30: (-1.0, -1), 40: (-3.0, -1)}
    assert scores() == {10: (1.0, 1), 20: (-1.0, -1), 30: (-1.0, -1), 40: (-3.0, -1)}


def test_panel_scores_of_odd_deliveries(spark, tmp_path, monkeypatch):
    """Made-up results: incomplete and repeated rows, tests outside the model, huge values that cancel out."""
    rows = [(1, 10, 1, 1e17, 5), (2, 10, 2, 1.0, 5), (3, 10, 3, -1e17, 5), (4, 20, 9, 7.0, 5), (5, 20, 0, 7.0, 5),
            (6, 30, 1, 2.0, 5), (6, 30, 1, 2.0, 5), (7, 30, 1, 3.0, 4), (8, 40, 2, float("inf"), 5), (9, 50, 2, None, 5),
            (None, 60, 1, 1.0, 5), (11, None, 1, 1.0, 5), (12, 60, None, 1.0, 5), (13, 60, 1, 1.0, None)]
    spark.createDataFrame(rows, "delivery_id bigint, panel_id bigint, feature_id int, value double, day int") \
        .selectExpr("delivery_id", "panel_id", "feature_id", "value", "timestamp_seconds(day * 86400) as reported_ts") \
        .write.parquet(str(tmp_path / "src"))
    plans = []
    run = panels.run_to_end
    monkeypatch.setattr(panels, "run_to_end", lambda stream, *rest: plans.append(
        stream._jdf.queryExecution().analyzed().toString()) or run(stream, *rest))

    def scores(name, coefficients):
        weights = spark.createDataFrame(coefficients, "feature_id int, coefficient double")
        got = panels.score_panel_stream(spark, _stream(spark, str(tmp_path / "src"), "panel_deliveries"), weights,
                                        str(tmp_path / name), str(tmp_path / f"{name}-ck"))
        return {r["panel_id"]: r["margin"] for r in got.collect()}

    model = [(0, 0.5), (1, 1.0), (2, 1.0), (3, 1.0), (4, None)]
    assert scores("all", model) == {10: 1.5, 20: 0.5, 30: 2.5, 40: None, 50: 0.5}
    assert scores("intercept", [(0, 0.5)]) == dict.fromkeys([10, 20, 30, 40, 50], 0.5)
    # A call of Python per panel costs far more than the score itself.
    assert not any("Pandas" in plan or "Python" in plan for plan in plans)
