"""Panels from their cells, and outputs that are written more than once. All rows are made up here."""

import math
import os

import pytest
from pyspark.sql import functions as F
from sparselogit.plans.screening_quality import apply_outcome_updates, score_new_screenings
from sparselogit.sources.csv import csv_scan, csv_sink
from sparselogit.sources.versions import publish, read_published

NAN = float("nan")
# Feature 4 is the label.
CELLS = [(0, 1, 1.0), (2, 1, 5.0), (2, 1, 5.0), (4, 1, 1.0), (4, 1, 1.0),  # repeats
         (1, 2, 2.0), (1, 2, 3.0), (4, 2, -1.0),  # two values for one feature
         (3, 3, NAN), (3, 3, NAN), (4, 3, 0.5), (4, 3, 1.0),  # a fractional label beside a whole one
         (0, 4, 1.0),  # no label
         (4, 5, NAN), (4, 6, 1.0)]  # labels alone


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, "feature_id int, panel_id long, value double").repartition(3)


def test_csv_written_twice_holds_every_double_once(spark, tmp_path):
    values = [0.1, -0.0, 1e-308, 1.7976931348623157e308, 2 / 3, 123456789.12345679, 5e-324]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, v double").repartition(2)
    for _ in range(2):
        csv_sink(df, str(tmp_path / "rows"))
    back = csv_scan(spark, str(tmp_path / "rows"), infer=False).select(F.col("row_id").cast("long"), F.col("v").cast("double"))
    assert [(r[0], r[1].hex()) for r in back.orderBy("row_id").collect()] == [(i, v.hex()) for i, v in enumerate(values)]


def test_a_rerun_replaces_its_output(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    for job, target, written in ((score_new_screenings, "scores", "scores"), (apply_outcome_updates, "outcomes", "outcomes/labels")):
        rows = [sorted(map(str, job(spark, data_dir, target=str(tmp_path / target)).collect())) for _ in range(2)]
        assert rows[0] == rows[1] == sorted(map(str, read_published(spark, str(tmp_path / written)).collect()))


def test_a_failed_write_leaves_the_last_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="out of luck"):
        publish(spark.range(9).select(F.raise_error(F.lit("out of luck")).alias("id")), path)
    assert read_published(spark, path).count() == 3
    assert publish(spark.range(5), path).count() == 5
