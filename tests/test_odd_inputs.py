"""Tables stored as folders, file order, null labels and wide integers."""

import os
import shutil

from pyspark.sql import Observation, Row
from sparselogit.operators.scoring import coefficient_vector
from sparselogit.plans.screening_data import FEATURE_NAMES, LABEL, count_rejected
from sparselogit.sources.tables import SCHEMAS, SCREENING_FEATURES, read_table
from sparselogit.streaming import screenings as S


def _week_rows(spark, small_dir, files, folder):
    """The weekly report after streaming the given files in this order."""
    os.makedirs(folder)
    for k, source in enumerate(files):
        target = os.path.join(folder, f"{k}.parquet")
        shutil.copy(source, target)
        os.utime(target, (1_600_000_000 + 60 * k,) * 2)
    beta = coefficient_vector(read_table(spark, small_dir, "model_coefficients"), 1, FEATURE_NAMES)
    stream = S.stream_table(spark, folder, max_files_per_trigger=1)
    return sorted(map(tuple, S.weekly_accuracy(spark, stream, beta, folder + "-state").collect()))


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    for name in ("screenings", "model_coefficients"):
        read_table(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = sorted(map(tuple, S.stream_weekly_accuracy(spark, small).collect()))
    assert want and sorted(map(tuple, S.stream_weekly_accuracy(spark, str(tmp_path)).collect())) == want


def test_weekly_accuracy_does_not_depend_on_file_order(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, small, "screenings").limit(300).collect()
    # One record delivered twice at the same first time, in different files.
    again = rows[0].asDict() | {"comment": "made up for this test"}
    files = []
    for k, part in enumerate((rows[:100], [Row(**again), *rows[100:200]], rows[200:])):
        path = str(tmp_path / f"part{k}")
        spark.createDataFrame([tuple(r[c] for c in SCHEMAS["screenings"].names) for r in part],
                              SCHEMAS["screenings"]).coalesce(1).write.parquet(path)
        files += [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    forward = _week_rows(spark, small, files, str(tmp_path / "forward"))
    assert forward == _week_rows(spark, small, files[::-1], str(tmp_path / "backward"))
    assert forward == _week_rows(spark, small, [files[1], files[2], files[0]], str(tmp_path / "mixed"))


def test_rejected_rows_are_counted_by_their_first_reason(spark):
    def row(**odd):
        return tuple((dict.fromkeys(SCREENING_FEATURES, 1.0) | {LABEL: 1} | odd).values())

    rows = [row(), row(bmi=None), row(bmi=float("nan"), glucose=float("inf")), row(glucose=float("-inf")), row(**{LABEL: 7})]
    counts = Observation("rejected")
    schema = ", ".join(f"{c} double" for c in SCREENING_FEATURES) + f", {LABEL} int"
    assert len(count_rejected(spark.createDataFrame(rows, schema), counts).collect()) == len(rows)
    assert counts.get == {"missing": 2, "non_finite": 1, "bad_label": 1}
