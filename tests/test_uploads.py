"""Parsing uploaded CSV files kept as one row per physical line."""

import glob
import math

import pytest
from sparselogit.plans.upload_scores import scored_lines, write_scored_files

HEAD = ("record_id,age_years,sex_male,smoker,cigs_per_day,total_chol,systolic_bp,diastolic_bp,"
        "bmi,resting_hr,glucose,event_10y")
# Made-up partner files: a BOM and quoted comment column, a dotted CRLF header with the
# label first, blank and repeated header lines, a truncated line and a re-upload.
FILES = {
    "a.csv": ["\ufeff" + HEAD + ",comment",
              '1,50,1,0,0,200,120,80,25,70,90,1,"hello, ""world"""',
              "2,NA,0,1,10,210,130,85,27,72,NaN,0,",
              "",
              HEAD + ",comment",
              "3,40,1"],
    "b.csv": ["event.10y,record.id,age.years,sex.male,smoker,cigs.per.day,total.chol,systolic.bp,"
              "diastolic.bp,bmi,resting.hr,glucose\r",
              "-1,4,61,0,0,0,190,118,76,22.5,66,85\r",
              "1,5,x,0,0,0,190,118,76,22.5,66,85\r"],
    "c.csv": ["x.y,x_y\r", "1,2\r"],
}
FILES["d.csv"] = list(FILES["b.csv"])


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


MODEL = {"constant": -1.0, "age_years": 0.02, "bmi": -0.01, "glucose": 0.0}


def test_every_kept_or_bad_line_gets_a_risk_or_a_reason(lines):
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in scored_lines(lines, MODEL).collect()}
    p = 1 / (1 + math.exp(-(-1 + 0.02 * 50 - 0.01 * 25)))
    q = 1 / (1 + math.exp(-(-1 + 0.02 * 61 - 0.01 * 22.5)))
    unscored = (None, None)
    assert got == {
        ("a.csv", 2): (1, pytest.approx(p), -1, None), ("a.csv", 3): (2, *unscored, "missing value"),
        ("a.csv", 6): (None, *unscored, "bad line"), ("c.csv", 2): (None, *unscored, "missing column"),
        **{(f, 2): (4, pytest.approx(q), -1, None) for f in ("b.csv", "d.csv")},
        **{(f, 3): (None, *unscored, "bad line") for f in ("b.csv", "d.csv")}}


def test_scored_files_keep_their_line_order_and_are_replaced(spark, tmp_path):
    # Made-up files whose lines arrive shuffled; their names need escaping or look like numbers.
    names = [f"site {k}: a/b.csv" for k in range(9)] + ["7"]
    raw = [(f, n, "age_years,record_id" if n == 1 else f"{n},{n}") for n in range(400, 0, -1) for f in names]
    raw = spark.createDataFrame(raw, "file_name string, line_no long, line string").repartition(5)
    scored = scored_lines(raw, {"constant": -1.0, "age_years": 0.01})
    target = str(tmp_path / "scored")
    for version in (1, 2):
        back = write_scored_files(spark, scored, target).select(scored.columns)
        assert back.exceptAll(scored).isEmpty() and back.count() == 399 * len(names)
        files = glob.glob(f"{target}/version={version}/file_name=*/*.csv")
        assert len(files) == len(names)
        for path in files:
            with open(path) as text:
                head, *rows = text.read().splitlines()
            assert head == "line_no,record_id,probability,prediction,reason"
            assert [int(r.split(",")[0]) for r in rows] == list(range(2, 401))
