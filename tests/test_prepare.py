"""Cleaning, encoding, splitting, reshaping and current-row selection."""

import math

import pytest
from pyspark.sql import functions as F

from sparselogit.operators import prepare as P
from sparselogit.operators.dedup import latest_per_key
from sparselogit.sources.csv import csv_scan

# A small dirty CSV: missing tokens, an empty field, NaN, a missing label and a dotted name.
DIRTY = "id,a,b,y.z\n1,1.5,10,0\n2,NA,20,1\n3,2.5,,1\n4,NaN,40,0\n5,3.5,50,1\n6,4.5,60,\n"


@pytest.fixture()
def dirty(spark, tmp_path):
    p = tmp_path / "dirty.csv"
    p.write_text(DIRTY)
    return csv_scan(spark, str(p))


def test_csv_types(dirty):
    assert [f.dataType.simpleString() for f in dirty.schema.fields] == ["int", "double", "int", "int"]


def test_clean_chain(dirty):
    out = P.encode_labels(P.add_intercept(P.drop_missing(P.sanitize_names(dirty))), "y_z")
    rows = sorted(out.collect(), key=lambda r: r["id"])
    assert [(r["id"], r["constant"], r["y_z"]) for r in rows] == [(1, 1, -1), (5, 1, 1)]
    again = P.encode_labels(out, "y_z")
    assert sorted(r["y_z"] for r in again.collect()) == [-1, 1]


def test_name_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(ValueError):
        P.sanitize_names(df)


def test_intercept_name_taken(spark):
    with pytest.raises(ValueError):
        P.add_intercept(spark.createDataFrame([(1,)], "constant int"))


@pytest.mark.parametrize("n", [0, 1, 4, 5, 10, 15, 101])
def test_split_sizes_and_partitioning(spark, n):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    a = {r["row_id"]: r["split"] for r in P.hash_split(df, "row_id").collect()}
    b = {r["row_id"]: r["split"] for r in P.hash_split(df.repartition(7), "row_id").collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(n / 5)


def test_latest_per_key_conflicts(spark):
    # Repeated rows, a correction, a NaN repeat and a tie of differing rows.
    rows = [(1, 10, 1.0), (1, 10, 1.0), (1, 5, 2.0), (2, 7, float("nan")), (2, 7, float("nan")),
            (3, 9, 1.0), (3, 9, 2.0), (4, 3, None), (4, 3, None)]
    df = spark.createDataFrame(rows, "k long, ts long, v double").withColumn(
        "ts", F.timestamp_seconds("ts"))
    out = {r["k"]: r for r in latest_per_key(df, "k", "ts").collect()}
    assert not out[1]["conflict"] and out[1]["v"] == 1.0 and out[1]["n_rows"] == 3
    assert not out[2]["conflict"] and not out[4]["conflict"]
    assert out[3]["conflict"]
