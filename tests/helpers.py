"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["screenings", "clinics", "outcome_updates", "upload_lines", "panel_cells", "panel_deliveries",
          "lab_tests", "fit_settings", "model_coefficients", "documents", "labels", "embeddings"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            # Loaded into memory: statistics-based pushdown on the files skips NaN values.
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def close(a, b, rel=1e-7, abs_=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "replace") and hasattr(b, "replace") and type(a).__name__ == "datetime":
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-7, abs_=1e-7):
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: _key(tuple(_norm(x) for x in r)))
    right = sorted(duck_rows, key=lambda r: _key(tuple(_norm(x) for x in r)))
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert close(x, y, rel, abs_), f"{a} != {b}"
