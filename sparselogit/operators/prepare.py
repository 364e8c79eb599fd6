"""Cleaning, encoding, splitting and assembling labelled tables.

Each operator is a pure DataFrame -> DataFrame transformation (or returns a
small driver-side value such as a split threshold), so Catalyst can push
filters and prune columns through the whole chain.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselogit.functions.expressions import is_finite, split_hash


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace '.' by '_' in every column name; fail when two names collide."""
    clean = [c.replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, clean):
        if new in seen:
            raise ValueError(f"column names {seen[new]!r} and {orig!r} both become {new!r}")
        seen[new] = orig
    return df.toDF(*clean)


def missing(c: Column) -> Column:
    """True when c is NULL, or NaN for a floating-point value."""
    return c.isNull() | F.isnan(c.cast("double"))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a NULL or NaN in any of `columns` (all by default)."""
    cols = list(columns) if columns is not None else df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | missing(F.col(f"`{c}`"))
    return df.filter(~cond)


def add_intercept(df: DataFrame, name: str = "constant") -> DataFrame:
    """Prepend a column of ones; fail if the name is already taken."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.select(F.lit(1).alias(name), "*")


def labels_need_encoding(df: DataFrame, label: str) -> bool:
    """True when some non-NULL label equals 0 (one small aggregate)."""
    row = df.agg(F.max((F.col(label) == 0).cast("int")).alias("z")).first()
    return bool(row["z"]) if row is not None and row["z"] is not None else False


def encode_labels(df: DataFrame, label: str, out: str | None = None) -> DataFrame:
    """Map labels y to 2y - 1 when any label is 0; otherwise keep them.

    NULL stays NULL.  Encoding an encoded column again changes nothing, because
    the result holds no zero.
    """
    target = out or label
    expr = F.col(label)
    if labels_need_encoding(df, label):
        expr = F.col(label) * 2 - 1
    return df.withColumn(target, expr.cast("int"))


def assemble_features(df: DataFrame, id_col: str, features: Sequence[str], label: str,
                      intercept: bool = True) -> DataFrame:
    """(row_id, features array<double>, label) with columns chosen by name.

    NULL, NaN and infinite values are kept as they are; validation is a
    separate step.
    """
    elems = ([F.lit(1.0)] if intercept else []) + [F.col(c).cast("double") for c in features]
    return df.select(
        F.col(id_col).cast("bigint").alias("row_id"),
        F.array(*elems).alias("features"),
        F.col(label).cast("int").alias("label"),
    )


def all_finite(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(F.col(c))
    return cond


# What first_failure may answer, in the order it checks.
REJECTION_REASONS = ("missing", "non_finite", "bad_label")


def first_failure(features: Sequence[str], label: str) -> Column:
    """The first reason a row cannot be trained on, or NULL when it can.

    Checked in order: 'missing' (NULL or NaN in a feature or the label),
    'non_finite' (an infinite feature), 'bad_label' (label not 0 or 1).
    """
    miss = F.lit(False)
    inf = F.lit(False)
    for c in list(features) + [label]:
        miss = miss | missing(F.col(c))
        inf = inf | (F.abs(F.col(c).cast("double")) == float("inf"))
    return (
        F.when(miss, F.lit("missing"))
        .when(inf, F.lit("non_finite"))
        .when(~F.col(label).isin(0, 1), F.lit("bad_label"))
    )


# ---------------------------------------------------------------------------
# Exact seeded split
# ---------------------------------------------------------------------------

def _kth_smallest_pair(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The k-th smallest (h, id) pair of `keys` (columns h in [0, 2^32), id).

    Refines a histogram of h over 12, 12 and 8 bits, so each pass collects at
    most 4,096 counts and no pass ranks more than the rows sharing one exact
    h value.  Independent of row order and partitioning.
    """
    if k <= 0:
        return None
    lo, hi = 0, 1 << 32
    remaining = k
    for shift in (20, 8, 0):
        counts = (
            keys.filter((F.col("h") >= lo) & (F.col("h") < hi))
            .groupBy(F.shiftright("h", shift).alias("b"))
            .count()
            .collect()
        )
        counts.sort(key=lambda r: r["b"])
        for r in counts:
            if remaining <= r["count"]:
                lo = r["b"] << shift
                hi = (r["b"] + 1) << shift
                break
            remaining -= r["count"]
        else:
            raise ValueError("fewer rows than the requested rank")
    ids = (
        keys.filter(F.col("h") == lo).select("id").orderBy("id").limit(remaining).collect()
    )
    return lo, ids[-1]["id"]


def hash_split(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 42,
               split_col: str = "split") -> DataFrame:
    """Add `split` = 'test' for the ceil(fraction * n) rows with the smallest
    (h, id), h the seeded md5 hash of the id, and 'train' for the rest.

    The id must be unique.  The input is scanned a few times (count and
    histogram passes over (h, id) only), so callers should persist it.
    """
    keys = df.select(split_hash(F.col(id_col), seed).alias("h"), F.col(id_col).alias("id"))
    n = keys.count()
    k = math.ceil(Fraction(str(test_fraction)) * n)
    h = split_hash(F.col(id_col), seed)
    threshold = _kth_smallest_pair(keys, k)
    if threshold is None:
        is_test = F.lit(False)
    else:
        h_star, id_star = threshold
        is_test = (h < F.lit(h_star)) | ((h == F.lit(h_star)) & (F.col(id_col) <= F.lit(id_star)))
    return df.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
