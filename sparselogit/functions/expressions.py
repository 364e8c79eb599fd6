"""Column expressions built only from Spark's own functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """1 / (1 + exp(-m)), evaluated without overflow for any finite margin."""
    e = F.exp(-F.abs(margin))
    return F.when(margin >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))


def softplus(t: Column) -> Column:
    """ln(1 + exp(t)) in the stable form max(t, 0) + ln(1 + exp(-|t|))."""
    return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))


def is_finite(c: Column) -> Column:
    """True when c is neither NULL, NaN nor infinite."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) < float("inf"))


def dot(features: Column, beta: Sequence[float]) -> Column:
    """x . beta for a dense feature array against literal coefficients.

    Unrolled into one arithmetic expression (zero coefficients skipped), which
    code generation compiles to straight-line code.
    """
    terms = [features.getItem(j) * F.lit(float(b)) for j, b in enumerate(beta) if b != 0.0]
    if not terms:
        return F.lit(0.0) * features.getItem(0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def split_hash(row_id: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:' || decimal id) as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
