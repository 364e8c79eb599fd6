"""Keep the current row per key from repeated and corrected deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """A 128-bit digest of a whole row: equal rows have equal digests.

    The hash functions skip NULLs, so the pattern of NULLs is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    values = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(F.lit(1), nulls, *values).alias("b"))


def latest_per_key(df: DataFrame, key: str, ts: str,
                   content: Sequence[str] | None = None) -> DataFrame:
    """One row per `key`: the row with the latest `ts`, plus `conflict` and `n_rows`.

    Exact repeats count once.  When differing rows share the latest time,
    `conflict` is true.  Whole rows are compared by digest, so only the columns
    named in `content` (all by default) travel through the shuffle, once per
    row; partial aggregation keeps a hot key from reaching one task whole.
    """
    cols = list(content) if content is not None else [c for c in df.columns if c != key]
    digest = row_digest([c for c in df.columns if c != key])
    agg = df.withColumn("_digest", digest).groupBy(key).agg(
        F.max(F.struct(F.col(ts).alias("t"), F.col("_digest").alias("d"),
                       F.struct(*[F.col(c) for c in cols]).alias("c"))).alias("_hi"),
        F.min(F.struct((-F.unix_micros(F.col(ts))).alias("t"), F.col("_digest").alias("d"))).alias("_lo"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        key,
        *[F.col("_hi.c").getField(c).alias(c) for c in cols],
        (F.col("_hi.d") != F.col("_lo.d")).alias("conflict"),
        "n_rows",
    )
