"""Prepare any labelled table for training, given only its id and label columns."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparselogit.functions.expressions import is_finite, split_hash
from sparselogit.operators.prepare import sanitize_names

# Rows are counted by the upper 16 of the 32 hash bits; only rows that share the
# boundary's upper bits are ranked one by one.
HASH_BIN_BITS = 16


def split_tables(rows: DataFrame, table: str, ties: Sequence[str], test_fraction: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Add `split`: per `table`, 'test' for the ceil(fraction * n) rows with the
    smallest (hash of row_id, row_id, *ties), 'train' for the rest.

    A table may hold most of all rows: its rows are counted by hash range, and
    only those in the range that holds the boundary are sorted.  The input is
    read twice, so callers should pass a stored table.
    """
    share = Fraction(str(test_fraction))
    keyed = rows.withColumn("_h", split_hash(F.col("row_id"), seed)).withColumn(
        "_bin", F.shiftright("_h", HASH_BIN_BITS))
    bins = keyed.groupBy(table, "_bin").agg(F.count(F.lit(1)).alias("k"))
    upto = bins.select(
        table, "_bin", "k",
        F.sum("k").over(Window.partitionBy(table).orderBy("_bin")).alias("upto"),
        F.sum("k").over(Window.partitionBy(table)).alias("n"))
    quota = F.expr(f"(n * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
    edges = upto.withColumn("quota", quota).filter("upto >= quota and upto - k < quota").select(
        table, F.col("_bin").alias("_edge"), F.expr("quota - (upto - k)").alias("_take"))
    placed = keyed.join(edges, table, "left")
    at_edge = F.coalesce(F.col("_bin") == F.col("_edge"), F.lit(False))
    rank = F.row_number().over(Window.partitionBy(table).orderBy("_h", "row_id", *ties))
    clear = placed.filter(~at_edge).withColumn("_test", F.col("_bin") < F.col("_edge"))
    ranked = placed.filter(at_edge).withColumn("_test", rank <= F.col("_take"))
    return clear.unionByName(ranked).select(
        *rows.columns, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def encode_table_labels(rows: DataFrame, table: str) -> DataFrame:
    """Labels y of a table become 2y - 1 when any of them is 0; else they stay."""
    zero = rows.groupBy(table).agg(F.max((F.col("label") == 0).cast("int")).alias("_zero"))
    return rows.join(zero, table).withColumn(
        "label", F.when(F.col("_zero") == 1, F.col("label") * 2 - 1).otherwise(F.col("label")).cast("int")).drop("_zero")


def prepare_dataset(df: DataFrame, id_col: str, label_col: str, test_fraction: float = 0.2,
                    seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(training part, test part) of any table whose other columns are numeric.

    Dots in names become underscores, and a name clash fails.  Rows with a NULL,
    NaN or infinite value go.  The training part has row_id, features (a
    constant 1, then the other columns in order) and label; the test part has
    the id, a `constant`, the features under their own names and the label.
    Repeated ids are kept; rows that are equal throughout are interchangeable.
    """
    clean = sanitize_names(df)
    id_name, label = id_col.replace(".", "_"), label_col.replace(".", "_")
    for name in (id_name, label):
        if name not in clean.columns:
            raise ValueError(f"the table has no column {name!r}")
    names = [c for c in clean.columns if c not in (id_name, label)]
    if "constant" in names:
        raise ValueError("column 'constant' already exists")
    complete = F.col(id_name).isNotNull()
    for c in names + [label]:
        complete = complete & is_finite(F.col(c))
    rows = clean.filter(complete).select(
        F.lit(0).alias("table"), F.col(id_name).cast("bigint").alias("row_id"),
        F.array(F.lit(1.0), *[F.col(c).cast("double") for c in names]).alias("features"),
        F.col(label).cast("int").alias("label"))
    done = split_tables(encode_table_labels(rows, "table"), "table", ["features", "label"], test_fraction, seed)
    test = done.filter("split = 'test'").select(
        F.col("row_id").alias(id_name), *[F.col("features")[j].alias(c) for j, c in enumerate(["constant"] + names)],
        F.col("label").alias(label))
    return done.filter("split = 'train'").select("row_id", "features", "label"), test
