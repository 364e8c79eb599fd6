"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselogit.session import scratch_path, ship_package

# Texts are handed to NumPy in pieces of about this many bytes (one text at least).
SLICE_BYTES = 1 << 20


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that `df` doesn't have yet, whatever its extra columns are called."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def column(df: DataFrame, name: str):
    """The column called `name`, also where the name holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only what the text operators read: doc_id long and text string."""
    return docs.select(column(docs, id_col).cast("long").alias("doc_id"),
                       column(docs, text_col).cast("string").alias("text"))


# What `repeated_ids` says of a row: the first one with its id, a copy of that one, or another text.
FIRST, COPY, OTHER = 0, 1, 2


def repeated_ids(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """`docs` with a column `name` that tells rows with the same id apart: FIRST, COPY or OTHER.

    Ids mostly don't repeat, which takes one aggregation of the ids to find out. The first
    row of a repeated id is the one with the smallest hash of its text. Rows without an
    id are FIRST.
    """
    key, text = column(docs, id_col).cast("long"), column(docs, text_col)
    own, row, digest, first = (fresh_name(docs, x) for x in ("repeated_id", "repeated_row", "text_hash", "first_row"))
    again = store(docs.select(key.alias(own)).filter(F.col(own).isNotNull()).groupBy(own).agg(F.count("*").alias("n"))
                  .filter("n > 1").select(own), "repeated-ids")
    if again.isEmpty():
        return docs.withColumn(name, F.lit(FIRST))
    # Stored, as row numbers may differ when they are made again.
    rows = store(docs.join(again, key == F.col(own)).withColumn(digest, F.xxhash64(text))
                 .withColumn(row, F.monotonically_increasing_id()), "rows-of-repeated-ids")
    firsts = rows.groupBy(own).agg(F.min(F.struct(digest, row)).alias(first))
    told = rows.join(firsts, own).withColumn(name, F.when(F.col(row) == F.col(f"{first}.{row}"), FIRST)
                                            .when(F.col(digest) == F.col(f"{first}.{digest}"), COPY).otherwise(OTHER))
    others = docs.join(again, key == F.col(own), "left_anti").withColumn(name, F.lit(FIRST))
    return others.unionByName(told.select(others.columns))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared scratch folder and read it back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """`mapInArrow` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, text_column: str, most: int = SLICE_BYTES):
    """Yield runs of rows whose texts have about `most` bytes together."""
    texts = batch.column(text_column)
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def whole_groups(batches, key: str):
    """Regroup batches sorted by column `key` so that none of them splits a key's rows.

    `key` is a non-null long. A key's rows are held together, so they must be few.
    """
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))  # of the last key, which may go on
        if start or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            if start == 0:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            else:
                yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks().to_batches()[0]
                held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def list_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values in a row and the bounds of its lists among them.
    A null list counts as empty."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), bounds


def partitions_for(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(column_name: str, parts: int):
    """A hash bucket of a column, for dealing rows evenly."""
    return F.pmod(F.xxhash64(column_name), F.lit(parts))
