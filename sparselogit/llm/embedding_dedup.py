"""Near-duplicate vectors by random-hyperplane signs with exact cosine confirmation.

Several tables of random hyperplanes give each vector one sign pattern per table.
Vectors that share a pattern are compared exactly, block against block, so that no
group has to fit in one task. A pair is counted only in the first table in which it
meets, which makes link counts exact without listing the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.components import connected_components
from sparselogit.llm.tables import column, list_rows, map_arrow, store, whole_groups
from sparselogit.sources.tables import read_table

# A pair of cosine 0.98 shares a pattern of 12 signs with probability 0.45,
# and one of 16 such patterns with probability 0.9999.
TABLES, SIGNS = 16, 12
BLOCK_ROWS = 1024


def planes(dimension: int, tables: int = TABLES, signs: int = SIGNS) -> np.ndarray:
    return np.random.default_rng(6).standard_normal((dimension, tables * signs))


def sign_patterns(vectors: np.ndarray) -> np.ndarray:
    """One pattern per vector and table."""
    positive = vectors @ planes(vectors.shape[1]) >= 0
    return (positive.reshape(len(vectors), TABLES, SIGNS) @ (1 << np.arange(SIGNS))).astype(np.int16)


def _patterns(batches):
    for batch in batches:
        flat, bounds = list_rows(batch.column("vector"))
        widths = np.diff(bounds)
        out = np.empty((len(widths), TABLES), np.int16)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            out[rows] = sign_patterns(flat[bounds[rows][:, None] + np.arange(width)])
        ends = pa.array(np.arange(0, out.size + 1, TABLES, dtype=np.int32))
        yield pa.record_batch({"first": batch.column("first"),
                               "patterns": pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1)))})


def _spanning(n: int, left: np.ndarray, right: np.ndarray) -> list[int]:
    """Indexes of links that connect the same points as all of them, fewer than n."""
    parent = list(range(n))

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = top(a), top(b)
        if a != b:
            parent[b] = a
            kept.append(k)
    return kept


def _compare(least: float):
    """Links between the two blocks of each cell, or within its only block."""
    def run(batches):
        for batch in whole_groups(batches, "cell"):
            ids, copies, tables, cells = (batch.column(c).to_numpy() for c in ("first", "copies", "table", "cell"))
            second = batch.column("second").to_numpy(zero_copy_only=False)
            alone = batch.column("alone").to_numpy(zero_copy_only=False)
            flat, bounds = list_rows(batch.column("vector"))
            patterns = list_rows(batch.column("patterns"))[0].reshape(-1, TABLES)
            counted, links = np.zeros(len(ids)), []
            starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                vectors = flat[bounds[start]:bounds[end]].reshape(end - start, -1)
                vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
                if alone[start]:
                    left, right = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
                else:
                    a, b = np.flatnonzero(~second[start:end]), np.flatnonzero(second[start:end])
                    left, right = np.nonzero(vectors[a] @ vectors[b].T >= least)
                    left, right = a[left], b[right]
                if not len(left):
                    continue
                left, right = left + start, right + start
                new = ~(patterns[left, :tables[start]] == patterns[right, :tables[start]]).any(axis=1)
                left, right = left[new], right[new]
                np.add.at(counted, left, copies[right])
                np.add.at(counted, right, copies[left])
                for k in _spanning(end - start, left - start, right - start):
                    links.append((left[k], right[k]))
            some = np.flatnonzero(counted)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch({
                "first": pa.array(np.concatenate([ids[some], ids[a]])),
                "n_links": pa.array(np.concatenate([counted[some], np.zeros(len(a))]).astype(np.int64)),
                "other": pa.array(np.concatenate([ids[some], ids[b]]), mask=np.arange(len(some) + len(a)) < len(some))})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors`.

    Two vectors with equal, non-null labels are linked when their cosine in double
    precision is at least `cosine`. n_links counts a vector's direct links,
    component_id is the smallest id reachable by links, and kept marks the row that
    has it. Vectors that are null, empty, zero or hold a null or non-finite component
    have no links, nor have vectors of different lengths. Equal vectors are compared
    once and counted as often as they occur. Rows that repeat an id are vectors of their
    own. Extra columns are ignored.
    """
    rows = vectors.select(column(vectors, id_col).cast("long").alias("vec_id"),
                          column(vectors, label_col).alias("label"),
                          column(vectors, vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = rows.filter(able)
    # `first` numbers the classes of equal vectors. It isn't their smallest id, which another vector may have too.
    classes = store(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                    .withColumn("first", F.monotonically_increasing_id()), "vector-classes")
    patterns = store(map_arrow(classes.select("first", "vector"), _patterns, "first long, patterns array<short>"),
                     "sign-patterns")
    cells = classes.select("first", "label", F.size("vector").alias("width")).join(patterns, "first") \
        .select("first", "label", "width", F.posexplode("patterns").alias("table", "pattern"))
    group = ["table", "label", "width", "pattern"]
    groups = cells.groupBy(*group).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = cells.join(groups, group).select(
        "first", "table", F.xxhash64(*group).alias("group_key"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("first", "table"), blocks).cast("int").alias("block"))
    # Block b meets itself and every other block once, in the cell (smaller, larger).
    low, high = F.least("block", "meets"), F.greatest("block", "meets")
    paired = placed.withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "first", "table", F.xxhash64("group_key", low, high).alias("cell"),
        (F.col("block") == F.col("meets")).alias("alone"), (F.col("block") > F.col("meets")).alias("second"))
    full = paired.join(classes.select("first", "vector", "copies"), "first").join(patterns, "first")
    compared = store(map_arrow(full.repartition("cell").sortWithinPartitions("cell"), _compare(cosine),
                               "first long, n_links long, other long"), "vector-links")
    counts = compared.groupBy("first").agg(F.sum("n_links").alias("outside"))
    components = connected_components(compared.filter("other is not null").select("first", "other"))
    known = classes.join(counts, "first", "left").join(components, F.col("first") == F.col("node"), "left").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), "least", F.coalesce("component", "first").alias("component"),
        (F.col("copies") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"))
    lowest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = usable.join(known.join(lowest, "component"), (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")))
    alone = rows.filter(~F.coalesce(able, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and its group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
