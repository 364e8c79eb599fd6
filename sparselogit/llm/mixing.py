"""Mix document sources to target weights without sorting documents.

Every document has a hash. Sizes are summed by source and hash bucket, the
running sum finds the bucket in which a source's budget ends, and only that
bucket is divided further. Documents whose hash is below the threshold found so
are taken. Where a long document at the threshold would leave a source far from its
target, the documents behind it that still fit fill the gap in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselogit.llm.tables import column, fresh_name, store
from sparselogit.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
HASH_BITS = 60
# A source that misses its target by no more than this share is near it.
NEAR = 0.01


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """source, source_size and target: each source's share of all words.

    `sizes` has one row per source. Sources in code-point order, null last, take
    the weights in turn. A source's target stops at `most_repeats` times its size
    and the others share the excess by weight, until none is above its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sizes = store(sizes.withColumn("place", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int"))), "source-sizes")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * F.lit(float(most_repeats))
    level = 0.0
    while True:
        below = limit <= F.lit(level) * F.col("weight")
        held, weight = sizes.agg(F.sum(F.when(below, limit)), F.sum(F.when(~below, F.col("weight")))).first()
        raised = (total - (held or 0.0)) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sizes.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def _place(docs: DataFrame, id_col: str, text_col: str):
    """A row's hash of 60 bits, by its id or, without one, by its text."""
    key, text = column(docs, id_col), column(docs, text_col)
    return F.shiftrightunsigned(F.when(key.isNull(), F.xxhash64(text, F.lit("mix")))
                                .otherwise(F.xxhash64(key, F.lit("mix"))), 4)


def _copies():
    """How often a row is taken: its source's whole repeats, and once more if one of the source's ranges has it."""
    inside = F.exists("ranges", lambda r: (F.col("hash") >= r["start"]) & (F.col("hash") < r["stop"])
                      & F.coalesce(F.col("size") <= r["longest"], F.lit(True)))
    return F.col("repeats") + F.when(inside, 1).otherwise(0)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_repeats: int = 3) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken for every row.

    A document's size is its number of words; null and empty texts have none and
    are taken as often as their neighbours by hash. Every document is taken the
    whole number of times that its source's target allows, and those below the
    source's hash threshold once more. The document at the threshold is taken if
    that brings the source near its target; otherwise shorter documents fill the gap.
    What is left then is less than any document that could fill it, or half the shortest
    one. Rows with equal ids are taken together, as are equal
    texts without an id. The same rows always give the same mix. Extra columns are
    ignored.
    """
    rows, chosen = _budgets(docs, id_col, text_col, source_col, weights, most_repeats)
    return rows.join(chosen, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().cast("long").alias("copies"),
        (_copies() * F.col("size")).cast("long").alias("taken"))


def _thresholds(rows: DataFrame, missing: DataFrame) -> DataFrame:
    """Per source: the hash below which documents fit into its missing words (stop), the
    words still missing then (left), the size of the document there (next) and a hash
    behind it (after).

    `missing` has source and missing; sources without rows are left out. A source whose
    documents all fit stops at the end of the range.
    """
    found = missing.select("source", "missing", F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("next"),
                           F.lit(0).cast("long").alias("after"), F.lit(True).alias("open"))
    # Each level divides the boundary bucket into 2^12.
    for level in range(HASH_BITS // BUCKET_BITS):
        shift = HASH_BITS - BUCKET_BITS * (level + 1)
        bounds = found.filter("open").select(F.col("source").alias("s"), F.col("stop").alias("edge"), "missing")
        same = F.col("source").eqNullSafe(F.col("s"))
        inside = rows if level == 0 else rows.join(
            bounds, same & (F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("edge", shift + BUCKET_BITS)), "left_semi")
        buckets = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")) \
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        upto = buckets.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
        crossing = (F.col("upto") > F.col("missing")) & (F.col("words") > 0)
        edges = upto.join(bounds, same).groupBy("source").agg(
            F.min(F.when(crossing, F.struct("bucket", "upto", "words", "n"))).alias("edge"), F.sum("words").alias("all"))
        old = found.select(F.col("source").alias("s"), "missing", "stop", "next", "after", "open")
        cut = F.col("edge.bucket").isNotNull()
        found = old.filter("not open").select(F.col("s").alias("source"), "missing", "stop", "next", "after", "open").unionByName(
            edges.join(old.filter("open"), same).select(
                "source", F.when(cut, F.col("missing") - F.col("edge.upto") + F.col("edge.words"))
                .otherwise(F.col("missing") - F.col("all")).alias("missing"),
                F.when(cut, F.shiftleft("edge.bucket", shift)).otherwise(F.lit(1 << HASH_BITS)).alias("stop"),
                F.coalesce("edge.words", F.lit(0)).alias("next"),
                F.shiftleft(F.col("edge.bucket") + 1, shift).alias("after"), (cut & (F.col("edge.n") > 1)).alias("open")))
        found = store(found, "thresholds")
        if found.filter("open").isEmpty():
            break
    return found.select("source", "stop", F.col("missing").alias("left"), "next", "after")


def _budgets(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...],
             most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Every row's size and hash, and every source's (s) whole repeats and ranges of hashes."""
    rows = store(docs.select(
        column(docs, id_col).alias("doc_id"), column(docs, source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(column(docs, text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _place(docs, id_col, text_col).alias("hash")), "document-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             list(weights), most_repeats)
    # Whole repeats of a source, and the words still missing to its target.
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    none = F.array().cast("array<struct<start:long,stop:long,longest:long>>")
    budgets = store(targets.withColumn("repeats", repeats.cast("long")).select(
        F.col("source").alias("s"), "source_size", "target", "repeats", none.alias("ranges"),
        F.greatest(F.lit(0.0), F.col("target") - F.col("repeats") * F.col("source_size")).alias("missing"),
        F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("longest"), F.lit(True).alias("open")), "budgets")
    same = F.col("source").eqNullSafe(F.col("s"))
    near = NEAR * F.col("target")
    while True:
        fitting = (F.col("hash") >= F.col("start")) & F.coalesce((F.col("size") <= F.col("longest")) & (F.col("size") > 0), F.lit(True))
        able = rows.join(budgets.filter("open").select("s", "start", "longest"), same & fitting, "left_semi")
        found = _thresholds(able, budgets.filter("open").select(F.col("s").alias("source"), "missing"))
        joined = budgets.join(found, same, "left")
        over = F.col("next") - F.col("left")
        last = (F.col("next") > 0) & (over < F.col("left")) & (over <= near)
        stop = F.when(last, F.col("after")).otherwise(F.col("stop"))
        left = F.when(last, 0.0).otherwise(F.col("left"))
        taken = F.struct("start", stop.cast("long").alias("stop"), "longest")
        budgets = store(joined.select(
            "s", "source_size", "target", "repeats",
            F.when(F.col("stop").isNull(), F.col("ranges")).otherwise(F.concat("ranges", F.array(taken))).alias("ranges"),
            F.coalesce(left, "missing").alias("missing"), F.coalesce(stop, "start").cast("long").alias("start"),
            F.floor(F.coalesce(left, "missing")).cast("long").alias("longest"),
            (F.col("stop").isNotNull() & (left > near) & (F.col("next") > 0)).alias("open")), "budgets")
        if budgets.filter("open").isEmpty():
            break
    # Nothing fits any more: the shortest document left may still bring a source nearer.
    far = budgets.filter(F.col("missing") > near)
    untaken = rows.join(far, same).filter((F.col("size") > 0) & (_copies() == F.col("repeats"))).groupBy("source", "hash") \
        .agg(F.sum("size").alias("size")).groupBy("source").agg(F.min(F.struct("size", "hash")).alias("short"))
    more = F.col("short.size") < 2 * F.col("missing")
    one = F.struct(F.col("short.hash").alias("start"), (F.col("short.hash") + 1).alias("stop"), F.lit(None).cast("long").alias("longest"))
    return rows, store(budgets.join(untaken, same, "left").select(
        "s", "source_size", "target", "repeats",
        F.when(F.coalesce(more, F.lit(False)), F.concat("ranges", F.array(one))).otherwise(F.col("ranges")).alias("ranges")), "budgets")


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_repeats: int = 3) -> DataFrame:
    """The mix itself: every row of `docs` as often as `mix_sources` takes it, columns unchanged."""
    _, chosen = _budgets(docs, id_col, text_col, source_col, weights, most_repeats)
    row, each = fresh_name(docs, "mixed_row"), fresh_name(docs, "copy")
    size = F.coalesce(F.regexp_count(column(docs, text_col), F.lit(WORD)), F.lit(0)).cast("long")
    whole = docs.select(F.struct(*[column(docs, c) for c in docs.columns]).alias(row),
                        column(docs, source_col).cast("string").alias("source"), size.alias("size"),
                        _place(docs, id_col, text_col).alias("hash"))
    taken = whole.join(chosen, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", _copies().cast("int")) \
        .filter("copies > 0")
    return taken.select(row, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(each)).select(f"{row}.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 in turn takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
