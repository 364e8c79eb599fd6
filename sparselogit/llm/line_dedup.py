"""Remove lines that an earlier document already has, by pairwise alignment.

Shared lines show which documents overlap. Each later document is aligned with
the earlier ones by patience diff, and the common blocks are deleted from it.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.tables import COPY, FIRST, column, fresh_name, keyed_texts, map_arrow, repeated_ids, store
from sparselogit.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def patience_blocks(earlier: list, later: list) -> list[tuple[int, int, int]]:
    """Common blocks (start in earlier, start in later, length) in document order.

    Lines that occur once on both sides are matched, the longest increasing run
    of matches is kept, every match grows over equal neighbours, and the gaps
    between are aligned in the same way.
    """
    blocks, gaps = [], [(0, len(earlier), 0, len(later))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        once: dict = {}
        for i in range(a0, a1):
            once[earlier[i]] = -1 if earlier[i] in once else i
        seen: dict = {}
        for j in range(b0, b1):
            seen[later[j]] = -1 if later[j] in seen else j
        matches = [(once[x], j) for x, j in seen.items() if j >= 0 and once.get(x, -1) >= 0]
        if not matches:  # only lines that repeat are left: match where each is first
            first, start = ({x: i for i, x in reversed(list(enumerate(lines[p:q], p)))}
                            for lines, p, q in ((earlier, a0, a1), (later, b0, b1)))
            matches = sorted(((first[x], j) for x, j in start.items() if x in first), key=lambda x: x[1])
        # Patience sorting: `tops` has the smallest end of a run of each length.
        tops, ends, previous = [], [], {}
        for i, j in matches:
            k = bisect_left(tops, i)
            previous[i, j] = ends[k - 1] if k else None
            if k == len(tops):
                tops.append(i)
                ends.append((i, j))
            else:
                tops[k], ends[k] = i, (i, j)
        run, at = [], ends[-1] if ends else None
        while at:
            run.append(at)
            at = previous[at]
        if not run:
            continue
        for i, j in reversed(run):
            if i < a0 or j < b0:
                continue
            i0, j0, i1, j1 = i, j, i + 1, j + 1
            while i0 > a0 and j0 > b0 and earlier[i0 - 1] == later[j0 - 1]:
                i0, j0 = i0 - 1, j0 - 1
            while i1 < a1 and j1 < b1 and earlier[i1] == later[j1]:
                i1, j1 = i1 + 1, j1 + 1
            blocks.append((i0, j0, i1 - i0))
            gaps.append((a0, i0, b0, j0))
            a0, b0 = i1, j1
        gaps.append((a0, a1, b0, b1))
    return sorted(blocks, key=lambda x: x[1])


def common_blocks(earlier: list, later: list) -> list[tuple[int, int]]:
    """(start, length) of the later document's blocks that the earlier one has too.

    Lines that the alignment leaves over were moved or repeated: from where the earlier
    document first has one, its block goes on for as long as both agree."""
    blocks = [(j, n) for _, j, n in patience_blocks(earlier, later)]
    first = {x: i for i, x in reversed(list(enumerate(earlier)))}
    moved, at = [], 0
    for start, n in [*blocks, (len(later), 0)]:
        while at < start:
            i, j = first.get(later[at], len(earlier)), at
            while at < start and i < len(earlier) and earlier[i] == later[at]:
                i, at = i + 1, at + 1
            if at > j:
                moved.append((j, at - j))
            else:
                at += 1
        at = start + n
    return blocks + moved


def _aligned(batches):
    for batch in batches:
        ids, lines = [], []
        for doc, earlier, later, words in zip(*(batch.column(c).to_pylist() for c in (
                "doc_id", "other_lines", "lines", "words"))):
            for j, n in common_blocks(earlier, later):
                if any(words[j:j + n]):
                    ids.extend([doc] * n)
                    lines.extend(range(j, j + n))
        if ids:
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "line": pa.array(lines, pa.int32())})


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line) for each line, counted from 0, that an earlier document has too.

    Documents are ordered by id. A line links its document to the first document
    that has it, so a line that many documents share makes one link for each of
    them. Short lines count like long ones; blank lines go only along with a repeated
    neighbour. Lines that repeat only within one document are left alone. Null and
    empty texts have no lines to remove. Of rows that repeat an id, only the first one,
    by a hash of the texts, takes part.
    """
    return _repeated_lines(repeated_ids(keyed_texts(docs, id_col, text_col), "doc_id", "text", "row").filter(
        F.col("row") == FIRST))


def _repeated_lines(texts: DataFrame) -> DataFrame:
    split = F.split("text", "\n", -1)
    lined = store(texts.filter("doc_id is not null and text is not null").select(
        "doc_id", F.transform(split, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(split, lambda x: F.regexp_count(x, F.lit(WORD))).alias("words")), "document-lines")
    held = lined.select("doc_id", F.explode(F.arrays_zip("lines", "words")).alias("x")) \
        .filter("x.words > 0").select("doc_id", F.col("x.lines").alias("hash")).distinct()
    firsts = held.groupBy("hash").agg(F.min("doc_id").alias("other"), F.count("*").alias("n")) \
        .filter("n > 1").drop("n")
    pairs = held.join(firsts, "hash").filter("doc_id > other").select("doc_id", "other").distinct()
    others = lined.select(F.col("doc_id").alias("other"), F.col("lines").alias("other_lines"))
    aligned = pairs.join(lined, "doc_id").join(others, "other").select("doc_id", "other_lines", "lines", "words")
    return map_arrow(aligned, _aligned, "doc_id long, line int").distinct()


def _without_lines(text_col: str, lines_col: str):
    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).to_pylist()
            for i, gone in enumerate(batch.column(batch.schema.get_field_index(lines_col)).to_pylist()):
                if gone:
                    gone = set(gone)
                    texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in gone)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return run


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the lines of `repeated_lines` deleted, and a last column with
    the number of deleted lines (lines_removed, or a longer name if that is taken).

    All other columns stay as they are, and rows without an id are unchanged. Of equal
    rows with one id, the first is treated like any document and the others lose all
    lines; further texts with an id that is taken are unchanged.
    """
    key, gone, count, row = (fresh_name(docs, x) for x in ("line_doc_id", "removed_lines", "lines_removed", "row_of_id"))
    told = repeated_ids(docs, id_col, text_col, row)
    found = _repeated_lines(keyed_texts(told.filter(F.col(row) == FIRST), id_col, text_col)) \
        .groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("line").alias(gone))
    text = column(told, text_col)
    every = F.when((F.col(row) == COPY) & text.rlike(WORD), F.sequence(F.lit(0), F.size(F.split(text, "\n", -1)) - 1))
    joined = told.join(found, (column(told, id_col).cast("long") == F.col(key)) & (F.col(row) == FIRST), "left") \
        .withColumn(gone, F.coalesce(gone, every)).drop(key, row)
    return map_arrow(joined, _without_lines(text_col, gone), joined.schema) \
        .withColumn(count, F.coalesce(F.size(gone), F.lit(0))).drop(gone)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has: doc_id, text, lines_removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
