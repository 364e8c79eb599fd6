"""Remove byte strings that occur earlier in the collection.

A byte goes if some run of `length` bytes that covers it also starts earlier, in a
document with a smaller id or further ahead in the same one. The suffixes of a batch
are kept as a sorted array of digests of their first `length` bytes, which is all that
decides a match of that length. New batches are merge-scanned against the arrays of
earlier ones, and arrays of similar size are merged, so that there are few of them.

Only strings that can repeat are indexed: the smallest hash of a short string within
each run names the run, equal runs have equal names, and a run whose name occurs once
in the whole collection has no copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.hashing import sliding, text_bytes, window_hashes
from sparselogit.llm.tables import COPY, FIRST, keyed_texts, list_rows, map_arrow, repeated_ids, slices
from sparselogit.sources.tables import read_table

# Names are hashes of this many bytes.
NAME_BYTES = 32


class SuffixLevels:
    """A family of sorted arrays whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def seen(self, suffixes: np.ndarray) -> np.ndarray:
        """Mark suffixes, given in document order, that occur earlier, here or in a
        batch before; then add the new ones."""
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        repeated = np.zeros(len(array), bool)
        repeated[1:] = array[1:] == array[:-1]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            repeated |= level[at] == array
        self._add(array[~repeated])
        found = np.empty(len(array), bool)
        found[order] = repeated
        return found

    def _add(self, array: np.ndarray) -> None:
        while len(array) and self.levels and len(self.levels[-1]) <= 2 * len(array):
            array = np.concatenate([self.levels.pop(), array])
            array.sort(kind="stable")
        if len(array):
            self.levels.append(array)


def run_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The name of the run that starts at each byte, and the name of each place that
    gives some run its name, repeats included. Needs at least `length` bytes."""
    hashes = window_hashes(data, NAME_BYTES)
    width = length - NAME_BYTES + 1
    names = sliding(np.minimum, hashes, width)
    # A place names a run if its hash is the smallest of one of the runs around it.
    edge = np.zeros(width - 1, np.uint64)
    around = sliding(np.maximum, np.concatenate([edge, names, edge]), width)
    return names, hashes[hashes == around]


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    steps = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return steps[::2], steps[1::2]


def _names(length: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                ids, names, own = [], [], []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    if b - a >= length:
                        places, counts = np.unique(run_names(data[a:b], length)[1], return_counts=True)
                        names.append(places)
                        own.append(counts > 1)
                        ids.append(np.full(len(places), doc, np.int64))
                if ids:
                    yield pa.record_batch({"name": pa.array(np.concatenate(names).view(np.int64)),
                                           "doc_id": pa.array(np.concatenate(ids)),
                                           "own": pa.array(np.concatenate(own))})
    return run


def _repeated_names(batches):
    """Rows, sorted by name, whose name their own document repeats or the row before
    or after has too."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        names = batch.column("name").to_numpy()
        same = np.concatenate([[names[0] == before if before is not None else False], names[1:] == names[:-1]])
        found = same | batch.column("own").to_numpy(zero_copy_only=False)
        found[:-1] |= same[1:]
        if len(names) > 1:
            yield batch.slice(0, len(names) - 1).filter(pa.array(found[:-1]))
            before = names[-2]
        held = batch.slice(len(names) - 1)
    if held is not None and (held.column("own")[0].as_py() or held.column("name")[0].as_py() == before):
        yield held


_NAMES = "name long, doc_id long, own boolean"
_PIECES = "part int, doc_id long, start int, stop int, bytes binary"


def _pieces(length: int, parts: int):
    """Runs that may have a copy, as pieces of text dealt by name.

    Runs that an earlier document of the same task has are known to be repeated;
    they pass on as spans without text.
    """
    def run(batches):
        levels = SuffixLevels()
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                repeated, repeated_bounds = list_rows(part.column("names"))
                rows: list = []
                for i, doc in enumerate(part.column("doc_id").to_pylist()):
                    text = data[bounds[i]:bounds[i + 1]]
                    names = run_names(text, length)[0]
                    wanted = np.sort(repeated[repeated_bounds[i]:repeated_bounds[i + 1]].view(np.uint64))
                    # Neighbouring runs mostly share a name, which is looked up once.
                    turns = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
                    at = np.minimum(np.searchsorted(wanted, names[turns]), len(wanted) - 1)
                    common = wanted[at] == names[turns]
                    open_ = np.flatnonzero(np.repeat(common, np.diff(turns, append=len(names))))
                    known = np.zeros(len(names) + 1, bool)
                    known[open_] = levels.seen(window_hashes(text, length)[open_])
                    for a, b in zip(*(x.tolist() for x in stretches(known))):
                        rows.append((doc % parts, doc, a, b, None))
                    left = open_[~known[open_]]
                    if len(left):
                        # A piece has consecutive runs of one name.
                        cuts = np.flatnonzero((np.diff(left) != 1) | (names[left[1:]] != names[left[:-1]])) + 1
                        raw = text.tobytes()
                        owners = (names[left] % np.uint64(parts)).astype(np.int64)
                        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(left)]):
                            p, q = int(left[a]), int(left[b - 1]) + 1
                            rows.append((int(owners[a]), doc, p, q, raw[p:q + length - 1]))
                if rows:
                    cols = list(zip(*rows))
                    yield pa.record_batch({
                        "part": pa.array(cols[0], pa.int32()), "doc_id": pa.array(cols[1], pa.int64()),
                        "start": pa.array(cols[2], pa.int32()), "stop": pa.array(cols[3], pa.int32()),
                        "bytes": pa.array(cols[4], pa.binary())})
    return run


def _matches(length: int):
    """Spans of runs that occur earlier; pieces come in document order."""
    def run(batches):
        levels, part = SuffixLevels(), None
        for batch in batches:
            spans = [batch.filter(pa.compute.is_null(batch.column("bytes"))).select(["doc_id", "start", "stop"])]
            pieces = batch.filter(pa.compute.is_valid(batch.column("bytes")))
            if pieces.num_rows:
                texts = pieces.column("bytes")
                data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
                sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
                first = np.cumsum(sizes) - sizes
                counts = sizes - length + 1
                ends = np.cumsum(counts)
                # Positions of all runs within the joined pieces, piece after piece.
                piece = np.repeat(np.arange(len(sizes)), counts)
                offset = np.arange(ends[-1]) - (ends - counts)[piece]
                known = levels.seen(window_hashes(data, length)[first[piece] + offset])
                edge = np.zeros(len(known), bool)
                edge[ends[:-1]] = True
                at = np.flatnonzero(known)
                if len(at):
                    new = np.concatenate([[True], (np.diff(at) != 1) | edge[at[1:]]])
                    begin = at[new]
                    last = at[np.concatenate([new[1:], [True]])]
                    starts = pieces.column("start").to_numpy()
                    spans.append(pa.record_batch({
                        "doc_id": pieces.column("doc_id").take(pa.array(piece[begin])),
                        "start": pa.array((starts[piece[begin]] + offset[begin]).astype(np.int32)),
                        "stop": pa.array((starts[piece[last]] + offset[last] + 1).astype(np.int32))}))
            yield from spans
    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(doc_id, start, stop): the runs that start at bytes start to stop - 1 occur earlier.

    Spans of one document may touch. See `remove_repeated_bytes` for odd rows.
    """
    if length < 2 * NAME_BYTES:
        raise ValueError(f"length must be at least {2 * NAME_BYTES}")
    told = repeated_ids(keyed_texts(docs, id_col, text_col), "doc_id", "text", "row")
    return _spans(_dealt(told), length)


def _dealt(told: DataFrame) -> DataFrame:
    return told.filter((F.col("row") == FIRST) & F.col("doc_id").isNotNull()).select("doc_id", "text").repartition("doc_id")


def _spans(texts: DataFrame, length: int) -> DataFrame:
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All three passes read the same exchange of texts, so none of them filters rows by itself.
    names = map_arrow(texts, _names(length), _NAMES)
    common = map_arrow(names.repartition("name").sortWithinPartitions("name"), _repeated_names, _NAMES)
    wanted = common.groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    open_texts = texts.join(wanted, "doc_id").sortWithinPartitions("doc_id").select("doc_id", "text", "names")
    pieces = map_arrow(open_texts, _pieces(length, parts), _PIECES)
    return map_arrow(pieces.repartition("part").sortWithinPartitions("doc_id", "start"), _matches(length),
                     "doc_id long, start int, stop int")


def _kept(length: int):
    def run(batches):
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            sizes, removed, runs, kept = [], [], [], []
            spans = batch.column("spans").to_pylist()
            for text, found in zip(texts, spans):
                gone = np.zeros(len(text) + 1, np.int32)
                for span in found or ():
                    gone[span["start"]] += 1
                    gone[min(len(text), span["stop"] + length - 1)] -= 1
                starts, ends = stretches(np.cumsum(gone[:-1]) > 0)
                pieces, at = [], 0
                for a, b in zip(starts.tolist(), ends.tolist()):
                    pieces.append(text[at:a])
                    at = b
                pieces.append(text[at:])
                sizes.append(len(text))
                removed.append(int((ends - starts).sum()))
                runs.append(len(starts))
                kept.append(b"".join(pieces))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
                "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for each row.

    Strings are judged on the input, not on what is left. A null text counts as
    empty. Of equal rows with one id, the first is judged like any document and the
    others are its later copies. Further texts with an id that is taken, and rows without
    an id, are kept whole and not compared. Extra columns are ignored.
    """
    if length < 2 * NAME_BYTES:
        raise ValueError(f"length must be at least {2 * NAME_BYTES}")
    told = repeated_ids(keyed_texts(docs, id_col, text_col), "doc_id", "text", "row")
    texts = _dealt(told)
    spans = _spans(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    found = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    # Rows that aren't compared are mapped apart, so that all passes still share one exchange of the others.
    # In a later copy, every run that fits occurs earlier.
    runs = F.octet_length("text") - length + 1
    copied = F.when((F.col("row") == COPY) & (runs > 0), F.array(F.struct(F.lit(0).alias("start"), runs.alias("stop"))))
    unnamed = told.filter((F.col("row") != FIRST) | F.col("doc_id").isNull()) \
        .select("doc_id", "text", copied.cast(found.schema["spans"].dataType).alias("spans"))
    left, whole = (map_arrow(x, _kept(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
                   for x in (found, unnamed))
    return left.union(whole)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier in runs of 100 bytes, and a digest of the rest."""
    left = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
