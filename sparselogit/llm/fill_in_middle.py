"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut into prefix, middle and suffix at two of its units (words of A-Z, or
single other characters), and the middle goes last, behind marks. Cuts are found with a
Fenwick tree over fixed blocks of bytes: it sums units and code points, a descent by
binary lifting finds the block of each cut, and only that block is searched further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.hashing import text_bytes
from sparselogit.llm.tables import keyed_texts, map_arrow, slices
from sparselogit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 256
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True


class UnitTree:
    """Counts of units and code points over the bytes of many texts in a row."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        letter = _IS_LETTER[data]
        point = (data & 0xC0) != 0x80
        starts = point.copy()
        starts[1:] &= ~(letter[1:] & letter[:-1])
        starts[bounds[bounds < len(data)]] = True
        blocks = -(-len(data) // BLOCK_BYTES)
        self.size = len(data)
        self._marks = np.zeros((2, blocks + 1, BLOCK_BYTES), bool)  # the last block is empty
        self._marks.reshape(2, -1)[:, :len(data)] = starts, point
        self._sums = np.zeros((2, blocks + 1), np.int64)
        self._sums[:, 1:] = self._marks[:, :-1].sum(axis=2)
        step = 1
        while 2 * step <= blocks:
            at = np.arange(2 * step, blocks + 1, 2 * step)
            self._sums[:, at] += self._sums[:, at - step]
            step *= 2
        self._widest = step

    def before(self, places: np.ndarray) -> np.ndarray:
        """Units and code points that start before each byte: two rows of counts."""
        block, inside = np.divmod(places, BLOCK_BYTES)
        found = (self._marks[:, block] & (np.arange(BLOCK_BYTES) < inside[:, None])).sum(axis=2)
        while block.any():
            found += self._sums[:, block]  # entry 0 is 0
            block = block & (block - 1)
        return found

    def find(self, units: np.ndarray) -> np.ndarray:
        """The byte at which each unit starts, counted from 0; the end for the one after the last."""
        block, left = np.zeros(len(units), np.int64), units.astype(np.int64)
        step = self._widest
        while step:
            after = np.minimum(block + step, self._sums.shape[1] - 1)
            fits = (block + step == after) & (self._sums[0, after] <= left)
            left -= np.where(fits, self._sums[0, after], 0)
            block = np.where(fits, after, block)
            step //= 2
        inside = (np.cumsum(self._marks[0, block], axis=1) > left[:, None]).argmax(axis=1)
        return np.minimum(block * BLOCK_BYTES + inside, self.size)


def _rearrange(batches):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for part in (x for batch in batches for x in slices(batch, "text")):
        data, bounds = text_bytes(part.column("text"))
        tree = UnitTree(data, bounds)
        units, points = tree.before(bounds)
        n = np.diff(units)
        first, second = (part.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b"))
        cuts = np.stack([tree.find(units[:-1] + cut) for cut in (np.minimum(first, second), np.maximum(first, second))])
        # A cut after the last unit is the text's end, whatever follows there.
        cuts = np.minimum(cuts, bounds[1:])
        left, right = (tree.before(cut)[1] for cut in cuts)
        raw, forms, made = data.tobytes(), part.column("form").to_pylist(), []
        for i, (start, a, b, end) in enumerate(zip(bounds[:-1].tolist(), *cuts.tolist(), bounds[1:].tolist())):
            text = raw[start:end]
            if not text or any(m in text for m in marks):
                forms[i] = "plain"
            prefix, middle, suffix = raw[start:a], raw[a:b], raw[b:end]
            if forms[i] == "psm":
                text = b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle])
            elif forms[i] == "spm":
                text = b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle])
            made.append(text)
        plain = np.array(forms) == "plain"
        yield pa.record_batch({
            "doc_id": part.column("doc_id"), "n_units": pa.array(n), "form": pa.array(forms, pa.string()),
            "prefix_chars": pa.array(left - points[:-1], mask=plain), "middle_chars": pa.array(right - left, mask=plain),
            "output": pa.array(made, pa.string())})


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, n_units, form, prefix_chars, middle_chars and output for every row of `docs`.

    Cuts and form depend on `seed` and the id alone, so reruns agree and rows that repeat
    an id are treated alike; a row without an id counts as one with an empty id. The form
    is "psm" (prefix, suffix, middle), "spm" (suffix first, for `suffix_first_percent` of
    the rearranged texts) or "plain": `plain_percent` of all texts, empty and null ones
    (output: empty) and those that hold one of the marks stay as they are, with null
    lengths. Extra columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")

    form = F.when(draw(2) % 100 >= 100 - plain_percent, "plain") \
        .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = keyed_texts(docs, id_col, text_col).withColumn("digest", digest).select(
        "doc_id", "text", draw(0).alias("cut_a"), draw(1).alias("cut_b"), form.alias("form"))
    return map_arrow(drawn, _rearrange, "doc_id long, n_units long, form string, prefix_chars long, "
                                        "middle_chars long, output string")


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The text from which `fill_in_middle` made an output. Each mark stands there once."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    prefix_end, suffix_end = F.when(form == "psm", SUFFIX).otherwise(MIDDLE), \
        F.when(form == "psm", MIDDLE).otherwise(PREFIX)

    def between(mark: str, end: Column) -> Column:
        return F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), end, F.lit(1))

    return F.when(form == "plain", output).otherwise(F.concat(
        between(PREFIX, prefix_end), F.split_part(output, F.lit(MIDDLE), F.lit(2)), between(SUFFIX, suffix_end)))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of the output and of the text read back from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form").cast("binary"), 256).alias("restored_sha256"))
