"""Document fingerprints that can be merged and compared at very unequal sizes.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range, so it grows with the text, the fingerprint of several texts together is the
union of theirs, and shares of kept hashes estimate similarity and containment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselogit.llm.hashing import shingle_sets
from sparselogit.llm.tables import map_arrow, slices

SHINGLE_WORDS = 5
# One hash in 2 is kept, so that texts of a few words have some too. The upper 44 bits
# of its 64 are written.
FRACTION = 2
DIGITS = 11
LIMIT = f"{(1 << 44) // FRACTION:0{DIGITS}x}"


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """A fingerprint for each text: kept hashes in increasing order, comma-joined.

    A text none of whose hashes is below the threshold keeps its smallest one, so
    only texts without words have an empty fingerprint.
    """
    hashes, bounds = shingle_sets(texts, SHINGLE_WORDS)
    keep = hashes < np.uint64((1 << 64) // FRACTION)
    keep[bounds[:-1][np.diff(bounds) > 0]] = True  # each text's smallest
    digits = pa.array(hashes[keep].astype(">u8").tobytes().hex(",", 8).split(",") if len(hashes) else [], pa.string())
    kept_bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    kept = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), pc.utf8_slice_codeunits(digits, 0, DIGITS))
    return pc.binary_join(kept, ",")


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`docs` with a fingerprint column for each text column: {text column: new name}.

    The new names must be free. Null and blank texts have an empty fingerprint, equal
    texts have equal ones, and all other columns stay as they are.
    """
    clash = {c.lower() for c in docs.columns} & {c.lower() for c in columns.values()}
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist already")

    def run(batches):
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                made = {new: text_fingerprints(part.column(old)) for old, new in columns.items()}
                yield pa.record_batch([*part.columns, *made.values()], [*part.schema.names, *made])

    new = docs.select("*", *[F.lit("").alias(c) for c in columns.values()]).schema
    return map_arrow(docs, run, new)


def _hashes(fingerprint: str | Column) -> Column:
    return F.filter(F.split(fingerprint, ","), lambda x: x != "")


def merged(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of two texts together."""
    both = F.array_sort(F.array_union(_hashes(a), _hashes(b)))
    low = F.filter(both, lambda x: x < LIMIT)
    return F.array_join(F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1)), ",")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two texts; 1 if both have no words."""
    union = F.size(F.array_union(_hashes(a), _hashes(b)))
    shared = F.size(F.array_intersect(_hashes(a), _hashes(b)))
    # An empty union counts as one shared hash. Without a condition, Spark splits each fingerprint only once.
    return (shared + (union == 0).cast("int")) / F.greatest(union, F.lit(1))


def containment(part: str | Column, whole: str | Column) -> Column:
    """Estimated share of the first text's shingles that the second one has too.

    Null if that can't be told: the first text has no hash below the threshold, and the
    one it keeps instead may be among those that the second text's fingerprint drops.
    """
    size = F.size(_hashes(part))
    shared = F.size(F.array_intersect(_hashes(part), _hashes(whole)))
    unknown = (shared == 0) & (F.element_at(_hashes(part), 1) >= LIMIT)
    return F.when(size == 0, 1.0).when(~unknown, shared / size)
