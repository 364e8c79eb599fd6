"""Vectorised hashes of words, word shingles and byte windows over Arrow text columns.

All functions work on the UTF-8 bytes of many texts at once. `bounds` holds the
offset of every text's first byte and, last, the end of the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACES = [32, 9, 10, 11, 12, 13]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
# Words are compared with A-Z in lower case; white space adds nothing.
_WORD_VALUE = _BYTE_VALUE.copy()
_WORD_VALUE[65:91] = _BYTE_VALUE[97:123]
_WORD_VALUE[_SPACES] = 0

_POWERS = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1), modulo 2^64; kept for slices of the usual size."""
    kept = _POWERS[base]
    if len(kept) < n:
        grown = np.full(max(n, 1 << 20), base, np.uint64)
        grown[0] = 1
        kept = np.multiply.accumulate(grown)
        if len(kept) <= 1 << 22:
            _POWERS[base] = kept
    return kept[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and their bounds; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8, bounds[-1] - bounds[0], bounds[0]), bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word (a run without white space) and each text's bounds among them."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[bounds < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    values = _WORD_VALUE[data]
    values *= _powers(_BASE, len(data))
    sums = np.add.reduceat(values, starts)
    sums *= _powers(_BASE_INVERSE, len(data))[starts]
    return mix(sums), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per run of `width` words and each text's bounds among them.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = np.diff(bounds)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    n = len(words)
    factors = mix(np.arange(100, 100 + width, dtype=np.uint64)) | np.uint64(1)
    sums = words * factors[0]
    for j in range(1, width):
        sums[: n - j] += words[j:] * factors[j]
    ends = np.repeat(bounds[1:], counts)
    take = np.arange(n) + width <= ends
    for count in range(1, width):
        at = bounds[:-1][counts == count]
        if len(at):
            sums[at] = np.uint64(count)
            for j in range(count):
                sums[at] += words[at + j] * factors[j]
            take[at] = True
    return mix(sums[take]), np.concatenate([[0], np.cumsum(take)])[bounds]


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in increasing order, with their new bounds."""
    hashes = hashes.copy()
    edges = bounds.tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[bounds < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's set of distinct word shingles as sorted hashes, with bounds."""
    return distinct_sets(*shingle_hashes(*word_hashes(*text_bytes(texts)), width))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` bytes that start at each position (as many as fit)."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _powers(_BASE_INVERSE, n))


def sliding(combine, values: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over every run of `width` values, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
