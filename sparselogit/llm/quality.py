"""Document quality by a regularised quadratic discriminant over text statistics.

Each class has its own mean and covariance of a document's transformed statistics. The
covariances are shrunk towards their diagonals, and a document's score is the logistic
of the difference between the two classes' log densities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.hashing import distinct_sets, text_bytes, word_hashes
from sparselogit.llm.language_id import held_out
from sparselogit.llm.tables import keyed_texts, map_arrow, slices, store
from sparselogit.sources.tables import read_table

STATISTICS = ("capitals", "stops", "symbols", "digits", "spaces", "lines", "word_size", "distinct", "repeats")
# Every text is measured together with this much plain prose, so that the shares of a
# short text, which vary by chance, stay near those of good ones.
PRIOR_BYTES, PRIOR_WORDS = 120, 20
# Shares of prose: capitals, stops, symbols, digits, spaces, line ends.
PROSE_SHARES = np.array([0.02, 0.025, 0.0, 0.0, 0.16, 0.003])

# Kinds of bytes: 0 small letters and parts of non-ASCII characters, 1 capitals, 2 stops,
# 3 other symbols, 4 digits, 5 spaces, 6 line ends.
_KIND = np.zeros(256, np.int64)
_KIND[33:127] = 3
_KIND[97:123] = 0
_KIND[65:91] = 1
_KIND[[ord(c) for c in ".,;:?'\""]] = 2
_KIND[48:58] = 4
_KIND[:33] = 5
_KIND[10] = 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Texts x statistics; an empty or null text counts as plain prose."""
    data, bounds = text_bytes(texts)
    n, sizes = len(texts), np.diff(bounds)
    owner = np.repeat(np.arange(n) * 7, sizes)
    kinds = np.bincount(owner + _KIND[data], minlength=7 * n).reshape(n, 7)
    words, word_bounds = word_hashes(data, bounds)
    counts = np.diff(word_bounds)
    distinct = np.diff(distinct_sets(words, word_bounds)[1])
    same = np.zeros(len(words) + 1, np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1])
    # A text's first word has no word before it.
    repeats = same[word_bounds[1:]] - same[np.minimum(word_bounds[:-1] + 1, word_bounds[1:])]
    inked = sizes - kinds[:, 5] - kinds[:, 6]
    shares = (kinds[:, 1:] + PRIOR_BYTES * PROSE_SHARES) / (sizes + PRIOR_BYTES)[:, None]
    measured = counts + PRIOR_WORDS
    return np.column_stack([
        np.sqrt(shares), np.log((inked + 6.0 * PRIOR_WORDS) / measured),
        (distinct + 0.85 * PRIOR_WORDS) / measured, np.sqrt(repeats / measured)])


class QuadraticDiscriminant:
    """Scores from two classes' moments: counts, sums and sums of products."""

    def __init__(self, moments: dict, shrinkage: float = 0.1, floor: float = 0.02):
        d = len(STATISTICS)
        total = sum(m[0] for m in moments.values())
        pooled = sum(m[2] for m in moments.values()) / total - np.outer(*[sum(m[1] for m in moments.values()) / total] * 2)
        self.classes = {}
        for label, (n, sums, products) in moments.items():
            mean = sums / n
            cov = products / n - np.outer(mean, mean)
            cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + floor * np.diag(pooled) + 1e-6)
            factor = np.linalg.cholesky(cov)
            # The inverse factor turns each distance into one product.
            self.classes[label] = (mean, np.linalg.solve(factor, np.eye(d)),
                                   np.log(n / total) - np.log(np.diag(factor)).sum())

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        if len(self.classes) < 2:
            return np.full(len(statistics), float(1 in self.classes))
        log = {k: c - 0.5 * (((statistics - mean) @ inverse.T) ** 2).sum(axis=1)
               for k, (mean, inverse, c) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def _statistics(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            found = text_statistics(part.column("text"))
            ends = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "statistics": pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1)))})


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and its array of STATISTICS, computed once and stored."""
    return store(map_arrow(keyed_texts(docs, id_col, text_col), _statistics,
                           "doc_id long, statistics array<double>"), "text-statistics")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on all rows of `labels` (doc_id, quality 0 or 1) that have statistics.

    Other and null labels are ignored. Without any labelled document every text is
    taken as good; with one class only, every text belongs to it.
    """
    def moments(batches):
        total = {}
        for batch in batches:
            quality = batch.column("quality").to_numpy()
            x = batch.column("statistics").flatten().to_numpy().reshape(len(quality), -1)
            for k in np.unique(quality).tolist():
                y = x[quality == k]
                total[k] = total.get(k, 0) + np.concatenate([[len(y)], y.sum(axis=0), (y.T @ y).reshape(-1)])
        if total:
            yield pa.record_batch({"quality": pa.array([k for k in total for _ in total[k]], pa.int32()),
                                   "place": pa.array([i for k in total for i in range(len(total[k]))], pa.int32()),
                                   "value": pa.array(np.concatenate(list(total.values())))})

    labelled = statistics.join(labels.filter("quality in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")), "doc_id")
    sums = map_arrow(labelled.select("quality", "statistics"), moments, "quality int, place int, value double") \
        .groupBy("quality", "place").agg(F.sum("value").alias("value")).orderBy("quality", "place").toPandas()
    d, found = len(STATISTICS), {}
    for label, rows in sums.groupby("quality"):
        v = rows["value"].to_numpy()
        found[int(label)] = (v[0], v[1:d + 1], v[d + 1:].reshape(d, d))
    return QuadraticDiscriminant(found or {1: (1.0, np.zeros(d), np.zeros((d, d)))})


def score_quality(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= 0.5) for every row."""
    def run(batches):
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.scores(x))})

    return map_arrow(statistics, run, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: QuadraticDiscriminant, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores 0.5 or more, unchanged."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                scores = model.scores(text_statistics(part.column(text_col)))
                yield part.filter(pa.array(scores >= 0.5))

    return map_arrow(docs, run, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents that aren't held out."""
    return labels.filter(~held_out())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that aren't held out."""
    statistics = document_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality(statistics, training_labels(read_table(spark, data_dir, "labels")))
    return score_quality(statistics, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
