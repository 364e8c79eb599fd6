"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text's bytes in windows, forwards and backwards, and labels every
position; a document's probabilities are the means over all its positions. It is trained
in NumPy by backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.llm.hashing import text_bytes
from sparselogit.llm.tables import keyed_texts, map_arrow, slices
from sparselogit.sources.tables import read_table

UNDETERMINED = "und"
# A text is read in windows of this many bytes.
WINDOW = 128
HIDDEN = 8
# The sample: about this many documents per language and passages per document.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES, PASSAGE = 400, 4, 64


def _soft(x):
    return x / (1 + np.abs(x))


class Direction:
    """A gated recurrent layer that reads windows in one direction. Arrays are
    features x windows; each gate has HIDDEN rows, in the order reset, update, new."""

    def __init__(self, rng, labels: int):
        scale = HIDDEN ** -0.5
        self.weights = {
            "bytes": rng.normal(0, 0.5, (3 * HIDDEN, 256)).astype(np.float32),
            "state": rng.normal(0, scale, (3 * HIDDEN, HIDDEN)).astype(np.float32),
            "out": rng.normal(0, scale, (labels, HIDDEN)).astype(np.float32)}

    def steps(self, windows: np.ndarray):
        """Yield everything that a step computes, one step per row of `windows`."""
        h, u = HIDDEN, self.weights["state"]
        table = np.ascontiguousarray(self.weights["bytes"])
        state = np.zeros((h, windows.shape[1]), np.float32)
        for column in windows:
            seen, carried = table[:, column], u @ state
            gates = 0.5 + 0.5 * _soft(seen[:2 * h] + carried[:2 * h])
            reset, update = gates[:h], gates[h:]
            new = _soft(seen[2 * h:] + reset * carried[2 * h:])
            before, state = state, new + update * (state - new)
            yield before, carried, reset, update, new, state

    def gradients(self, windows, kept, errors) -> dict:
        """Gradients given the errors at every position's label scores."""
        h, u, out = HIDDEN, self.weights["state"], self.weights["out"]
        total = {k: np.zeros_like(v) for k, v in self.weights.items()}
        at_inputs = np.empty((len(windows), 3 * h, windows.shape[1]), np.float32)
        back = np.zeros((h, windows.shape[1]), np.float32)
        for t in range(len(windows) - 1, -1, -1):
            before, carried, reset, update, new, state = kept[t]
            total["out"] += errors[t] @ state.T
            back = back + out.T @ errors[t]
            d_new = back * (1 - update) * (1 - np.abs(new)) ** 2
            d_update = back * (before - new) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
            d_reset = d_new * carried[2 * h:] * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            at_inputs[t] = np.concatenate([d_reset, d_update, d_new])
            at_state = np.concatenate([d_reset, d_update, d_new * reset])
            total["state"] += at_state @ before.T
            back = back * update + u.T @ at_state
        flat, symbols = at_inputs.transpose(1, 0, 2).reshape(3 * h, -1), windows.reshape(-1)
        total["bytes"] = np.stack([np.bincount(symbols, row, 256) for row in flat]).astype(np.float32)
        return total


class ByteTagger:
    """Labels every byte of its windows from what precedes and follows it."""

    def __init__(self, labels: list[str], seed: int = 9):
        rng = np.random.default_rng(seed)
        self.labels, self.bias = labels, np.zeros((len(labels), 1), np.float32)
        self.forward, self.backward = Direction(rng, len(labels)), Direction(rng, len(labels))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Positions x labels x windows."""
        scores = np.empty((len(windows), len(self.labels), windows.shape[1]), np.float32)
        for t, step in enumerate(self.forward.steps(windows)):
            scores[t] = self.forward.weights["out"] @ step[-1] + self.bias
        for t, step in enumerate(self.backward.steps(windows[::-1])):
            scores[-1 - t] += self.backward.weights["out"] @ step[-1]
        return _softmax(scores)

    def train(self, windows: np.ndarray, targets: np.ndarray, steps: int = 250, batch: int = 192,
              rate: float = 0.02, seed: int = 9) -> None:
        """Adam on the cross-entropy of every position, batches balanced over the labels."""
        rng = np.random.default_rng(seed)
        members = [np.flatnonzero(targets == k) for k in range(len(self.labels))]
        layers = (self.forward, self.backward)
        held = {(i, k): [np.zeros_like(v), np.zeros_like(v)] for i, x in enumerate(layers) for k, v in x.weights.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(m, max(1, batch // len(members))) for m in members])
            part = np.ascontiguousarray(windows[rows].T)
            kept = list(self.forward.steps(part)), list(self.backward.steps(part[::-1]))
            scores = np.stack([self.forward.weights["out"] @ a[-1] + self.backward.weights["out"] @ b[-1] + self.bias
                               for a, b in zip(kept[0], reversed(kept[1]))])
            errors = _softmax(scores)
            errors[:, targets[rows], np.arange(len(rows))] -= 1
            errors /= part.size
            self.bias -= rate * errors.sum(axis=(0, 2))[:, None]
            for i, (layer, data, order) in enumerate(((self.forward, part, errors), (self.backward, part[::-1], errors[::-1]))):
                for name, slope in layer.gradients(data, kept[i], order).items():
                    mean, square = held[i, name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                    layer.weights[name] -= size * mean / (np.sqrt(square) + 1e-8)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def window_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes as windows x WINDOW, each window's text and its number of bytes.
    A text's last window is filled up with spaces."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.full((len(owner), WINDOW), 32, np.uint8)
    text = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(data)) - bounds[text]
    rows.reshape(-1)[(np.cumsum(counts) - counts)[text] * WINDOW + within] = data
    return rows, owner, np.minimum(sizes[owner] - place * WINDOW, WINDOW)


def document_probabilities(tagger: ByteTagger, texts: pa.Array) -> np.ndarray:
    """Texts x labels: means over all of a text's positions; zeros for an empty one."""
    data, bounds = text_bytes(texts)
    rows, owner, filled = window_rows(data, bounds)
    total = np.zeros((len(texts), len(tagger.labels)))
    for start in range(0, len(rows), 2048):
        part = slice(start, start + 2048)
        found = tagger.probabilities(np.ascontiguousarray(rows[part].T))
        found *= (np.arange(WINDOW)[:, None] < filled[part])[:, None, :]
        np.add.at(total, owner[part], found.sum(axis=0).T)
    return total / np.maximum(np.diff(bounds), 1)[:, None]


def fit_language_model(labelled: DataFrame, seed: int = 9) -> ByteTagger | None:
    """Train on `labelled` (doc_id, text, lang). None if no row has a language and text.

    About SAMPLE_DOCUMENTS documents per language are used, chosen by a hash of their
    id, and SAMPLE_PASSAGES short passages of each, so the Spark driver gets a few
    hundred kilobytes per language, whatever the table's size.
    """
    usable = labelled.filter("lang is not null and octet_length(text) > 0")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE_DOCUMENTS / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    places = F.array(*[F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text") - PASSAGE, F.lit(1))) + 1
                       for k in range(SAMPLE_PASSAGES)])
    passages = usable.filter(drawn < share).select("doc_id", "lang", F.explode(F.transform(
        places, lambda p: F.substr("text", p.cast("int"), F.lit(PASSAGE)))).alias("passage")) \
        .toPandas().sort_values(["doc_id", "passage", "lang"])
    labels = sorted(counts)
    windows = np.full((len(passages), PASSAGE), 32, np.uint8)
    for row, passage in zip(windows, passages["passage"]):
        data = np.frombuffer(passage.encode()[:PASSAGE], np.uint8)
        row[:len(data)] = data
    tagger = ByteTagger([x for x in labels if x in set(passages["lang"])], seed)
    tagger.train(windows, passages["lang"].map({x: i for i, x in enumerate(tagger.labels)}).to_numpy(), seed=seed)
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (its probability) for every row of `docs`.

    Whole texts are read. A null text or one without a letter, or any text if there is
    no model, is `und` with score 0. Extra columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = document_probabilities(tagger, part.column("text"))
                best = found.argmax(axis=1)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "lettered": part.column("lettered"),
                    "lang": pa.array([tagger.labels[k] for k in best], pa.string()),
                    "score": pa.array(np.clip(found[np.arange(len(best)), best], 0, 1))})

    texts = keyed_texts(docs, id_col, text_col).withColumn(
        "lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if tagger is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = map_arrow(texts, run, "doc_id long, lettered boolean, lang string, score double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id="doc_id"):
    """One document in three, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    tagger = fit_language_model(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    return identify_languages(docs, tagger).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
