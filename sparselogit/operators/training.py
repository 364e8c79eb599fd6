"""Distributed training of L1-penalised logistic regression.

Objective, for labels y in {-1, +1} and rows x (the constant first):

    f(b) = sum_i ln(1 + exp(-y_i x_i.b)) + lam * sum_j |b_j|

The loss is a sum and the intercept is penalised like every other coefficient.

Each iteration makes one pass over the rows to aggregate the loss, the
gradient g_j = sum_i x_ij r_i (r_i = (y_i + 1)/2 - p_i) and the curvature
H_jk = sum_i w_i x_ij x_ik (w_i = p_i (1 - p_i)) of the features that can
move.  One task per model turns these sums into a direction, and only vectors
of length d reach the Spark driver:

* ``sweeps=1`` -- one soft-thresholded coordinate sweep per feature block
  (block = feature_id mod n_blocks, ascending within a block, blocks
  independent), the classic distributed block step.  Each block has a small
  curvature matrix of its own;
* ``sweeps=None`` (default) -- the same sweep followed by further coordinate
  sweeps until the L1-penalised quadratic model is minimised: a proximal
  Newton step, which reaches the exact minimiser in a handful of iterations
  even on unscaled, correlated features.  Only active features take part: those
  with a coefficient and those whose gradient exceeds the penalty.  The gradient
  of all others is checked in every pass, and no d x d matrix is ever built.

A second pass evaluates f along the direction on a grid of 21 steps; the best
one is halved until the Armijo rule holds (a third pass only when halving is
needed).  Training stops when the relative objective change is below ``tol``
or after ``max_iter`` iterations.

Several models can be trained at once: a row names the model it trains in
``model_key``, or several of them in the array ``model_keys``.  A path of
penalties, cross-validation folds or one model per clinic then cost the passes
of one model, and each row is stored once.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselogit.session import ship_package
from sparselogit.sources.versions import numbered_folders

# Candidate steps of the line search: 0.01, then 0.05, 0.10, ..., 1.00.
STEP_GRID = [0.01] + [round(0.05 * i, 2) for i in range(1, 21)]
ARMIJO_SIGMA = 0.01
BACKTRACK_FACTOR = 0.5
MAX_BACKTRACKS = 30
# Coefficients with an absolute value above this count as selected.
SELECTED_EPS = 1e-6


# ---------------------------------------------------------------------------
# Row layouts
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Layout:
    """How feature vectors are stored in the training rows.

    dense:  ``features`` array<double> of length d.
    sparse: ``indices`` array<int> and ``values`` array<double>; absent = 0.
    """

    d: int
    sparse: bool = False

    @property
    def columns(self) -> list[str]:
        return ["indices", "values"] if self.sparse else ["features"]


class DenseRows:
    """Feature vectors stored in full."""

    def __init__(self, X: np.ndarray):
        self.X, self.n = X, len(X)

    def take(self, at: np.ndarray) -> DenseRows:
        return DenseRows(self.X[at])

    def margins(self, beta: np.ndarray) -> np.ndarray:
        return self.X @ beta

    def sums(self, r: np.ndarray) -> np.ndarray:
        return self.X.T @ r

    def columns(self, features: np.ndarray, rows: slice) -> np.ndarray:
        return self.X[rows] if len(features) == self.X.shape[1] else self.X[rows][:, features]


class SparseRows:
    """Feature vectors as the ids and values of their cells; ``bounds`` separates the rows."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, bounds: np.ndarray, d: int):
        self.ids, self.values, self.bounds, self.d = ids, values, bounds, d
        self.n = len(bounds) - 1
        self.row = np.repeat(np.arange(self.n), np.diff(bounds))

    def take(self, at: np.ndarray) -> SparseRows:
        sizes = np.diff(self.bounds)[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        cells = np.arange(bounds[-1]) + np.repeat(self.bounds[at] - bounds[:-1], sizes)
        return SparseRows(self.ids[cells], self.values[cells], bounds, self.d)

    def margins(self, beta: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * beta[self.ids], self.n)

    def sums(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.ids, self.values * r[self.row], self.d)

    def columns(self, features: np.ndarray, rows: slice) -> np.ndarray:
        start, stop, _ = rows.indices(self.n)
        cells = slice(self.bounds[start], self.bounds[stop])
        place = np.full(self.d, -1)
        place[features] = np.arange(len(features))
        column = place[self.ids[cells]]
        seen = column >= 0
        X = np.zeros((stop - start, len(features)))
        np.add.at(X, (self.row[cells][seen] - start, column[seen]), self.values[cells][seen])
        return X


def feature_rows(batch, layout: Layout) -> DenseRows | SparseRows:
    """The feature vectors of one Arrow batch."""
    if not layout.sparse:
        col = batch.column(batch.schema.get_field_index("features"))
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
        return DenseRows(flat.reshape(batch.num_rows, layout.d))
    ids, values = (batch.column(batch.schema.get_field_index(c)) for c in layout.columns)
    bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    return SparseRows(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                      values.flatten().to_numpy(zero_copy_only=False).astype(float), bounds.astype(np.int64), layout.d)


# Numbers of a dense slice from which curvature is summed.
SLICE_CELLS = 4_000_000


def _curvature(X: DenseRows | SparseRows, w: np.ndarray, features: np.ndarray) -> np.ndarray:
    """sum_i w_i x_ij x_ik over the given features."""
    step = max(1, SLICE_CELLS // max(1, len(features)))
    H = np.zeros((len(features), len(features)))
    for start in range(0, X.n, step):
        C = X.columns(features, slice(start, start + step))
        H += (C * w[start:start + step, None]).T @ C
    return H


def softplus_np(t: np.ndarray) -> np.ndarray:
    return np.maximum(t, 0.0) + np.log1p(np.exp(-np.abs(t)))


# Factors between 1 and 2 that are multiplied before their logarithm is taken; 2 ** 512 is far from overflowing.
FACTORS = 512


def softplus_sums(m: np.ndarray, t: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """sum_i softplus(m_i + a t_i) for every step a, with one logarithm for 512 rows."""
    spare = -len(m) % FACTORS
    m = np.concatenate([m, np.full(spare, -np.inf)]).reshape(FACTORS, -1)
    t = np.concatenate([t, np.zeros(spare)]).reshape(FACTORS, -1)
    sums = np.zeros(len(steps))
    for k, a in enumerate(steps):
        x = m + a * t
        sums[k] = np.maximum(x, 0.0).sum() + np.log((1.0 + np.exp(-np.abs(x))).prod(axis=0)).sum()
    return sums


def sigmoid_np(m: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(m))
    return np.where(m >= 0, 1.0 / (1.0 + e), e / (1.0 + e))


def _row_models(rows: DataFrame) -> Column:
    """The models a row trains: column ``model_keys``, or the single ``model_key``."""
    if "model_keys" in rows.columns:
        return F.col("model_keys").cast("array<long>")
    return F.array(F.col("model_key").cast("long"))


def _rows_by_model(batch) -> list[tuple[int, np.ndarray]]:
    """(model, row numbers) for every model that rows of an Arrow batch train."""
    keys = batch.column(batch.schema.get_field_index("model_keys"))
    flat = keys.flatten().to_numpy(zero_copy_only=False)
    if flat.size == 0:
        return []
    row_numbers = np.repeat(np.arange(batch.num_rows), keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    order = np.argsort(flat, kind="stable")
    models, starts = np.unique(flat[order], return_index=True)
    return list(zip(models.tolist(), np.split(row_numbers[order], starts[1:])))


# ---------------------------------------------------------------------------
# Rows in blocks
# ---------------------------------------------------------------------------

def in_blocks(rows: DataFrame, layout: Layout) -> DataFrame:
    """Training rows as Arrow blocks, which a pass reads without converting them row by row.

    Column ``block`` holds some thousand rows, ``models`` the models that they train and
    ``other_labels`` their labels other than -1 and +1."""
    def run(batches):
        for batch in batches:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema) as stream:
                stream.write_batch(batch)
            keys, labels = (batch.column(batch.schema.get_field_index(c)) for c in ("model_keys", "label"))
            yield pa.record_batch({
                "block": pa.array([out.getvalue().to_pybytes()], pa.binary()),
                "models": pa.array([keys.flatten().unique().to_pylist()], pa.list_(pa.int64())),
                "other_labels": pa.array([[repr(y) for y in labels.unique().to_pylist() if y not in (-1, 1)]],
                                         pa.list_(pa.string()))})

    ship_package(rows.sparkSession)
    return rows.select(_row_models(rows).alias("model_keys"), "label", *layout.columns).mapInArrow(
        run, "block binary, models array<long>, other_labels array<string>")


def _unpacked(block: bytes | pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(block).read_next_batch()


def _labels(batch) -> np.ndarray:
    return batch.column(batch.schema.get_field_index("label")).to_numpy(zero_copy_only=False).astype(float)


# ---------------------------------------------------------------------------
# Sums over rows, per model
# ---------------------------------------------------------------------------

# A task hands its partial sums on when it holds this many numbers, so its
# memory does not grow with the number of models.
BUFFERED_SUMS = 4_000_000


def sum_by_model(rows: DataFrame, layout: Layout, models: Collection[int],
                  statistics: Callable[[int, DenseRows | SparseRows, np.ndarray], np.ndarray]) -> DataFrame:
    """(model_key, sid, v): the vector ``statistics(model, X, y)`` summed over each
    model's rows, one output row per vector element.  Tasks sum their own rows
    with NumPy; only those partial sums are shuffled.  ``rows`` may be ``in_blocks``."""
    ship_package(rows.sparkSession)
    wanted, blocks = frozenset(models), "block" in rows.columns

    def emit(acc):
        for k, vec in acc.items():
            yield pa.RecordBatch.from_pydict({
                "model_key": pa.array(np.full(len(vec), k, dtype=np.int64)),
                "sid": pa.array(np.arange(len(vec), dtype=np.int64)),
                "v": pa.array(vec)})

    def kernel(batches):
        acc: dict[int, np.ndarray] = {}
        held = 0
        for batch in (_unpacked(x.as_buffer()) for b in batches for x in b.column(0)) if blocks else batches:
            groups = [(k, at) for k, at in _rows_by_model(batch) if k in wanted]
            if not groups:
                continue
            X = feature_rows(batch, layout)
            y = _labels(batch)
            for k, at in groups:
                vec = statistics(k, X.take(at), y[at])
                if k in acc:
                    acc[k] += vec
                else:
                    acc[k] = vec
                    held += len(vec)
                if held > BUFFERED_SUMS:
                    yield from emit(acc)
                    acc, held = {}, 0
        yield from emit(acc)

    sub = rows.select("block") if blocks else rows.select(
        _row_models(rows).alias("model_keys"), "label", *layout.columns)
    return (sub.mapInArrow(kernel, "model_key long, sid long, v double")
            .groupBy("model_key", "sid").agg(F.sum("v").alias("v")))


# ---------------------------------------------------------------------------
# Pass 1: loss, gradient, curvature and the direction they give
# ---------------------------------------------------------------------------

@dataclass
class Stats:
    n: int
    loss: float
    g: np.ndarray
    H: np.ndarray


@dataclass
class Direction:
    n: int
    loss: float
    g: np.ndarray
    delta: np.ndarray
    settled: bool


def _statistics_sums(rows: DataFrame, layout: Layout, betas: dict[int, np.ndarray],
                     groups: dict[int, list[np.ndarray]]) -> DataFrame:
    """Per model: row count, loss, gradient, and the curvature within each group of features."""
    coef = {int(k): np.asarray(v, dtype=float) for k, v in betas.items()}
    return sum_by_model(rows, layout, coef, lambda k, X, y: _statistics(X, y, X.margins(coef[k]), groups[k]))


def _statistics(X: DenseRows | SparseRows, y: np.ndarray, margins: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    p = sigmoid_np(margins)
    w = p * (1.0 - p)
    if len(groups) > 1 and isinstance(X, DenseRows) and X.X.shape[1] <= ALWAYS_ACTIVE:
        # One product of all features takes less time than one for each group.
        whole = _curvature(X, w, np.arange(X.X.shape[1]))
        curvature = [whole[np.ix_(own, own)][np.triu_indices(len(own))] for own in groups]
    else:
        curvature = [_curvature(X, w, own)[np.triu_indices(len(own))] for own in groups]
    return np.concatenate(([float(len(y)), softplus_np(-y * margins).sum()], X.sums((y + 1.0) / 2.0 - p), *curvature))


def _unpack_sums(sid: np.ndarray, v: np.ndarray, d: int,
                 groups: list[np.ndarray]) -> tuple[int, float, np.ndarray, list[np.ndarray]]:
    """One model's statistics from its summed (sid, v) pairs; absent sums are 0."""
    sizes = [len(own) * (len(own) + 1) // 2 for own in groups]
    flat = np.zeros(2 + d + sum(sizes))
    flat[sid] = v
    curvature, at = [], 2 + d
    for own, size in zip(groups, sizes):
        H = np.zeros((len(own), len(own)))
        H[np.triu_indices(len(own))] = flat[at:at + size]
        curvature.append(H + np.triu(H, 1).T)
        at += size
    return int(round(flat[0])), float(flat[1]), flat[2:2 + d].copy(), curvature


def compute_stats(rows: DataFrame, layout: Layout, betas: dict[int, np.ndarray]) -> dict[int, Stats]:
    """Loss, gradient g and full curvature H at the given beta of a few models, in one
    pass.  The curvature comes to the Spark driver; training itself uses
    ``find_directions``, which leaves it in the tasks."""
    whole = [np.arange(layout.d)]
    sums = _statistics_sums(rows, layout, betas, {int(k): whole for k in betas}).toPandas()
    parts = {int(k): (s["sid"].to_numpy(), s["v"].to_numpy()) for k, s in sums.groupby("model_key")}
    none = np.zeros(0, dtype=int)
    out = {}
    for k in betas:
        n, loss, g, (H,) = _unpack_sums(*parts.get(k, (none, none)), layout.d, whole)
        out[k] = Stats(n, loss, g, H)
    return out


def find_directions(rows: DataFrame, layout: Layout, betas: dict[int, np.ndarray], lam: dict[int, float],
                    n_blocks: int | dict[int, int] = 1, sweeps: int | None = None,
                    groups: dict[int, list[np.ndarray]] | None = None) -> dict[int, Direction]:
    """Each model's loss, gradient and descent direction at its beta.

    One pass sums the statistics; each model's direction is then solved in a
    task of its own, so many models are solved side by side and only vectors
    of length d per model reach the Spark driver.  Features move only within
    their group of ``groups``, which share a curvature matrix, and those in no group
    stay; by default, the groups are the feature blocks for one sweep and all
    features together for more."""
    d = layout.d
    coef = {int(k): np.asarray(v, dtype=float) for k, v in betas.items()}
    penalty = {int(k): float(lam[k]) for k in betas}
    blocks = _per_model(n_blocks, coef)
    if groups is None:
        groups = {k: [np.arange(b, d, blocks[k]) for b in range(min(blocks[k], d))] if sweeps == 1 else [np.arange(d)]
                  for k in coef}

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        k = int(part["model_key"].iloc[0])
        n, loss, g, curvature = _unpack_sums(part["sid"].to_numpy(), part["v"].to_numpy(), d, groups[k])
        delta, settled = np.zeros(d), True
        for own, H in zip(groups[k], curvature):
            delta[own], done = solve_direction(g[own], H, coef[k][own], penalty[k], blocks[k], sweeps, ids=own)
            settled &= done
        return pd.DataFrame({"model_key": [k], "n": [n], "loss": [loss], "g": [g], "delta": [delta], "settled": [settled]})

    sums = _statistics_sums(rows, layout, coef, groups)
    if sweeps == 1 and d <= ALWAYS_ACTIVE:
        # One sweep over a few features takes less time here than a task takes to start.
        solved = [row for _, part in sums.toPandas().groupby("model_key") for row in solve(part).to_dict("records")]
    else:
        solved = sums.groupBy("model_key").applyInPandas(
            solve, "model_key long, n long, loss double, g array<double>, delta array<double>, settled boolean").collect()
    out = {k: Direction(0, 0.0, np.zeros(d), np.zeros(d), True) for k in coef}
    for r in solved:
        out[r["model_key"]] = Direction(int(r["n"]), r["loss"], np.array(r["g"]), np.array(r["delta"]), bool(r["settled"]))
    return out


# All features of a model with no more than this many count as active: a first pass for
# the gradient alone would cost more than their curvature.
ALWAYS_ACTIVE = 64
# Features that join at once, and the most that share a curvature matrix.
JOINING = 256
GROUP_FEATURES = 1024


def active_groups(beta: np.ndarray, g: np.ndarray | None, lam: float) -> tuple[list[np.ndarray], bool]:
    """The features that can move, in groups, and whether others should move too.

    Active are all features with a coefficient and, from the largest gradient down, those
    without one whose gradient exceeds the penalty: as many as have a coefficient, and
    256 at least.  The others' turn comes in the next iterations."""
    if len(beta) <= ALWAYS_ACTIVE:
        return [np.arange(len(beta))], False
    if g is None:
        return [], True
    held = np.flatnonzero(beta)
    pull = np.where(beta == 0, np.abs(g), 0.0)
    able = np.flatnonzero(pull > lam)
    most = max(JOINING, len(held))
    joining = able[np.argsort(-pull[able], kind="stable")[:most]]
    active = np.sort(np.concatenate([held, joining]))
    parts = -(-len(active) // GROUP_FEATURES)
    return [active[i::parts] for i in range(parts)], len(able) > most


# ---------------------------------------------------------------------------
# Direction of one model
# ---------------------------------------------------------------------------

def _soft(u: float, lam: float) -> float:
    return math.copysign(max(abs(u) - lam, 0.0), u) if u != 0 else 0.0


def block_direction(g: np.ndarray, H: np.ndarray, beta: np.ndarray, lam: float,
                    n_blocks: int = 1, sweeps: int | None = 1) -> np.ndarray:
    """The direction of ``solve_direction`` alone."""
    return solve_direction(g, H, beta, lam, n_blocks, sweeps)[0]


def solve_direction(g: np.ndarray, H: np.ndarray, beta: np.ndarray, lam: float,
                    n_blocks: int = 1, sweeps: int | None = 1, inner_tol: float = 1e-12, max_sweeps: int = 5000,
                    ids: np.ndarray | None = None) -> tuple[np.ndarray, bool]:
    """Soft-thresholded coordinate direction for the penalised quadratic model,
    and whether the sweeps settled.

    First sweep: u_j = g_j + beta_j H_jj - sum H_jk delta_k over earlier k of the
    same block (block = j mod n_blocks; ``ids`` gives j if these are only some
    of the features), delta_j = S(u_j, lam)/H_jj - beta_j, and
    delta_j = 0 when H_jj = 0.  With ``sweeps=None`` further sweeps over the
    full curvature run until the direction stops changing.  A direction that
    has not settled after ``max_sweeps`` still lowers the objective, but the
    iteration that uses it does not count as converged.
    """
    d = len(beta)
    delta = np.zeros(d)
    diag = np.diag(H)
    block = (np.arange(d) if ids is None else ids) % n_blocks
    for j in range(d):
        if diag[j] <= 0:
            continue
        u = g[j] + beta[j] * diag[j] - H[j, :j] @ np.where(block[:j] == block[j], delta[:j], 0.0)
        delta[j] = _soft(u, lam) / diag[j] - beta[j]
    if sweeps == 1:
        return delta + 0.0, True
    limit = max_sweeps if sweeps is None else sweeps - 1
    hd = H @ delta
    scale = max(1.0, float(np.max(np.abs(beta))) if d else 1.0)
    everything = [j for j in range(d) if diag[j] > 0]

    def sweep(coords) -> float:
        biggest = 0.0
        for j in coords:
            old = delta[j]
            u = g[j] + beta[j] * diag[j] - (hd[j] - diag[j] * old)
            new = _soft(u, lam) / diag[j] - beta[j]
            if new != old:
                hd[:] += H[:, j] * (new - old)
                delta[j] = new
                biggest = max(biggest, abs(new - old))
        return biggest

    def height(step: np.ndarray) -> float:
        return float(-g @ step + step @ H @ step / 2 + lam * np.abs(beta + step).sum())

    def polish() -> bool:
        """Move to the model's minimum for the current signs.  Coefficients that would
        change sign on the way become 0, and the rest moves on.  True when the zero
        coordinates then satisfy their optimality conditions."""
        b = beta + delta
        b[diag <= 0] = 0.0
        while True:
            idx = np.flatnonzero(b)
            if not len(idx):
                return False
            inner = H[np.ix_(idx, idx)]
            try:
                sol = np.linalg.solve(inner, g[idx] + H[idx] @ beta - lam * np.sign(b[idx]))
            except np.linalg.LinAlgError:
                return False
            crossing = np.sign(sol) != np.sign(b[idx])
            if not crossing.any():
                b[idx] = sol
                break
            # Drop all crossing coefficients at once if that goes downhill, else only the first.
            bold = b.copy()
            bold[idx] = np.where(crossing, 0.0, sol)
            if height(bold - beta) >= height(b - beta):
                share = b[idx][crossing] / (b[idx][crossing] - sol[crossing])
                bold = b.copy()
                bold[idx] += float(share.min()) * (sol - b[idx])
                bold[idx[crossing][share == share.min()]] = 0.0
            b = bold
        delta[:] = b - beta
        hd[:] = H @ delta
        rest = (b == 0) & (diag > 0)
        return not np.any(np.abs(g[rest] - hd[rest]) > lam * (1 + 1e-9) + 1e-12)

    done = 0
    settled = sweeps is not None
    while done < limit:
        # Full sweep, then sweeps over the non-zero coordinates until they settle;
        # every few rounds try to finish exactly on the current non-zero set.
        change = sweep(everything)
        done += 1
        if change <= inner_tol * scale:
            settled = True
            break
        active = [j for j in everything if beta[j] + delta[j] != 0.0]
        inner = 0
        while done < limit and inner < 20:
            done += 1
            inner += 1
            if sweep(active) <= inner_tol * scale:
                break
        if polish():
            settled = True
            break
    return delta + 0.0, settled


def expected_decrease(g: np.ndarray, beta: np.ndarray, delta: np.ndarray, lam: float) -> float:
    """D = -g.delta + lam (|beta + delta|_1 - |beta|_1), with g minus the loss gradient."""
    return float(-g @ delta + lam * (np.abs(beta + delta).sum() - np.abs(beta).sum()))


# ---------------------------------------------------------------------------
# Pass 2: line search
# ---------------------------------------------------------------------------

def losses_along(rows: DataFrame, layout: Layout, models: dict[int, tuple[np.ndarray, np.ndarray]],
                 alphas: dict[int, list[float]]) -> dict[int, list[float]]:
    """sum_i softplus(-y_i (m_i + a t_i)) for each model's list of steps a, where
    m = x.beta and t = x.delta: one pass, partial sums per task."""
    vecs = {int(k): (np.asarray(b, float), np.asarray(dl, float)) for k, (b, dl) in models.items()}
    steps = {int(k): np.asarray(a, float) for k, a in alphas.items()}

    def statistics(k, X, y):
        m, t = X.margins(vecs[k][0]), X.margins(vecs[k][1])
        return softplus_sums(-y * m, -y * t, steps[k])

    out: dict[int, list[float]] = {k: [0.0] * len(a) for k, a in alphas.items()}
    for r in sum_by_model(rows, layout, vecs, statistics).collect():
        out[r["model_key"]][r["sid"]] = float(r["v"])
    return out


def optimality_gap(rows: DataFrame, layout: Layout, betas: dict[int, np.ndarray],
                   lam: dict[int, float], slopes: dict[int, float] | None = None) -> dict[int, float]:
    """How far each model's objective can be above the minimum, as a share of it.

    Shrunk until no gradient exceeds the penalty, the residuals give a lower bound of the
    minimum (its convex dual).  0 proves that the coefficients are optimal.  ``slopes``
    names a model's largest absolute gradient where ``rows`` hold only part of its features."""
    at = find_directions(rows, layout, betas, lam, groups={int(k): [] for k in betas})
    coef = {int(k): np.asarray(b, dtype=float) for k, b in betas.items()}
    steepest = {k: max(float(np.max(np.abs(at[k].g), initial=0.0)), (slopes or {}).get(k, 0.0)) for k in coef}
    shrink = {k: min(1.0, lam[k] / max(s, 1e-300)) for k, s in steepest.items()}

    def statistics(k, X, y):
        a = sigmoid_np(-y * X.margins(coef[k])) * shrink[k]
        return np.array([-(a * np.log(np.maximum(a, 1e-300)) + (1 - a) * np.log1p(-np.minimum(a, 1 - 1e-16))).sum()])

    bound = {r["model_key"]: r["v"] for r in sum_by_model(rows, layout, coef, statistics).collect()}
    value = {k: objective_value(at[k].loss, b, lam[k]) for k, b in coef.items()}
    return {k: max(0.0, value[k] - bound.get(k, 0.0)) / value[k] if value[k] else 0.0 for k in coef}


@dataclass
class StepResult:
    alpha_init: float
    alpha: float | None
    backtracks: int
    accepted: bool
    objective: float


def line_search_many(rows: DataFrame, layout: Layout, lam: dict[int, float],
                     models: dict[int, tuple[np.ndarray, np.ndarray]],
                     f0: dict[int, float], g: dict[int, np.ndarray]) -> dict[int, StepResult]:
    """Best grid step alpha_init, then alpha_init * 0.5^k for the least k in 0-29
    with f(beta + alpha delta) <= f(beta) + 0.01 alpha D."""
    def pen(k, b):
        return lam[k] * float(np.abs(b).sum())

    res: dict[int, StepResult] = {}
    moving = {k: v for k, v in models.items() if np.any(v[1] != 0)}
    for k in models:
        if k not in moving:
            res[k] = StepResult(STEP_GRID[0], STEP_GRID[0], 0, True, f0[k])
    if not moving:
        return res
    grid_loss = losses_along(rows, layout, moving, {k: STEP_GRID for k in moving})
    pending: dict[int, tuple[float, float]] = {}
    for k, (b, dl) in moving.items():
        vals = [grid_loss[k][i] + pen(k, b + a * dl) for i, a in enumerate(STEP_GRID)]
        i0 = int(np.argmin(vals))
        a0 = STEP_GRID[i0]
        dd = expected_decrease(g[k], b, dl, lam[k])
        if vals[i0] <= f0[k] + ARMIJO_SIGMA * a0 * dd:
            res[k] = StepResult(a0, a0, 0, True, vals[i0])
        else:
            pending[k] = (a0, dd)
    if pending:
        steps = {k: [a0 * BACKTRACK_FACTOR ** j for j in range(1, MAX_BACKTRACKS)]
                 for k, (a0, _) in pending.items()}
        more = losses_along(rows, layout, {k: moving[k] for k in pending}, steps)
        for k, (a0, dd) in pending.items():
            b, dl = moving[k]
            found = None
            for j, a in enumerate(steps[k], start=1):
                val = more[k][j - 1] + pen(k, b + a * dl)
                if val <= f0[k] + ARMIJO_SIGMA * a * dd:
                    found = StepResult(a0, a, j, True, val)
                    break
            res[k] = found or StepResult(a0, None, MAX_BACKTRACKS, False, f0[k])
    return res


# ---------------------------------------------------------------------------
# Fit loop
# ---------------------------------------------------------------------------

@dataclass
class FitTrace:
    iteration: int
    alpha: float | None
    objective: float
    n_nonzero: int


@dataclass
class FitResult:
    beta: np.ndarray
    objective: float
    iterations: int
    converged: bool
    n_rows: int = 0
    seconds: float = 0.0
    trace: list[FitTrace] = field(default_factory=list)


def objective_value(loss: float, beta: np.ndarray, lam: float) -> float:
    return loss + lam * float(np.abs(beta).sum())


def require_signs(blocks: DataFrame) -> None:
    """Refuse training rows, ``in_blocks``, with other labels than -1 and +1."""
    bad = blocks.filter(F.size("other_labels") > 0).limit(1).collect()
    if bad:
        raise ValueError(f"labels must be -1 or +1, found {bad[0]['other_labels'][0]}")


def _per_model(value, keys: Collection[int]) -> dict:
    """A setting given once for all models, or as a dictionary by model."""
    return value if isinstance(value, dict) else {k: value for k in keys}


def fit_many(rows: DataFrame, layout: Layout, lam: float | dict[int, float],
             n_blocks: int | dict[int, int] = 1, max_iter: int = 500, tol: float = 1e-4,
             sweeps: int | None = None, start: dict[int, np.ndarray] | None = None,
             state: "FitState | None" = None, stop_after: int | None = None,
             check_labels: bool = True) -> dict[int, FitResult]:
    """Train one model per distinct model of ``rows`` in lock-step.

    ``rows`` holds model_key (bigint) or model_keys (array of bigint), label
    (+1/-1) and the feature columns of ``layout``.  It is persisted for the duration of the fit.  With ``state``
    every completed iteration is saved, and a later call resumes from the last
    complete save; ``stop_after`` ends the run after that many iterations, as
    an interruption would.
    """
    t_start = time.perf_counter()
    data = in_blocks(rows, layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if check_labels:
            require_signs(data)
        keys = [r["k"] for r in data.select(F.explode("models").alias("k")).filter("k is not null").distinct().collect()]
        if start is None and not keys:
            return {}
        lams, blocks = _per_model(lam, keys), _per_model(n_blocks, keys)
        beta = {k: (np.array(start[k], dtype=float) if start and k in start else np.zeros(layout.d))
                for k in keys}
        it = {k: 0 for k in keys}
        traces: dict[int, list[FitTrace]] = {k: [] for k in keys}
        done: dict[int, bool] = {k: False for k in keys}
        conv: dict[int, bool] = {k: False for k in keys}
        fval: dict[int, float] = {}
        n_rows: dict[int, int] = {}
        if state is not None:
            saved = state.load()
            if saved is not None:
                for k, s in saved.items():
                    if k in beta:
                        beta[k] = s["beta"]
                        it[k] = s["iteration"]
                        done[k] = s["done"]
                        conv[k] = s["converged"]
                        fval[k] = s["objective"]
                        traces[k] = [FitTrace(**t) for t in s["trace"]]
        completed_now = 0
        slopes: dict[int, np.ndarray] = {}
        while True:
            active = [k for k in keys if not done[k] and it[k] < max_iter]
            if not active or (stop_after is not None and completed_now >= stop_after):
                break
            now, groups, waiting = {k: beta[k] for k in active}, None, dict.fromkeys(active, False)
            if sweeps is None:
                if layout.d > ALWAYS_ACTIVE and any(k not in slopes for k in active):
                    first = find_directions(data, layout, now, lams, groups={k: [] for k in active})
                    slopes |= {k: first[k].g for k in active}
                chosen = {k: active_groups(beta[k], slopes.get(k), lams[k]) for k in active}
                groups, waiting = ({k: c[i] for k, c in chosen.items()} for i in (0, 1))
            found = find_directions(data, layout, now, lams, blocks, sweeps, groups)
            models, f0, grads = {}, {}, {}
            for k in active:
                st = found[k]
                n_rows[k] = st.n
                f0[k] = objective_value(st.loss, beta[k], lams[k])
                if not traces[k]:
                    traces[k].append(FitTrace(0, None, f0[k], int(np.sum(np.abs(beta[k]) > SELECTED_EPS))))
                models[k] = (beta[k], st.delta)
                grads[k] = slopes[k] = st.g
                if groups is not None:
                    still = np.ones(layout.d, bool)
                    still[np.concatenate([np.zeros(0, int), *groups[k]])] = False
                    waiting[k] |= bool(np.any(np.abs(st.g[still]) > lams[k]))
            steps = line_search_many(data, layout, lams, models, f0, grads)
            for k in active:
                s = steps[k]
                it[k] += 1
                if not s.accepted:
                    done[k] = True
                    conv[k] = False
                    fval[k] = f0[k]
                    traces[k].append(FitTrace(it[k], None, f0[k],
                                              int(np.sum(np.abs(beta[k]) > SELECTED_EPS))))
                    continue
                beta[k] = beta[k] + s.alpha * models[k][1]
                fval[k] = s.objective
                traces[k].append(FitTrace(it[k], s.alpha, s.objective,
                                          int(np.sum(np.abs(beta[k]) > SELECTED_EPS))))
                if f0[k] == 0 or abs(s.objective / f0[k] - 1.0) < tol and not waiting[k]:
                    done[k] = True
                    conv[k] = found[k].settled
            completed_now += 1
            if state is not None:
                state.save({k: {"beta": beta[k], "iteration": it[k], "done": done[k],
                                "converged": conv[k], "objective": fval.get(k),
                                "trace": [t.__dict__ for t in traces[k]]} for k in keys})
        missing = [k for k in keys if k not in fval]
        if missing:
            at = find_directions(data, layout, {k: beta[k] for k in missing}, lams, groups={k: [] for k in missing})
            for k in missing:
                fval[k] = objective_value(at[k].loss, beta[k], lams[k])
                n_rows[k] = at[k].n
        elapsed = time.perf_counter() - t_start
        return {k: FitResult(beta[k] + 0.0, fval[k], it[k], conv[k], n_rows.get(k, 0),
                             elapsed, traces[k]) for k in keys}
    finally:
        data.unpersist()


# Sums of more partitions than this are added up in tasks before they reach the Spark driver.
DIRECT_SUMS = 64
# Iterations whose step lengths are likely to come again.
LATELY = 4


def labelled_blocks(blocks: DataFrame, layout: Layout) -> RDD:
    """(feature vectors, labels) of each block of ``in_blocks``, ready for NumPy."""
    def read(row):
        batch = _unpacked(row["block"])
        return feature_rows(batch, layout), _labels(batch)

    return blocks.select("block").rdd.map(read)


def fit_block_sweeps(blocks: RDD, layout: Layout, lam: float, n_blocks: int = 1, max_iter: int = 500,
                     tol: float = 1e-4) -> FitResult:
    """The model of ``fit_many(..., sweeps=1)`` for few features and one model.

    Such fits take hundreds of iterations, so ``blocks`` are ``labelled_blocks`` that stay in
    memory, and each pass is a single stage.  Step lengths recur, so the pass for the losses at
    the candidate steps also sums the gradient and curvature at the steps taken lately.  Only
    another step needs a second pass.
    """
    start, d = time.perf_counter(), layout.d
    groups = [np.arange(b, d, n_blocks) for b in range(min(n_blocks, d))]
    size = 2 + d + sum(len(own) * (len(own) + 1) // 2 for own in groups)
    depth = 1 if blocks.getNumPartitions() <= DIRECT_SUMS else 2

    def total(statistics, length: int) -> np.ndarray:
        return blocks.mapPartitions(lambda part: [sum((statistics(X, y) for X, y in part), np.zeros(length))]).treeReduce(
            np.add, depth)

    def unpack(sums: np.ndarray) -> tuple[int, float, np.ndarray, list[np.ndarray]]:
        return _unpack_sums(np.arange(size), sums, d, groups)

    def look(beta: np.ndarray) -> tuple[int, float, np.ndarray, list[np.ndarray]]:
        """(row count, loss, gradient, curvature by block)"""
        return unpack(total(lambda X, y: _statistics(X, y, X.margins(beta), groups), size))

    def search(beta: np.ndarray, delta: np.ndarray, steps: list[float], likely: list[float]) -> tuple[list[float], dict]:
        """The objective at every step, and what ``look`` gives at the likely ones."""
        a = np.array(steps)

        def statistics(X, y):
            m, t = X.margins(beta), X.margins(delta)
            return np.concatenate([softplus_sums(-y * m, -y * t, a),
                                   *[_statistics(X, y, m + step * t, groups) for step in likely]])

        sums = total(statistics, len(steps) + size * len(likely))
        seen = {step: unpack(part) for step, part in zip(likely, sums[len(steps):].reshape(-1, size))}
        return [objective_value(loss, beta + a * delta, lam) for loss, a in zip(sums.tolist(), steps)], seen

    beta = np.zeros(d)
    n, f, g, H = look(beta)
    trace = [FitTrace(0, None, f, 0)]
    for iteration in range(1, max_iter + 1):
        delta = np.zeros(d)
        for own, curvature in zip(groups, H):
            delta[own] = block_direction(g[own], curvature, beta[own], lam)
        downhill = expected_decrease(g, beta, delta, lam)
        likely = sorted({t.alpha for t in trace[1:][-LATELY:]} & set(STEP_GRID))
        grid, known = search(beta, delta, STEP_GRID, likely)
        first = int(np.argmin(grid))
        steps, tried = [STEP_GRID[first]], [grid[first]]
        if tried[0] > f + ARMIJO_SIGMA * steps[0] * downhill:
            steps = [steps[0] * BACKTRACK_FACTOR ** k for k in range(1, MAX_BACKTRACKS)]
            tried, known = search(beta, delta, steps, [])
        taken = next((k for k, (a, s) in enumerate(zip(steps, tried)) if s <= f + ARMIJO_SIGMA * a * downhill), None)
        if taken is None:
            return FitResult(beta + 0.0, f, iteration, False, n, time.perf_counter() - start, trace)
        before, alpha = f, steps[taken]
        beta, f = beta + alpha * delta, tried[taken]
        trace.append(FitTrace(iteration, alpha, f, int(np.sum(np.abs(beta) > SELECTED_EPS))))
        if before == 0 or abs(f / before - 1.0) < tol:
            return FitResult(beta + 0.0, f, iteration, True, n, time.perf_counter() - start, trace)
        n, _, g, H = known.get(alpha) or look(beta)
    return FitResult(beta + 0.0, f, max_iter, False, n, time.perf_counter() - start, trace)


# ---------------------------------------------------------------------------
# Saved state for resumable fits
# ---------------------------------------------------------------------------

class FitState:
    """Per-iteration saves of a fit under a folder on the shared file system.

    Each save is a Spark write of one small JSON record into its own
    ``iter=NNNNNN`` folder; Spark's commit protocol writes ``_SUCCESS`` last, so
    a half-written save has no marker and is ignored on restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._n = 0

    def complete_saves(self) -> list[int]:
        return sorted(n for n, done in numbered_folders(self.spark, self.path, "iter=").items() if done)

    def save(self, models: dict[int, dict]) -> None:
        self._n = max(self._n, max((m["iteration"] for m in models.values()), default=0))
        payload = json.dumps({str(k): {**m, "beta": [float(x) for x in m["beta"]]}
                              for k, m in models.items()})
        df = self.spark.createDataFrame([(payload,)], "state string")
        df.coalesce(1).write.mode("overwrite").text(f"{self.path}/iter={self._n:06d}")

    def load(self) -> dict[int, dict] | None:
        saves = self.complete_saves()
        if not saves:
            return None
        last = saves[-1]
        self._n = last
        text = self.spark.read.text(f"{self.path}/iter={last:06d}").first()["value"]
        raw = json.loads(text)
        return {int(k): {**m, "beta": np.array(m["beta"], dtype=float)} for k, m in raw.items()}


# ---------------------------------------------------------------------------
# Estimator-style wrapper
# ---------------------------------------------------------------------------

class SparseLogisticModel:
    """Fitted coefficients, constant first, with names; scores DataFrames."""

    def __init__(self, feature_names: Sequence[str], result: FitResult, lam: float):
        self.feature_names = list(feature_names)
        self.result = result
        self.lam = lam

    @property
    def coefficients(self) -> np.ndarray:
        return self.result.beta

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        r = self.result
        rows = [(j, name, float(b) + 0.0, bool(abs(b) > SELECTED_EPS), float(r.objective),
                 int(r.iterations), bool(r.converged))
                for j, (name, b) in enumerate(zip(self.feature_names, r.beta))]
        return spark.createDataFrame(
            rows, "feature_id int, feature string, coefficient double, selected boolean, "
                  "objective double, iterations int, converged boolean")

    def transform(self, obs: DataFrame) -> DataFrame:
        from sparselogit.operators.scoring import predict_label
        return predict_label(obs, self.result.beta.tolist())


class SparseLogisticRegression:
    """L1-penalised logistic regression trained by distributed proximal
    coordinate descent; ``fit`` takes rows (features array<double>, label +/-1)."""

    def __init__(self, lam: float = 1.0, n_blocks: int = 1, max_iter: int = 500,
                 tol: float = 1e-4, sweeps: int | None = None):
        if n_blocks < 1:
            raise ValueError("n_blocks must be at least 1")
        self.lam, self.n_blocks, self.max_iter, self.tol, self.sweeps = (
            lam, n_blocks, max_iter, tol, sweeps)

    def fit(self, obs: DataFrame, feature_names: Sequence[str] | None = None,
            start: Sequence[float] | None = None, state: FitState | None = None,
            stop_after: int | None = None) -> SparseLogisticModel:
        d = obs.select(F.max(F.size("features")).alias("d")).first()["d"]
        if d is None:
            raise ValueError("no rows to train on")
        names = list(feature_names) if feature_names is not None else [f"x{j}" for j in range(d)]
        rows = obs.withColumn("model_key", F.lit(0).cast("long"))
        res = fit_many(rows, Layout(d), self.lam, self.n_blocks, self.max_iter, self.tol,
                       self.sweeps, start={0: np.array(start)} if start is not None else None,
                       state=state, stop_after=stop_after)
        return SparseLogisticModel(names, res[0], self.lam)
