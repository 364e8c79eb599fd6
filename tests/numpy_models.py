"""Plain NumPy versions of the training iterations, written without the library."""

import numpy as np


def objective(X, y, beta, lam):
    return np.logaddexp(0, -y * (X @ beta)).sum() + lam * np.abs(beta).sum()


def block_descent(X, y, lam, n_blocks, max_iter, tol):
    """(coefficients, objective, iterations) of one soft-thresholded sweep per block and iteration."""
    n, d = X.shape
    beta, f = np.zeros(d), n * np.log(2)
    for iteration in range(1, max_iter + 1):
        p = 1 / (1 + np.exp(-(X @ beta)))
        g, H = X.T @ ((y + 1) / 2 - p), (X * (p * (1 - p))[:, None]).T @ X
        delta = np.zeros(d)
        for j in range(d):
            if H[j, j] > 0:
                u = g[j] + beta[j] * H[j, j] - sum(H[j, k] * delta[k] for k in range(j % n_blocks, j, n_blocks))
                delta[j] = np.sign(u) * max(abs(u) - lam, 0) / H[j, j] - beta[j]
        downhill = -g @ delta + lam * (np.abs(beta + delta).sum() - np.abs(beta).sum())
        steps = [0.01] + [i / 20 for i in range(1, 21)]
        alpha = min(steps, key=lambda a: (objective(X, y, beta + a * delta, lam), a))
        for _ in range(30):
            new = objective(X, y, beta + alpha * delta, lam)
            if new <= f + 0.01 * alpha * downhill:
                break
            alpha /= 2
        else:
            return beta, f, iteration
        beta, before, f = beta + alpha * delta, f, new
        if abs(f / before - 1) < tol:
            break
    return beta, f, iteration


def minimum(X, y, lam, steps=20_000):
    """The least objective, by accelerated proximal gradient steps."""
    rate = 4 / np.linalg.norm(X, 2) ** 2
    beta = ahead = np.zeros(X.shape[1])
    t, best = 1.0, np.inf
    for _ in range(steps):
        slope = -X.T @ (y / (1 + np.exp(y * (X @ ahead))))
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - lam * rate, 0)
        f = objective(X, y, new, lam)
        if f > best:  # start the acceleration anew
            t, ahead = 1.0, beta
            best = np.inf
            continue
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, beta, best = new + (before - 1) / t * (new - beta), new, f
    return objective(X, y, beta, lam)
