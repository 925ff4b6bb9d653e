"""Epsilon-insensitive RBF kernel regression on one ticker's rows, in NumPy."""

from __future__ import annotations

import numpy as np


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def scale_gamma(z: np.ndarray) -> float:
    """1 / (number of features * variance of all entries)."""
    var = float(z.var()) if z.size else 0.0
    return 1.0 / (z.shape[1] * var) if var > 0 else 1.0


def fit_svr(z: np.ndarray, y: np.ndarray, c: float = 100.0, epsilon: float = 0.1, tol: float = 1e-8, max_steps: int = 200):
    """Return (beta, gamma, intercept); support vectors are the rows with beta != 0.

    Minimises b'Kb / 2 - y'b + epsilon * |b|_1 with |b_i| <= c and sum(b) = 0
    by an interior-point method: b = up - down, both kept inside (0, c), and
    the intercept is the multiplier of the sum. It stops when no optimality
    condition is off by more than ``tol`` times the spread of y (or epsilon,
    if larger), and raises an error if ``max_steps`` do not get there.
    """
    n, gamma = y.size, scale_gamma(z)
    if n == 0:
        return np.zeros(0), gamma, 0.0
    middle = float(y.mean())
    target, kernel = y - middle, rbf(z, z, gamma)
    limit = tol * max(epsilon, float(target.std()))
    sign = np.array([[1.0], [-1.0]])
    part = np.full((2, n), min(c, 1.0) / 2)          # up and down
    room = c - part                                  # kept apart: near c, a difference would lose its digits
    price = max(1.0, float(np.abs(target).max()))    # a start far below the labels' size would allow tiny steps only
    low, high = np.full((2, n), price), np.full((2, n), price)  # multipliers of part >= 0 and part <= c
    intercept = 0.0
    for _ in range(max_steps):
        beta = part[0] - part[1]
        slope = sign * (kernel @ beta + intercept - target) + epsilon - low + high
        gap = float((part * low + room * high).mean()) / 2
        if max(np.abs(slope).max(), abs(beta.sum()), (part * low).max(), (room * high).max()) <= limit:
            return np.where(np.abs(beta) > 1e-8 * c, beta, 0.0), gamma, middle + intercept
        aim = 0.1 * gap
        weight = low / part + high / room
        pull = -slope + aim / part - low - aim / room + high
        give = 1.0 / (1.0 / weight).sum(0)
        right = np.column_stack([give * (sign * pull / weight).sum(0), np.ones(n)])
        free, unit = np.linalg.solve(kernel + np.diag(give), right).T
        d_intercept = (free.sum() + beta.sum()) / unit.sum()
        d_beta = free - d_intercept * unit
        up, down = (pull - sign * (kernel @ d_beta + d_intercept)) / weight
        # A part with a small weight would magnify rounding errors: it follows from the other one.
        d_part = np.where(weight[0] < weight[1], (down + d_beta, down), (up, up - d_beta))
        d_low = (aim - low * d_part) / part - low
        d_high = (aim + high * d_part) / room - high
        shrink = max(float((-d / v).max()) for v, d in ((part, d_part), (room, -d_part), (low, d_low), (high, d_high)))
        step = min(1.0, 0.99 / shrink) if shrink > 0 else 1.0
        part, room, low, high = part + step * d_part, room - step * d_part, low + step * d_low, high + step * d_high
        intercept += step * d_intercept
    raise ArithmeticError(f"kernel regression on {n} rows did not converge in {max_steps} steps")


def predict_svr(sv: np.ndarray, beta: np.ndarray, gamma: float, intercept: float,
                x: np.ndarray) -> np.ndarray:
    if sv.shape[0] == 0:
        return np.full(x.shape[0], intercept)
    return rbf(x, sv, gamma) @ beta + intercept
