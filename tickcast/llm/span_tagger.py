"""A small character tagger in NumPy: a bidirectional LSTM whose label scores a CRF joins into a best sequence.

All functions take windows as an array of symbols, time first: symbols[t, n] is character t of window n.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(symbols: int, labels: int, hidden: int, rng: np.random.Generator) -> Weights:
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    out = {"crf": np.zeros((labels, labels), np.float32), "bias": np.zeros(labels, np.float32)}
    for side in ("ahead", "back"):
        out |= {f"in_{side}": draw(symbols, 4 * hidden), f"own_{side}": draw(hidden, 4 * hidden), f"out_{side}": draw(hidden, labels)}
        out[f"in_{side}"][:, hidden:2 * hidden] += 1  # remember by default
    return out


def _lstm(symbols: np.ndarray, inputs: np.ndarray, own: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each character. Gates lie side by side: input, forget, output, candidate."""
    steps, n = symbols.shape
    hidden = own.shape[0]
    half = np.ones(4 * hidden, np.float32)
    half[:3 * hidden] = 0.5  # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2
    inputs, own = inputs * half, own * half
    state, cell = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32)
    states = np.empty((steps, n, hidden), np.float32)
    for t in range(steps):
        gates = inputs[symbols[t]]
        gates += state @ own
        np.tanh(gates, out=gates)
        three = gates[:, :3 * hidden]
        three *= 0.5
        three += 0.5
        before = cell
        cell = before * gates[:, hidden:2 * hidden]
        cell += gates[:, :hidden] * gates[:, 3 * hidden:]
        bent = np.tanh(cell)
        state = np.multiply(bent, gates[:, 2 * hidden:3 * hidden], out=states[t])
        if keep is not None:
            keep.append((gates, before, bent))
    return states


def label_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    ahead = _lstm(symbols, weights["in_ahead"], weights["own_ahead"]) @ weights["out_ahead"]
    return ahead + (_lstm(symbols[::-1], weights["in_back"], weights["own_back"]) @ weights["out_back"])[::-1] + weights["bias"]


def best_labels(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    return best_path(label_scores(weights, symbols), weights["crf"])


def best_path(scores: np.ndarray, crf: np.ndarray) -> np.ndarray:
    """The label sequence of the highest total score (Viterbi) for each column of (time, column, label) scores."""
    steps, n, labels = scores.shape
    best, came = scores[0].T.copy(), np.empty((steps, labels, n), np.int8)
    for t in range(1, steps):
        now = np.empty_like(best)
        for k in range(labels):
            top, source = best[0] + crf[0, k], np.zeros(n, np.int8)
            for j in range(1, labels):
                other = best[j] + crf[j, k]
                source[other > top] = j
                np.maximum(top, other, out=top)
            now[k], came[t, k] = top + scores[t, :, k], source
        best = now
    out, every = np.empty((steps, n), np.int8), np.arange(n)
    out[-1] = best.argmax(0)
    for t in range(steps - 1, 0, -1):
        out[t - 1] = came[t, out[t], every]
    return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (np.log(np.exp(values - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def loss_and_gradient(weights: Weights, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log likelihood of the windows' label sequences, and its derivative by each weight."""
    steps, n = symbols.shape
    hidden, crf = weights["own_ahead"].shape[0], weights["crf"].astype(float)
    kept: dict[str, list] = {"ahead": [], "back": []}
    sides = {"ahead": symbols, "back": symbols[::-1]}
    states = {s: _lstm(x, weights[f"in_{s}"], weights[f"own_{s}"], kept[s]) for s, x in sides.items()}
    scores = (states["ahead"] @ weights["out_ahead"] + (states["back"] @ weights["out_back"])[::-1] + weights["bias"]).astype(float)

    forth, back = np.empty_like(scores), np.zeros_like(scores)
    forth[0] = scores[0]
    for t in range(1, steps):
        forth[t] = scores[t] + _log_sum(forth[t - 1][:, :, None] + crf, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(crf + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(forth[-1], 1)
    d_scores = np.exp(forth + back - total[:, None])
    pairs = np.exp(forth[:-1, :, :, None] + crf + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
    at, every = np.arange(steps)[:, None], np.arange(n)
    right = scores[at, every, labels].sum() + crf[labels[:-1], labels[1:]].sum()
    d_scores[at, every, labels] -= 1
    np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)

    d_scores = (d_scores / n).astype(np.float32)
    out: Weights = {"crf": (pairs / n).astype(np.float32), "bias": d_scores.sum((0, 1))}
    for side, own in sides.items():
        errors = d_scores if side == "ahead" else d_scores[::-1]
        out[f"out_{side}"] = np.tensordot(states[side], errors, ((0, 1), (0, 1)))
        d_in, d_own = np.zeros_like(weights[f"in_{side}"]), np.zeros_like(weights[f"own_{side}"])
        d_state, d_cell = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32)
        for t in range(steps - 1, -1, -1):
            gates, before, bent = kept[side][t]
            i, f, o, g = (gates[:, k * hidden:(k + 1) * hidden] for k in range(4))
            d_state = d_state + errors[t] @ weights[f"out_{side}"].T
            d_cell = d_cell + d_state * o * (1 - bent ** 2)
            d_gates = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_state * bent * o * (1 - o),
                                      d_cell * i * (1 - g ** 2)], 1)
            np.add.at(d_in, own[t], d_gates)
            if t:
                d_own += states[side][t - 1].T @ d_gates
            d_state, d_cell = d_gates @ weights[f"own_{side}"].T, d_cell * f
        out[f"in_{side}"], out[f"own_{side}"] = d_in, d_own
    return float((total.sum() - right) / n), out


def train_tagger(symbols: np.ndarray, labels: np.ndarray, kinds: int, label_count: int, hidden: int = 8, epochs: int = 12,
                 batch: int = 64, rate: float = 0.02, seed: int = 5) -> Weights:
    """Adam over shuffled batches of windows (symbols and labels, time first)."""
    rng = np.random.default_rng(seed)
    weights = new_weights(kinds, label_count, hidden, rng)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(symbols.shape[1])
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            _, gradient = loss_and_gradient(weights, symbols[:, own], labels[:, own])
            size = np.sqrt(sum(float((g ** 2).sum()) for g in gradient.values()))
            step += 1
            for k, g in gradient.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                weights[k] = weights[k] - (rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** step))
                                           / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return weights
