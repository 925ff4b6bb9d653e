"""A linear-chain conditional random field over words, in NumPy: trained by gradient steps, decoded by Viterbi.

Words come as lists of feature names. Where a word can have label 0 only, the chain falls apart: the best labels
on its two sides don't depend on each other. So only the runs of other words are ever passed in, and the result
is still that of the whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Run = list[list[str]]


class Field(NamedTuple):
    """Label scores of each feature, and of each label after another; runs start after and end before label 0."""
    features: dict[str, np.ndarray]
    after: np.ndarray


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis)
    return top + np.log(np.exp(values - np.expand_dims(top, axis)).sum(axis))


def _gradient(scores: np.ndarray, after: np.ndarray, labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The rise of the labels' log likelihood by each word's label scores, and by each pair of labels."""
    n, k = scores.shape
    ahead, back = np.empty((n, k)), np.empty((n, k))
    ahead[0], back[-1] = scores[0] + after[0], after[:, 0]
    for i in range(1, n):
        ahead[i] = scores[i] + _log_sum(ahead[i - 1][:, None] + after, 0)
        back[-1 - i] = _log_sum(after + scores[n - i] + back[n - i], 1)
    total = _log_sum(ahead[-1] + after[:, 0], 0)
    by_word, by_pair = -np.exp(ahead + back - total), np.zeros_like(after)
    for i in range(1, n):
        by_pair -= np.exp(ahead[i - 1][:, None] + after + scores[i] + back[i] - total)
    by_pair[0] += by_word[0]
    by_pair[:, 0] += by_word[-1]
    for i, label in enumerate(labels):
        by_word[i, label] += 1
        by_pair[labels[i - 1] if i else 0, label] += 1
    by_pair[labels[-1], 0] += 1
    return by_word, by_pair


def train_field(runs: list[Run], labels: list[list[int]], label_count: int = 3, epochs: int = 8, rate: float = 0.3,
                shrink: float = 1e-4, seed: int = 11) -> Field:
    """Fits the field by AdaGrad, one run at a time in random order. Labels never follow 0 with 2 (inside without a begin)."""
    rng = np.random.default_rng(seed)
    weights: dict[str, np.ndarray] = {f: np.zeros((2, label_count)) for run in runs for word in run for f in word}
    after, seen = np.zeros((label_count, label_count)), np.zeros((label_count, label_count))
    barred = np.zeros((label_count, label_count))
    barred[0, 2:] = -1e4
    for _ in range(epochs):
        for i in rng.permutation(len(runs)):
            scores = np.array([sum(weights[f][0] for f in word) for word in runs[i]])
            by_word, by_pair = _gradient(scores, after + barred, labels[i])
            for word, rise in zip(runs[i], by_word):
                for f in word:
                    value, steps = weights[f]
                    own = rise - shrink * value
                    steps += own * own
                    value += rate * own / np.sqrt(steps + 1e-8)
            seen += by_pair * by_pair
            after += rate * by_pair / np.sqrt(seen + 1e-8)
    return Field({f: w[0] for f, w in weights.items()}, after + barred)


def best_labels(field: Field, run: Run) -> list[int]:
    """The labels of the highest total score. Features that training has not met count for nothing."""
    known, after = field.features, field.after
    best, came = after[0], []
    for i, word in enumerate(run):
        if i:
            paths = best[:, None] + after
            came.append(paths.argmax(0))
            best = paths.max(0)
        for f in word:
            if f in known:
                best = best + known[f]
    label = int((best + after[:, 0]).argmax())
    out = [label]
    for source in reversed(came):
        label = int(source[label])
        out.append(label)
    return out[::-1]
