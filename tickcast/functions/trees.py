"""Regression-tree growing and scoring on one ticker's rows, in NumPy.

Used inside grouped Spark tasks: Spark groups the training rows by ticker
(and by tree batch for forests), each group fits its trees here, and the
trees leave the task as node rows. A tree is a dict of equal-length arrays:
``feature`` (-1 at a leaf), ``threshold`` (go left when x <= threshold),
``left``, ``right`` and ``value``.
"""

from __future__ import annotations

import numpy as np


def _best_splits(xs, gs, counts, totals, lam, min_child_rows):
    """Best exact split per node over all features: gain, feature and threshold.

    ``xs`` and ``gs`` hold inputs and gradients per feature, sorted by node and value; a node has ``counts`` rows and the
    gradient sum ``totals``. Gain is GL^2/(NL+lam) + GR^2/(NR+lam) - G^2/(N+lam): the second derivative of a squared
    error is 1, so sums of it are row counts.
    """
    n_nodes = counts.size
    gain, feature, threshold = np.full(n_nodes, -np.inf), np.full(n_nodes, -1), np.zeros(n_nodes)
    node = np.repeat(np.arange(n_nodes), counts)
    start = (np.cumsum(counts) - counts)[node]
    n_left = np.arange(1, node.size + 1) - start
    n_right = counts[node] - n_left
    at = np.flatnonzero((n_left >= min_child_rows) & (n_right >= max(min_child_rows, 1)))
    if at.size == 0:
        return gain, feature, threshold
    node, start, n_left, n_right = node[at], start[at], n_left[at], n_right[at]
    sums = np.cumsum(gs, axis=1)
    left = sums.take(at, axis=1) - np.where(start > 0, sums.take(start - 1, axis=1), 0.0)
    right = totals[node] - left
    parent = totals ** 2 / (counts + lam)
    gains = np.where(xs.take(at, axis=1) < xs.take(at + 1, axis=1), left ** 2 / (n_left + lam) + right ** 2 / (n_right + lam) - parent[node], -np.inf)

    sizes = np.bincount(node)
    found = np.flatnonzero(sizes)
    sizes = sizes[found]
    first = np.cumsum(sizes) - sizes
    of_feature = np.maximum.reduceat(gains, first, axis=1)
    best = of_feature.argmax(axis=0)
    top = of_feature[best, np.arange(first.size)]
    hits = np.flatnonzero(gains[np.repeat(best, sizes), np.arange(at.size)] >= np.repeat(top, sizes))
    cut = at[hits[np.searchsorted(hits, first)]]
    low, high = xs[best, cut], xs[best, cut + 1]
    middle = (low + high) / 2.0
    gain[found], feature[found], threshold[found] = top, best, np.where(middle >= high, low, middle)
    return gain, feature, threshold


def sorted_rows(x):
    """Per feature, the rows in ascending order of their values; equal values keep the order of the rows."""
    return np.argsort(x.T, axis=1, kind="stable")


def grow_levelwise(x, g, leaf_value, max_depth=None, lam=0.0, min_child_rows=1, min_gain=0.0, stop_pure=False, order=None):
    """Grow one tree level by level; returns it and the leaf of every row.

    ``leaf_value(G, N)`` gives the outputs of nodes with gradient sums G and N rows; ``stop_pure`` stops splitting nodes
    whose gradients are all equal. ``order`` (``sorted_rows(x)``) may be passed to share it across trees. Rows are
    sorted once: each level only deals them to their nodes, which keeps the order of values within a node.
    """
    n, k = x.shape
    order = sorted_rows(x) if order is None else order
    columns, flat = np.arange(k)[:, None], column_major(x)
    levels, n_nodes = [], 1                          # a level's nodes are numbered on from those above it
    leaf, node = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    rows = np.arange(n)                              # rows in nodes that may still be split
    while rows.size and k and (max_depth is None or len(levels) < max_depth):
        here = node[rows]
        counts, totals = np.bincount(here), np.bincount(here, weights=g[rows])
        gs = g.take(order)
        gain, feature, threshold = _best_splits(flat.take(columns * n + order), gs, counts, totals, lam, min_child_rows)
        split = (feature >= 0) & (gain > min_gain)
        if stop_pure:
            start = np.cumsum(counts) - counts
            split &= np.maximum.reduceat(gs[0], start) > np.minimum.reduceat(gs[0], start)
        if not split.any():
            break
        child = np.where(split, 2 * (np.cumsum(split) - 1), -1)
        levels.append((np.where(split, feature, -1), np.where(split, threshold, 0.0),
                       np.where(split, n_nodes + child, -1), np.where(split, n_nodes + child + 1, -1)))
        node[rows[~split[here]]] = -1
        rows, here = rows[split[here]], here[split[here]]
        node[rows] = child[here] + (flat[feature[here] * n + rows] > threshold[here])
        leaf[rows] = n_nodes + node[rows]
        n_new = 2 * int(split.sum())
        n_nodes += n_new
        order = order[(node >= 0).take(order)].reshape(k, rows.size)
        dealt = np.argsort(node.astype(np.min_scalar_type(n_new)).take(order), axis=1, kind="stable")
        order = order.take(dealt + columns * rows.size)
    rest = n_nodes - sum(level[0].size for level in levels)
    levels.append((np.full(rest, -1), np.zeros(rest), np.full(rest, -1), np.full(rest, -1)))
    feature, threshold, left, right = (np.concatenate(parts) for parts in zip(*levels))
    totals, counts = np.bincount(leaf, weights=g, minlength=n_nodes), np.bincount(leaf, minlength=n_nodes)
    value, filled = np.zeros(n_nodes), counts > 0
    value[filled] = leaf_value(totals[filled], counts[filled])
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value}, leaf


def bin_edges(col, max_bins=255):
    """Candidate thresholds: midpoints between distinct values, or between quantiles."""
    u = np.unique(col)
    if u.size > max_bins:
        u = np.unique(np.quantile(col, np.linspace(0, 1, max_bins + 1)))
    return (u[:-1] + u[1:]) / 2.0


def _histogram_splits(bins, g, node, n_nodes, width, min_child_rows):
    """Best split per node over binned features: gain, feature and last bin of the left side."""
    n, k = bins.shape
    cells = ((node[:, None] * k + np.arange(k)) * width + bins).ravel()
    shape = (n_nodes, k, width)
    left = np.cumsum(np.bincount(cells, weights=np.repeat(g, k), minlength=n_nodes * k * width).reshape(shape), axis=2)[:, :, :-1]
    n_left = np.cumsum(np.bincount(cells, minlength=n_nodes * k * width).reshape(shape), axis=2)[:, :, :-1]
    counts = np.bincount(node, minlength=n_nodes)[:, None, None]
    totals = np.array([g[node == i].sum() for i in range(n_nodes)])[:, None, None]
    n_right = counts - n_left
    ok = (n_left >= min_child_rows) & (n_right >= min_child_rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, left ** 2 / n_left + (totals - left) ** 2 / n_right - totals ** 2 / counts, -np.inf).reshape(n_nodes, -1)
    best = gain.argmax(axis=1)
    return gain[np.arange(n_nodes), best], best // (width - 1), best % (width - 1)


def grow_leafwise(bins, g, edges, max_leaves, max_depth, min_child_rows, lr):
    """Grow one tree best-leaf-first over binned features (histogram splits); returns it and the leaf of every row.

    Splits are searched for all nodes of a depth at once; the best leaf is then split first, until ``max_leaves``.
    """
    n = bins.shape[0]
    width = max(2, max(len(e) for e in edges) + 1)
    place = np.zeros(n, dtype=np.int64)              # in the full tree, where node i has the children 2i + 1 and 2i + 2
    splits, rows = {}, np.arange(n)
    for depth in range(max_depth):
        if rows.size < 2 * min_child_rows:
            break
        taken = np.bincount(place[rows]) > 0
        present, node = np.flatnonzero(taken), (np.cumsum(taken) - 1)[place[rows]]
        gain, feature, last = _histogram_splits(bins[rows], g[rows], node, present.size, width, min_child_rows)
        splits.update({p: s for p, *s in zip(present.tolist(), gain.tolist(), feature.tolist(), last.tolist()) if s[0] > 0})
        rows, node = rows[gain[node] > 0], node[gain[node] > 0]
        place[rows] = 2 * place[rows] + 1 + (bins[rows, feature[node]] > last[node])

    feature, threshold, left, right = [-1], [0.0], [-1], [-1]
    ids, leaves = {0: 0}, {0}
    while len(leaves) < max_leaves:
        open_ = [p for p in leaves if p in splits]
        if not open_:
            break
        p = max(open_, key=lambda q: (splits[q][0], -ids[q]))
        _, f, b = splits[p]
        i = ids[p]
        ids[2 * p + 1], ids[2 * p + 2] = len(feature), len(feature) + 1
        feature[i], threshold[i], left[i], right[i] = f, float(edges[f][b]), len(feature), len(feature) + 1
        for column, blank in ((feature, -1), (threshold, 0.0), (left, -1), (right, -1)):
            column += [blank, blank]
        leaves = leaves - {p} | {2 * p + 1, 2 * p + 2}
    # A row below a split that was not made belongs to the leaf above it.
    top = np.arange(2 ** (max_depth + 1) - 1)
    for p in top[1:]:
        if p not in ids:
            top[p] = top[(p - 1) // 2]
    numbers = np.zeros(top.size, dtype=np.int64)
    numbers[list(ids)] = list(ids.values())
    leaf = numbers[top[place]]
    value = np.zeros(len(feature))
    for p in leaves:
        own = g[leaf == ids[p]]
        value[ids[p]] = -own.sum() / own.size * lr if own.size else 0.0
    return {"feature": np.array(feature), "threshold": np.array(threshold),
            "left": np.array(left), "right": np.array(right), "value": value}, leaf


def column_major(x):
    """Features laid out column by column, for ``predict_tree``'s flat gathers."""
    return np.ascontiguousarray(x.T).ravel()


def predict_tree(tree, x, cols=None, margin=None):
    """Leaf value of every row: all rows step one level at a time until all sit in leaves.

    ``cols`` (``column_major(x)``) may be passed to share the layout across trees. ``margin``, an array like ``x``,
    is lowered to the distance of each input to the nearest threshold that its row was held against.
    """
    n = x.shape[0]
    if cols is None:
        cols = column_major(x)
    feat, thr, left, right = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    safe = np.maximum(feat, 0)
    base = np.arange(n)
    node = np.zeros(n, dtype=np.int64)
    while True:
        inner = feat[node] >= 0
        if not inner.any():
            break
        value = cols[safe[node] * n + base]
        go_left = value <= thr[node]
        if margin is not None:
            at = np.flatnonzero(inner)
            column = feat[node[at]]
            margin[at, column] = np.minimum(margin[at, column], np.abs(value[at] - thr[node[at]]))
        node = np.where(inner, np.where(go_left, left[node], right[node]), node)
    return tree["value"][node]


def fit_xgb_like(z, y, rounds=100, lr=0.1, depth=5, base=0.5, lam=1.0, min_child_weight=1.0):
    """Depth-wise boosted trees with a leaf L2 penalty (exact greedy splits)."""
    pred = np.full(y.size, base)
    order = sorted_rows(z)
    trees = []
    for _ in range(rounds):
        tree, leaf = grow_levelwise(z, pred - y, lambda G, N: -G / (N + lam) * lr, max_depth=depth, lam=lam,
                                    min_child_rows=min_child_weight, min_gain=1e-6, order=order)
        pred = pred + tree["value"][leaf]
        trees.append(tree)
    return base, trees


def fit_lgbm_like(z, y, rounds=100, lr=0.1, depth=5, max_leaves=31, min_rows=20, max_bins=255):
    """Leaf-wise boosted trees over histogram bins, starting at the label mean."""
    base = float(y.mean()) if y.size else 0.0
    pred = np.full(y.size, base)
    edges = [bin_edges(z[:, f], max_bins) for f in range(z.shape[1])]
    bins = np.stack([np.searchsorted(e, z[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    trees = []
    for _ in range(rounds):
        tree, leaf = grow_leafwise(bins, pred - y, edges, max_leaves, depth, min_rows, lr)
        pred = pred + tree["value"][leaf]
        trees.append(tree)
    return base, trees


def fit_forest_trees(z, y, tree_ids, seed=42):
    """Bootstrap trees grown to purity with all features at each split.

    Each tree draws from its own generator seeded by (seed, tree id), so a
    forest is the same however its trees are batched across tasks.
    """
    trees = []
    n = y.size
    for t in tree_ids:
        rng = np.random.default_rng([seed, int(t)])
        idx = rng.integers(0, n, n)
        trees.append(grow_levelwise(z[idx], y[idx], lambda G, N: G / N, min_gain=-np.inf, stop_pure=True)[0])
    return trees


def tree_rows(trees, first_tree=0):
    """Flatten trees into node columns."""
    out = {"tree": [], "node": [], "feature": [], "threshold": [], "left": [], "right": [], "value": []}
    for i, t in enumerate(trees):
        m = t["feature"].size
        out["tree"] += [first_tree + i] * m
        out["node"] += list(range(m))
        out["feature"] += t["feature"].tolist()
        out["threshold"] += t["threshold"].tolist()
        out["left"] += t["left"].tolist()
        out["right"] += t["right"].tolist()
        out["value"] += t["value"].tolist()
    return out


def trees_from_rows(df):
    """Inverse of ``tree_rows`` for one model's node rows (a pandas frame)."""
    trees = []
    for _, part in df.sort_values(["tree", "node"]).groupby("tree", sort=True):
        tree = {c: part[c].to_numpy(dtype=np.int64) for c in ("feature", "left", "right")}
        tree.update({c: part[c].to_numpy(dtype=float) for c in ("threshold", "value")})
        trees.append(tree)
    return trees

