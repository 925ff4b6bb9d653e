"""Scaler, PCA, ridge and nearest neighbours against independent NumPy code; tree and
kernel models against properties (they learn a known function, forests stay in range)."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from tickcast import schema
from tickcast.functions import kernels, trees
from tickcast.operators import models
from tickcast.plans import training


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def split(spark, sf_dir):
    rows = training.split_rows(training.inputs.clean_bars(spark, sf_dir)).toPandas()
    return rows.sort_values(["ticker", "trade_date"])


def numpy_pca(x):
    mean, std = x.mean(0), x.std(0)
    std[std == 0] = 1.0
    z = (x - mean) / std
    cov = np.cov(z, rowvar=False, ddof=1)
    ev, vec = np.linalg.eigh(cov)
    order = np.argsort(ev)[::-1]
    ev, vec = np.clip(ev[order], 0, None), vec[:, order].T
    for r in range(vec.shape[0]):
        if vec[r, np.argmax(np.abs(vec[r]))] < 0:
            vec[r] = -vec[r]
    ratio = ev / ev.sum()
    k = int(np.searchsorted(np.cumsum(ratio), 0.95, side="right") + 1)
    return mean, std, z, ev, ratio, vec, k


def test_scaler_and_pca_match_numpy(spark, sf_dir, split):
    scaler = training.scaler_fit(spark, sf_dir).toPandas()
    comps = training.pca_fit(spark, sf_dir).toPandas()
    kept = training.pca_explained_variance(spark, sf_dir).toPandas().set_index("ticker")
    for ticker, g in split[~split.is_holdout].groupby("ticker"):
        x = np.array(g.features.tolist())
        mean, std, _, ev, ratio, vec, k = numpy_pca(x)
        s = scaler[scaler.ticker == ticker].sort_values("feature_order")
        assert list(s.feature) == schema.FEATURES
        np.testing.assert_allclose(s["mean"], mean, rtol=1e-10)
        np.testing.assert_allclose(s["scale"], std, rtol=1e-8)
        assert kept.loc[ticker, "k"] == k
        c = comps[comps.ticker == ticker].sort_values("component")
        np.testing.assert_allclose(c.explained_variance, ev[:k], rtol=1e-7, atol=1e-9)
        for j in range(k):
            gap = min(abs(ev[j] - ev[i]) for i in range(len(ev)) if i != j)
            if gap > 1e-6 * ev[0]:
                np.testing.assert_allclose(c.loadings.iloc[j], vec[j], atol=1e-6)


def test_ridge_matches_closed_form(spark, sf_dir):
    scores = training.pca_transform(spark, sf_dir).toPandas()
    targets = training.split_rows(training.inputs.clean_bars(spark, sf_dir)).select(
        "ticker", "trade_date", "target").toPandas()
    data = scores.merge(targets, on=["ticker", "trade_date"])
    ridge = training.ridge_regress(spark, sf_dir).toPandas().set_index("ticker")
    for ticker, g in data[~data.is_holdout].groupby("ticker"):
        z, y = np.array(g.scores.tolist()), g.target.to_numpy()
        zc, yc = z - z.mean(0), y - y.mean()
        w = np.linalg.solve(zc.T @ zc + np.eye(z.shape[1]), zc.T @ yc)
        b = y.mean() - z.mean(0) @ w
        np.testing.assert_allclose(ridge.loc[ticker, "coef"], w, rtol=1e-7, atol=1e-9)
        assert abs(ridge.loc[ticker, "intercept"] - b) < 1e-7 * max(1.0, abs(b))


def test_knn_matches_brute_force(spark, sf_dir):
    preds = training.knn_regress(spark, sf_dir).toPandas()
    scores = training.pca_transform(spark, sf_dir).toPandas()
    targets = training.split_rows(training.inputs.clean_bars(spark, sf_dir),
                                  training.supported_tickers(spark, sf_dir)).select(
        "ticker", "trade_date", "target").toPandas()
    data = scores.merge(targets, on=["ticker", "trade_date"])
    checked = 0
    for ticker, g in data.groupby("ticker"):
        tr = g[~g.is_holdout].sort_values("trade_date")
        te = g[g.is_holdout]
        p = np.array(tr.scores.tolist())
        got = preds[preds.ticker == ticker].set_index("trade_date").prediction
        for row in te.itertuples():
            d = ((p - np.array(row.scores)) ** 2).sum(1)
            idx = np.argsort(d, kind="stable")[:5]
            assert abs(got.loc[row.trade_date] - tr.target.to_numpy()[idx].mean()) < 1e-9
            checked += 1
    assert checked > 0


def learnable(n=1000, seed=7):
    """A seeded mean-reverting series of features and next values (made up for the test)."""
    rng = np.random.default_rng(seed)
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = 0.8 * x[t - 1] + rng.normal()
    z = np.column_stack([x, np.roll(x, 1), rng.normal(size=n)])
    y = 100 + 0.8 * x * 5 + rng.normal(scale=0.5, size=n)
    return z[:800], y[:800], z[800:], y[800:]


def test_models_learn_a_known_function():
    z, y, zt, yt = learnable()
    baseline = np.mean((yt - y.mean()) ** 2)
    base, fitted = trees.fit_xgb_like(z, y)
    assert np.mean((base + sum(trees.predict_tree(t, zt) for t in fitted) - yt) ** 2) < baseline / 2
    base, fitted = trees.fit_lgbm_like(z, y)
    assert np.mean((base + sum(trees.predict_tree(t, zt) for t in fitted) - yt) ** 2) < baseline / 2
    forest = trees.fit_forest_trees(z, y, range(20))
    rf = np.mean([trees.predict_tree(t, zt) for t in forest], axis=0)
    assert np.mean((rf - yt) ** 2) < baseline / 2
    assert rf.min() >= y.min() and rf.max() <= y.max()
    beta, gamma, intercept = kernels.fit_svr(z, y)
    assert np.mean((kernels.predict_svr(z[beta != 0], beta[beta != 0], gamma, intercept, zt) - yt) ** 2) < baseline / 2


@pytest.mark.parametrize("c", [1.0, 100.0])
def test_kernel_regression_is_optimal(c):
    z, y, _, _ = learnable(seed=5)
    z, y = np.vstack([z, z[:50]]), np.concatenate([y, y[:50] + 1.0])     # repeated rows with other labels
    beta, gamma, intercept = kernels.fit_svr(z, y, c=c, epsilon=0.1)
    error = y - kernels.predict_svr(z, beta, gamma, intercept, z)
    assert abs(beta.sum()) < 1e-4 and np.abs(beta).max() <= c
    free = (np.abs(beta) > 1e-4) & (np.abs(beta) < c - 1e-4)
    np.testing.assert_allclose(error[free], 0.1 * np.sign(beta[free]), atol=1e-5)
    assert (np.abs(error[beta == 0]) <= 0.1 + 1e-5).all()
    at_limit = np.abs(beta) >= c - 1e-4
    assert (error[at_limit] * np.sign(beta[at_limit]) >= 0.1 - 1e-5).all()


@pytest.mark.parametrize("level", [0.01, 1.0, 100.0, 10_000.0])
def test_kernel_regression_converges_at_every_price_level(level):
    z, y, _, _ = learnable(seed=6)
    y = y * level
    beta, gamma, intercept = kernels.fit_svr(z, y, max_steps=60)
    error = y - kernels.predict_svr(z, beta, gamma, intercept, z)
    free = (np.abs(beta) > 1e-4) & (np.abs(beta) < 100 - 1e-4)
    np.testing.assert_allclose(error[free], 0.1 * np.sign(beta[free]), atol=1e-6 * max(1.0, y.std()))


def test_a_model_without_solution_leaves_the_others():
    z, y, _, _ = learnable(n=200)

    def hopeless(z, y):
        raise np.linalg.LinAlgError("singular")

    marked = models.fit_or_mark(models._kernel_rows, hopeless, z, y, ticker="A", model="SVR")
    fitted = models.fit_or_mark(models._boosted_rows, trees.fit_xgb_like, z, y, ticker="A", model="XGBoost")
    stored = pd.concat(marked + fitted)
    assert set(stored[stored.model == "SVR"].kind) == {"failed"} and len(marked) == 1
    assert set(stored[stored.model == "XGBoost"].kind) == {"node", "meta"}


def test_a_series_with_one_training_row_is_trained_beside_others(spark):
    draws = np.random.default_rng(5)
    bars = []  # made up: 52 bars give two feature rows, one of them hold-out
    for ticker, n in (("SHORT", 52), ("LONG", 120)):
        closes = 50 + draws.normal(size=n).cumsum()
        bars += [(ticker, dt.date(2023, 1, 2) + dt.timedelta(i), c, c + 1, c - 1, c, 1000 + i, 0.0, 0.0, i) for i, c in enumerate(closes.tolist())]
    clean = spark.createDataFrame(bars, "ticker string, trade_date date, open double, high double, low double, close double, "
                                        "volume bigint, dividends double, stock_splits double, ingest_seq bigint")
    trained = training.train(spark, clean, tempfile.mkdtemp(prefix="short-series-")).toPandas()
    n_train = trained.groupby("ticker").n_train.first()
    assert n_train["SHORT"] == 1 and n_train["LONG"] == 56
    assert set(trained[trained.ticker == "LONG"].model) == set(schema.MODELS)
    ridge = trained[(trained.ticker == "SHORT") & (trained.model == "Ridge")].iloc[0]
    known, last = (bars[50][5], bars[51][5])
    assert np.isclose(ridge.mse, (last - known) ** 2)  # a single label is all there is to forecast


def test_kernel_regression_of_few_and_equal_rows():
    assert kernels.fit_svr(np.zeros((0, 3)), np.zeros(0))[0].size == 0
    for rows in (1, 40):
        beta, _, intercept = kernels.fit_svr(np.ones((rows, 3)), np.full(rows, 7.0))
        assert not beta.any() and abs(intercept - 7.0) <= 0.1


def test_forest_is_repeatable_and_batch_independent():
    z, y, zt, _ = learnable(seed=3)
    a = trees.fit_forest_trees(z, y, range(10))
    b = trees.fit_forest_trees(z, y, range(5)) + trees.fit_forest_trees(z, y, range(5, 10))
    for t1, t2 in zip(a, b):
        np.testing.assert_array_equal(trees.predict_tree(t1, zt), trees.predict_tree(t2, zt))


def test_metrics_and_ranking_laws(spark, sf_dir):
    res = training.train_ticker_models(spark, sf_dir).toPandas()
    preds = training.score_models(spark, sf_dir).toPandas()
    for (ticker, model), g in preds.groupby(["ticker", "model"]):
        r = res[(res.ticker == ticker) & (res.model == model)].iloc[0]
        mse = np.mean((g.actual - g.prediction) ** 2)
        assert abs(r.mse - mse) < 1e-9 * max(1, mse)
        assert abs(r.r2 - (1 - mse / np.var(g.actual))) < 1e-9
        assert r.n_test == len(g)
    board = training.model_leaderboard(spark, sf_dir).toPandas()
    for ticker, g in board.groupby("ticker"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (np.diff(g.mse.to_numpy()) >= 0).all()
    best = training.best_model(spark, sf_dir).toPandas()
    assert set(best.ticker) == set(board.ticker)


def test_rows_are_sorted_once_for_all_boosted_trees(monkeypatch):
    z, y = _rows_of_trees()
    sorts, own = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda *a, **k: sorts.append("lexsort") or own(*a, **k))
    sorted_rows = trees.sorted_rows
    monkeypatch.setattr(trees, "sorted_rows", lambda x: sorts.append("rows") or sorted_rows(x))
    trees.fit_xgb_like(z, y)
    assert sorts == ["rows"]


def test_a_split_is_the_best_of_all():
    z, y = _rows_of_trees()
    _, (tree, *_) = trees.fit_xgb_like(z, y, rounds=1, depth=2, base=100.0)
    g = 100.0 - y
    gain = lambda rows: g[rows].sum() ** 2 / (rows.sum() + 1)
    rows = np.ones(y.size, dtype=bool)
    for node in (0, tree["left"][0]):
        cuts = [(gain(rows & (z[:, f] <= v)) + gain(rows & (z[:, f] > v)), f, v) for f in range(z.shape[1]) for v in z[rows, f] if v < z[rows, f].max()]
        _, feature, below = max(cuts)
        assert tree["feature"][node] == feature
        np.testing.assert_array_equal(z[rows, feature] <= tree["threshold"][node], z[rows, feature] <= below)
        rows &= z[:, feature] <= below


def test_leafwise_trees_of_constant_inputs_predict_the_mean():
    y = np.arange(50.0)
    base, fitted = trees.fit_lgbm_like(np.zeros((50, 3)), y)
    assert base == y.mean() and all(t["feature"].tolist() == [-1] for t in fitted)
    np.testing.assert_allclose(base + sum(trees.predict_tree(t, np.zeros((1, 3))) for t in fitted), y.mean())


def _rows_of_trees():
    draws = np.random.default_rng(8)
    z = draws.normal(size=(90, 3))
    return z, 100 + 4 * z[:, 0] - 3 * (z[:, 1] > 0) + draws.normal(size=90)
