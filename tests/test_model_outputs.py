"""What is read from scores and from the model store, against NumPy over every row."""

import os

import numpy as np
import pytest

from tickcast import schema
from tickcast.operators import features as feat
from tickcast.plans import inputs, training
from tickcast.sources import model_store
from tests.test_models import numpy_pca


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def scored(spark, sf_dir):
    return training.score_models(spark, sf_dir).toPandas()


@pytest.fixture(scope="module")
def ranked(scored):
    """Per ticker, (error, place, model) of each model from the lowest error on."""
    out = {}
    for (ticker, model), g in scored.groupby(["ticker", "model"]):
        out.setdefault(ticker, []).append((np.mean((g.actual - g.prediction) ** 2), schema.MODEL_ORDER[model], model))
    return {t: sorted(own) for t, own in out.items()}


def test_scaled_values_and_scores_of_every_row(spark, sf_dir):
    rows = training.split_rows(inputs.clean_bars(spark, sf_dir)).toPandas()
    scaled = training.scaler_transform(spark, sf_dir).toPandas()
    scores = training.pca_transform(spark, sf_dir).toPandas()
    assert len(scaled) == len(scores) == len(rows) > 0
    merged = rows.merge(scaled, on=["ticker", "trade_date"]).merge(scores, on=["ticker", "trade_date"])
    for _, g in merged.groupby("ticker"):
        x, held = np.array(g.features.tolist()), g.is_holdout.to_numpy()
        mean, std, _, ev, _, axes, k = numpy_pca(x[~held])
        z = (x - mean) / std
        np.testing.assert_allclose(np.array(g.scaled.tolist()), z, rtol=1e-8, atol=1e-8)
        for j in range(k):
            if min(abs(ev[j] - ev[i]) for i in range(len(ev)) if i != j) > 1e-6 * ev[0]:  # else the axis isn't unique
                np.testing.assert_allclose([s[j] for s in g.scores], z @ axes[j], rtol=1e-6, atol=1e-6)


def test_rankings(spark, sf_dir, ranked):
    top = training.three_best_models(spark, sf_dir).toPandas()
    best = training.best_model(spark, sf_dir).toPandas().set_index("ticker")
    assert set(best.index) == set(ranked) == set(top.ticker)
    for ticker, own in ranked.items():
        g = top[top.ticker == ticker].sort_values("rank")
        assert list(g.model) == [m for *_, m in own[:3]]
        np.testing.assert_allclose(g.mse, [e for e, *_ in own[:3]])
        assert best.loc[ticker, "best_model"] == own[0][2]


def test_last_forecast_and_chart(spark, sf_dir, scored, ranked):
    forecast = training.next_day_forecast(spark, sf_dir).toPandas().set_index("ticker")
    chart = training.actual_vs_top_models(spark, sf_dir).toPandas()
    for ticker, own in ranked.items():
        rows = scored[scored.ticker == ticker]
        last = rows[rows.model == own[0][2]].sort_values("trade_date").iloc[-1]
        assert (forecast.loc[ticker, "feature_date"], forecast.loc[ticker, "prediction"]) == (last.trade_date, last.prediction)
        expected = {(r.trade_date, r.model, r.actual, r.prediction) for r in rows[rows.model.isin([m for *_, m in own[:3]])].itertuples()}
        mine = chart[chart.ticker == ticker]
        assert {(r.trade_date, r.model, r.actual, r.prediction) for r in mine.itertuples()} == expected and len(mine) == len(expected)


def test_win_counts(spark, sf_dir):
    metrics = model_store.load(spark, training.trained_store(spark, sf_dir), "metrics").toPandas()
    metrics["place"] = metrics.model.map(schema.MODEL_ORDER)
    metrics["rank"] = metrics.sort_values(["mse", "place"]).groupby("ticker").cumcount() + 1
    got = training.model_win_counts(spark, sf_dir).toPandas().set_index("model")
    for model, g in metrics.groupby("model"):
        row = got.loc[model]
        assert (row.n_tickers, row.n_best) == (len(g), (g["rank"] == 1).sum())
        np.testing.assert_allclose([row.mean_rank, row.mean_mse, row.mean_r2], [g["rank"].mean(), g.mse.mean(), g.r2.mean()])


def test_sizes_of_stored_models(spark, sf_dir):
    store = training.trained_store(spark, sf_dir)
    rows = model_store.load(spark, store, "models").toPandas()
    k = model_store.load(spark, store, "pca").toPandas().set_index("ticker").k
    got = training.stored_model_sizes(spark, sf_dir).toPandas()
    assert len(got) == 6 * len(k) > 0
    for r in got.itertuples():
        own = rows[(rows.ticker == r.ticker) & (rows.model == r.model) & rows.kind.isin(["node", "point"])]
        assert r.n_stored == {"Ridge": k[r.ticker], "KNN": r.n_train}.get(r.model, len(own))
        assert r.unit == training.STORED_UNITS[r.model]


def test_drift_since_training(spark, sf_dir):
    got = training.feature_drift_since_training(spark, sf_dir).toPandas()
    trained = training.split_rows(inputs.clean_bars(spark, sf_dir), training.supported_tickers(spark, sf_dir)).where("not is_holdout").toPandas()
    rows = feat.feature_table(inputs.clean_bars(spark, sf_dir), None, inputs.TRAIN_START).toPandas()
    rows = rows[rows.trade_date.astype(str) >= inputs.TRAIN_END]
    expected = {}
    for ticker, g in trained.groupby("ticker"):
        x, later = np.array(g.features.tolist()), rows[rows.ticker == ticker]
        scale = np.where(x.std(0) > 0, x.std(0), 1)
        for i, feature in enumerate(schema.FEATURES if len(later) else []):
            v = later[feature].to_numpy()
            outside = (v < x[:, i].min() - 1e-9 * scale[i]) | (v > x[:, i].max() + 1e-9 * scale[i])
            expected[ticker, feature] = len(v), (v.mean() - x[:, i].mean()) / scale[i], outside.mean()
    assert {(r.ticker, r.feature) for r in got.itertuples()} == set(expected) and expected
    for r in got.itertuples():
        np.testing.assert_allclose([r.n_rows, r.mean_shift, r.outside_share], expected[r.ticker, r.feature], rtol=1e-7, atol=1e-9)
