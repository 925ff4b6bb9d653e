"""Training: features, chronological split, scaler, PCA, six models, metrics, store.

All tickers train together: every step is a grouped aggregate, a join by
ticker or a grouped Python task, and nothing loops over tickers on the
driver. The standardised and projected rows are checkpointed once (to the
shared checkpoint folder) because the six models and the scoring read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import schema
from tickcast.operators import drift, evaluate, models, preprocess
from tickcast.operators import features as feat
from tickcast.plans import inputs
from tickcast.session import job_dir
from tickcast.sources import model_store, tables



def supported_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_tickers(spark, data_dir).where("supported").select("ticker").distinct()


def split_rows(clean: DataFrame, tickers: DataFrame | None = None,
               start=inputs.TRAIN_START, end=inputs.TRAIN_END) -> DataFrame:
    """Feature vectors with ``row_no``, ``n_rows`` and ``is_holdout``, per usable ticker."""
    if tickers is not None:
        clean = clean.join(tickers.select("ticker"), "ticker", "left_semi")
    table = feat.feature_table(clean, None, start, end)
    split = feat.with_split(table)
    return split.select("ticker", "trade_date", "row_no", "n_rows", "is_holdout",
                        F.array(*[F.col(c) for c in schema.FEATURES]).alias("features"), "target")


def preprocess_rows(rows: DataFrame):
    """Fit scaler and PCA on training rows; return (scaler, pca, rows with ``scaled`` and ``scores``)."""
    train = rows.where(~F.col("is_holdout"))
    scaler = preprocess.fit_scaler(train)
    scaled = preprocess.standardise(rows, scaler)
    pca = preprocess.fit_pca(scaled.where(~F.col("is_holdout")))
    return scaler, pca, preprocess.project(scaled, pca)


def fit_models(train_scores: DataFrame) -> DataFrame:
    """All six models as model rows."""
    ridge = models.fit_ridge(train_scores)
    return (models.ridge_rows(ridge)
            .unionByName(models.knn_rows(train_scores))
            .unionByName(models.fit_python_models(train_scores)))


def holdout_predictions(scores: DataFrame, model_rows: DataFrame) -> DataFrame:
    """(ticker, model, model_order, trade_date, actual, prediction) on hold-out rows."""
    holdout = scores.where(F.col("is_holdout")).select("qid", "ticker", "trade_date", "scores", "target")
    preds = models.score(holdout.select("qid", "ticker", "scores"), model_rows)
    return (preds.join(holdout.select("qid", "ticker", "trade_date", "target"), "qid")
            .select("ticker", "model", evaluate.model_order_col().alias("model_order"), "trade_date",
                    F.col("target").alias("actual"), "prediction"))


def train(spark: SparkSession, clean: DataFrame, store: str, tickers: DataFrame | None = None,
          start=inputs.TRAIN_START, end=inputs.TRAIN_END) -> DataFrame:
    """Train, store and evaluate; returns one row per ticker and model with its metrics.

    The split rows, the two fitted transforms and the projected rows are
    checkpointed: each is read by several later steps, and the checkpoint
    cuts the lineage back to the raw deliveries.
    """
    rows = split_rows(clean, tickers, start, end).checkpoint(eager=True)
    train_part = rows.where(~F.col("is_holdout"))
    scaler = preprocess.fit_scaler(train_part).checkpoint(eager=True)
    scaled = preprocess.standardise(rows, scaler)
    pca = preprocess.fit_pca(scaled.where(~F.col("is_holdout"))).checkpoint(eager=True)
    scored = (preprocess.project(scaled, pca).withColumn("qid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    if scored.isEmpty():
        return spark.createDataFrame([], model_store.SCHEMAS["metrics"])
    train_rows = scored.where(~F.col("is_holdout"))
    span = train_rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_train"), F.min("trade_date").alias("train_start"),
        F.max("trade_date").alias("trained_through"))
    model_store.save(scaler.join(span, "ticker"), store, "scaler")
    model_store.save(pca.join(span.select("ticker", "trained_through"), "ticker"), store, "pca")
    model_store.save(fit_models(train_rows), store, "models")

    trained = span.select("ticker")
    stored = model_store.load(spark, store, "models").join(trained, "ticker", "left_semi")
    preds = holdout_predictions(scored, stored)
    model_store.save(preds, store, "predictions")
    preds = model_store.load(spark, store, "predictions").join(trained, "ticker", "left_semi")
    mets = evaluate.metrics(preds)
    summary = (mets.join(span, "ticker").join(pca.select("ticker", "k"), "ticker")
               .select("ticker", "model", evaluate.model_order_col().alias("model_order"),
                       "n_train", "n_test", "k", "train_start",
                       F.col("trained_through").alias("train_end"), "mse", "r2"))
    model_store.save(summary, store, "metrics")
    return model_store.load(spark, store, "metrics").join(trained, "ticker", "left_semi").select(
        "ticker", "model", "model_order", "n_train", "n_test", "k", "train_start", "train_end",
        "mse", "r2")


def store_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "model_store")


def trained_store(spark: SparkSession, data_dir: str) -> str:
    """The store of the supported tickers' models over the training range, trained if absent."""
    store = store_dir(spark, data_dir)
    if not model_store.is_trained(spark, store):
        train(spark, inputs.clean_bars(spark, data_dir), store, supported_tickers(spark, data_dir))
        model_store.mark_trained(spark, store)
    return store


def evaluated_store(spark: SparkSession, data_dir: str) -> str:
    """The store of every usable series' models, supported or not, trained if absent."""
    store = job_dir(spark, data_dir, "evaluated_models")
    if not model_store.is_trained(spark, store):
        train(spark, inputs.clean_bars(spark, data_dir), store)
        model_store.mark_trained(spark, store)
    return store


# --- jobs ------------------------------------------------------------------------

def train_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store models of every supported ticker; one row per ticker and model."""
    store = store_dir(spark, data_dir)
    metrics = train(spark, inputs.clean_bars(spark, data_dir), store, supported_tickers(spark, data_dir))
    model_store.mark_trained(spark, store)
    return metrics


def _prepared(spark: SparkSession, data_dir: str):
    rows = split_rows(inputs.clean_bars(spark, data_dir))
    return preprocess_rows(rows)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    scaler, _, _ = _prepared(spark, data_dir)
    return preprocess.scaler_long(scaler)


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, rows = _prepared(spark, data_dir)
    return rows.select("ticker", "trade_date", "is_holdout", "scaled")


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pca, _ = _prepared(spark, data_dir)
    return preprocess.components_long(pca)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pca, _ = _prepared(spark, data_dir)
    return pca.select("ticker", "k", "total_ratio")


def pca_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, rows = _prepared(spark, data_dir)
    return rows.select("ticker", "trade_date", "is_holdout", "scores")


def ridge_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, rows = _prepared(spark, data_dir)
    return models.fit_ridge(rows.where(~F.col("is_holdout")))


def _stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_store.load(spark, evaluated_store(spark, data_dir), "predictions")


def _model_predictions(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return (_stored_predictions(spark, data_dir).where(F.col("model") == name)
                .select("ticker", "trade_date", "prediction"))
    job.__name__ = name.lower()
    job.__doc__ = f"Hold-out predictions of the stored {name} models."
    return job


knn_regress = _model_predictions("KNN")
gbt_regularized = _model_predictions("XGBoost")
gbt_leafwise = _model_predictions("LightGBM")
random_forest = _model_predictions("RandomForest")
svr_rbf = _model_predictions("SVR")


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_predictions(spark, data_dir).select(
        "ticker", "model", "model_order", "trade_date", "actual", "prediction")


def metric_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.metrics(_stored_predictions(spark, data_dir)).select("ticker", "model", "n_test", "mse")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.metrics(_stored_predictions(spark, data_dir)).select("ticker", "model", "r2")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = evaluate.leaderboard(evaluate.metrics(_stored_predictions(spark, data_dir)))
    return ranked.select("ticker", "model", "rank", "mse", "r2")


def three_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_leaderboard(spark, data_dir).where(F.col("rank") <= 3).select("ticker", "model", "rank", "mse")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.best(evaluate.metrics(_stored_predictions(spark, data_dir)))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _stored_predictions(spark, data_dir)
    return evaluate.last_holdout_forecast(preds, evaluate.best(evaluate.metrics(preds)))


def actual_vs_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _stored_predictions(spark, data_dir)
    top = evaluate.leaderboard(evaluate.metrics(preds)).where(F.col("rank") <= 3)
    return preds.join(top.select("ticker", "model", "rank"), ["ticker", "model"]).select(
        "ticker", "trade_date", "model", "rank", "actual", "prediction")


def model_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across trained tickers: how often each model ranks first, and its mean rank, error and fit."""
    ranked = evaluate.leaderboard(model_store.load(spark, trained_store(spark, data_dir), "metrics"))
    return ranked.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count(F.when(F.col("rank") == 1, F.lit(1))).alias("n_best"),
        F.avg("rank").alias("mean_rank"), F.avg("mse").alias("mean_mse"), F.avg("r2").alias("mean_r2"))


def save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's inventory after training: one row per ticker and artifact."""
    return model_store.inventory(spark, trained_store(spark, data_dir))


#: What is stored of each model, and the model rows that are counted (a ridge has one coefficient per component).
STORED_UNITS = {"XGBoost": "tree_nodes", "LightGBM": "tree_nodes", "RandomForest": "tree_nodes", "SVR": "support_vectors",
                "KNN": "training_points", "Ridge": "coefficients"}


def stored_model_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and model, how many nodes, vectors, points or coefficients the store holds."""
    store = trained_store(spark, data_dir)
    unit = F.coalesce(*[F.when(F.col("model") == m, F.lit(u)) for m, u in STORED_UNITS.items()])
    stored = F.sum(F.when(F.col("kind") == "linear", F.size("vec")).when(F.col("kind").isin("node", "point"), 1).otherwise(0))
    sizes = model_store.load(spark, store, "models").where("kind != 'failed'").groupBy("ticker", "model").agg(stored.alias("n_stored"))
    return (sizes.join(model_store.load(spark, store, "scaler").select("ticker", "n_train"), "ticker")
            .select("ticker", "model", unit.alias("unit"), "n_stored", "n_train"))


def feature_drift_since_training(spark: SparkSession, data_dir: str, end: str = inputs.TRAIN_END) -> DataFrame:
    """How far the bars since the training range have moved away from it, per trained ticker and feature."""
    profile = model_store.load(spark, trained_store(spark, data_dir), "scaler")
    clean = inputs.clean_bars(spark, data_dir).join(profile.select("ticker"), "ticker", "left_semi")
    later = feat.feature_table(clean, None, inputs.TRAIN_START).where(F.col("trade_date") >= F.lit(end).cast("date"))
    return drift.feature_drift(later, profile)
