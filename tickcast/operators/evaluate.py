"""Hold-out metrics, rankings and forecasts from scored predictions.

Ties between equal errors go to the earlier model in the fixed model
order (XGBoost, LightGBM, KNN, RandomForest, SVR, Ridge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import schema


def model_order_col(col: str = "model"):
    return F.coalesce(*[F.when(F.col(col) == m, F.lit(i + 1)) for i, m in enumerate(schema.MODELS)]
                      ).cast("int")


def metrics(predictions: DataFrame, keys=("ticker",)) -> DataFrame:
    """Per series and model: n_test, mse and r2 = 1 - SSE/SST (null when SST is 0)."""
    keys = list(keys)
    err = F.col("actual") - F.col("prediction")
    out = predictions.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.var_pop("actual").alias("_var"))
    return out.select(*keys, "model", "n_test", "mse",
                      F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
                      .alias("r2"))


def leaderboard(metric_rows: DataFrame, keys=("ticker",)) -> DataFrame:
    """Rank 1.. by ascending mse, ties to the earlier model order."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("mse").asc_nulls_last(), model_order_col())
    return metric_rows.withColumn("rank", F.row_number().over(w).cast("int"))


def best(metric_rows: DataFrame, keys=("ticker",)) -> DataFrame:
    """The rank-1 model per series, as an aggregate (no sort of the whole series)."""
    keys = list(keys)
    pick = F.min_by(F.struct("model", "mse"), F.struct("mse", model_order_col().alias("o")))
    return (metric_rows.where(F.col("mse").isNotNull()).groupBy(*keys).agg(pick.alias("b"))
            .select(*keys, F.col("b.model").alias("best_model"), F.col("b.mse").alias("mse")))


def last_holdout_forecast(predictions: DataFrame, best_models: DataFrame, keys=("ticker",)) -> DataFrame:
    """The best model's prediction on the last hold-out row, with that row's date."""
    keys = list(keys)
    chosen = predictions.join(best_models.select(*keys, F.col("best_model").alias("model")),
                              [*keys, "model"])
    last = F.max_by(F.struct("trade_date", "prediction"), F.col("trade_date"))
    return (chosen.groupBy(*keys).agg(F.first("model").alias("best_model"), last.alias("l"))
            .select(*keys, "best_model", F.col("l.trade_date").alias("feature_date"),
                    F.col("l.prediction").alias("prediction")))
