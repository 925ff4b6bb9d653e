"""The model store: parameter tables partitioned by ticker.

``scaler``, ``pca`` and ``models`` (see ``operators.models``) each hold one
partition per ticker; ``metrics`` holds the hold-out metrics of the last
training, ``series`` and ``trained_on`` what repeated runs have seen. Writes use dynamic partition overwrite, so saving a ticker
replaces exactly its own partitions and leaves every other ticker's alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import schema
from tickcast.operators.models import MODEL_ROW
from tickcast.sources import paths

SCHEMAS = {
    "scaler": ("ticker string, n_rows bigint, mean array<double>, scale array<double>, low array<double>, high array<double>, "
               "n_train bigint, train_start date, trained_through date"),
    "pca": ("ticker string, n_rows bigint, center array<double>, explained_variance array<double>, explained_variance_ratio array<double>, "
            "components array<array<double>>, k int, total_ratio double, trained_through date"),
    "models": MODEL_ROW,
    "predictions": "ticker string, model string, model_order int, trade_date date, actual double, prediction double",
    "metrics": ("ticker string, model string, model_order int, n_train bigint, n_test bigint, k int, train_start date, train_end date, "
                "mse double, r2 double"),
    "series": "ticker string, status string, n_bars bigint, n_feature_rows bigint, fingerprint string",
    "trained_on": "ticker string, fingerprint string",
}


def table_path(store: str, name: str) -> str:
    return f"{store}/{name}"


def save(df: DataFrame, store: str, name: str) -> None:
    """Replace the partitions of the tickers present in ``df``."""
    (df.repartition("ticker").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ticker").parquet(table_path(store, name)))


def mark_trained(spark: SparkSession, store: str) -> None:
    """Records that every table of the store is written; a stop before this leaves the store untrained.

    Writes that replace single partitions leave no marker of their own.
    """
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(table_path(store, "trained"))


def is_trained(spark: SparkSession, store: str) -> bool:
    return paths.is_complete(spark, table_path(store, "trained"))


def load(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store; empty if nothing has been stored yet."""
    if paths.exists(spark, table_path(store, name)):
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(store, name))
    return spark.createDataFrame([], SCHEMAS[name])


def inventory(spark: SparkSession, store: str) -> DataFrame:
    """One row per ticker and stored artifact, with the last training date."""
    scaler = load(spark, store, "scaler").select("ticker", F.lit("scaler").alias("artifact"),
                                                 "trained_through")
    pca = load(spark, store, "pca").select("ticker", F.lit("pca").alias("artifact"), "trained_through")
    trained = scaler.select("ticker", "trained_through")
    models = (load(spark, store, "models").where("not kind <=> 'failed'").select("ticker", F.col("model").alias("artifact"))
              .distinct().join(trained, "ticker", "left"))
    return scaler.unionByName(pca).unionByName(models)


def availability(spark: SparkSession, store: str, tickers: DataFrame) -> DataFrame:
    """Per requested ticker: 'ok' when scaler, PCA and at least one model are stored.

    ``models`` lists the stored model names in model order; empty when missing.
    """
    inv = inventory(spark, store)
    per = inv.groupBy("ticker").agg(
        F.max((F.col("artifact") == "scaler").cast("int")).alias("has_scaler"),
        F.max((F.col("artifact") == "pca").cast("int")).alias("has_pca"),
        F.collect_set(F.when(F.col("artifact").isin(schema.MODELS), F.col("artifact"))).alias("names"))
    order = F.array(*[F.lit(m) for m in schema.MODELS])
    ordered = F.filter(order, lambda m: F.array_contains(F.col("names"), m))
    ok = (F.col("has_scaler") == 1) & (F.col("has_pca") == 1) & (F.size(ordered) > 0)
    return (tickers.join(per, "ticker", "left")
            .select("ticker", F.when(F.coalesce(ok, F.lit(False)), F.lit("ok")).otherwise(F.lit("missing"))
                    .alias("status"),
                    F.when(F.coalesce(ok, F.lit(False)), ordered)
                    .otherwise(F.array().cast("array<string>")).alias("models")))
