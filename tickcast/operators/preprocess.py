"""Standardisation and PCA fitted per ticker on training rows only.

Both fits are grouped aggregates (partial sums combine map-side, so a long
series costs no more than its rows): the scaler is ``avg`` and
``stddev_pop`` per feature, the PCA is the mean and the 171 sample
covariances of the standardised features. Only the 18 x 18
eigendecomposition per ticker runs in Python, on one row per ticker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast import schema

N_FEATURES = len(schema.FEATURES)
VARIANCE_KEPT = 0.95

PCA_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("explained_variance", T.ArrayType(T.DoubleType())),
    T.StructField("explained_variance_ratio", T.ArrayType(T.DoubleType())),
    T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("k", T.IntegerType()),
    T.StructField("total_ratio", T.DoubleType()),
])


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def fit_scaler(train: DataFrame, vector: str = "features") -> DataFrame:
    """Per ticker: ``n_rows`` and the arrays ``mean``, ``scale`` (population deviation; 0 becomes 1), ``low`` and ``high``."""
    x = F.col(vector)
    aggs = ([F.count(F.lit(1)).alias("n_rows")]
            + [F.avg(x[i]).alias(f"m{i}") for i in range(N_FEATURES)]
            + [F.stddev_pop(x[i]).alias(f"s{i}") for i in range(N_FEATURES)]
            + [F.array(*[f(x[i]) for i in range(N_FEATURES)]).alias(name) for name, f in (("low", F.min), ("high", F.max))])
    stats = train.groupBy("ticker").agg(*aggs)
    return stats.select(
        "ticker", "n_rows",
        F.array(*[F.col(f"m{i}") for i in range(N_FEATURES)]).alias("mean"),
        F.array(*[F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}"))
                  for i in range(N_FEATURES)]).alias("scale"), "low", "high")


def scaler_long(scaler: DataFrame) -> DataFrame:
    """One row per ticker and feature, in feature order."""
    names = F.array(*[F.lit(c) for c in schema.FEATURES])
    return (scaler.select("ticker", "n_rows", F.posexplode(F.arrays_zip(
        names.alias("feature"), F.col("mean").alias("mean"), F.col("scale").alias("scale")))
        .alias("pos", "s"))
        .select("ticker", F.col("s.feature").alias("feature"),
                (F.col("pos") + 1).cast("int").alias("feature_order"),
                F.col("s.mean").alias("mean"), F.col("s.scale").alias("scale"), "n_rows"))


def standardise(rows: DataFrame, scaler: DataFrame, vector: str = "features") -> DataFrame:
    """Add ``scaled``: (x - mean) / scale with the ticker's training statistics."""
    joined = rows.join(scaler.select("ticker", F.col("mean").alias("_mean"),
                                     F.col("scale").alias("_scale")), "ticker")
    scaled = F.zip_with(F.zip_with(F.col(vector), F.col("_mean"), lambda a, b: a - b),
                        F.col("_scale"), lambda a, b: a / b)
    return joined.withColumn("scaled", scaled).drop("_mean", "_scale")


def _eigen(pdf_iter):
    """Per ticker row: eigendecomposition of the covariance, sign rule, and k."""
    for pdf in pdf_iter:
        out = []
        for row in pdf.itertuples(index=False):
            cov = np.zeros((N_FEATURES, N_FEATURES))
            vals = list(row.cov)
            pos = 0
            for i in range(N_FEATURES):
                for j in range(i, N_FEATURES):
                    cov[i, j] = cov[j, i] = vals[pos]
                    pos += 1
            ev, vec = np.linalg.eigh(cov)
            order = np.argsort(ev)[::-1]
            ev = np.clip(ev[order], 0.0, None)
            vec = vec[:, order].T
            for r in range(vec.shape[0]):
                if vec[r, np.argmax(np.abs(vec[r]))] < 0:
                    vec[r] = -vec[r]
            total = ev.sum()
            ratio = ev / total if total > 0 else np.zeros_like(ev)
            cum = np.cumsum(ratio)
            k = int(min(np.searchsorted(cum, VARIANCE_KEPT, side="right") + 1, N_FEATURES))
            out.append({
                "ticker": row.ticker, "n_rows": int(row.n_rows), "center": list(row.center),
                "explained_variance": ev.tolist(), "explained_variance_ratio": ratio.tolist(),
                "components": vec.tolist(), "k": k, "total_ratio": float(cum[k - 1]),
            })
        yield pd.DataFrame(out, columns=[f.name for f in PCA_SCHEMA.fields])


def fit_pca(scaled_train: DataFrame) -> DataFrame:
    """Per ticker: centre, all 18 eigenvalues and axes (largest first), kept k.

    A single training row has no sample covariances; like constant features, it counts as without variance.
    """
    s = F.col("scaled")
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    aggs = ([F.count(F.lit(1)).alias("n_rows")]
            + [F.avg(s[i]).alias(f"c{i}") for i in range(N_FEATURES)]
            + [F.coalesce(F.covar_samp(s[i], s[j]), F.lit(0.0)).alias(f"v{i}_{j}") for i, j in pairs])
    stats = scaled_train.groupBy("ticker").agg(*aggs).select(
        "ticker", "n_rows",
        F.array(*[F.col(f"c{i}") for i in range(N_FEATURES)]).alias("center"),
        F.array(*[F.col(f"v{i}_{j}") for i, j in pairs]).alias("cov"))
    return principal_axes(stats)


def principal_axes(stats: DataFrame) -> DataFrame:
    """The PCA of (ticker, n_rows, center, cov) rows; ``cov`` is the upper triangle of the covariances, row by row."""
    return stats.select("ticker", "n_rows", "center", "cov").mapInPandas(_eigen, PCA_SCHEMA)


def components_long(pca: DataFrame, kept_only: bool = True) -> DataFrame:
    """One row per ticker and component (1..k, or all 18)."""
    rows = pca.select("ticker", "k", F.posexplode(F.arrays_zip(
        F.col("explained_variance").alias("ev"), F.col("explained_variance_ratio").alias("ratio"),
        F.col("components").alias("loadings"))).alias("pos", "c"))
    if kept_only:
        rows = rows.where(F.col("pos") < F.col("k"))
    return rows.select("ticker", (F.col("pos") + 1).cast("int").alias("component"),
                       F.col("c.ev").alias("explained_variance"),
                       F.col("c.ratio").alias("explained_variance_ratio"),
                       F.col("c.loadings").alias("loadings"))


def project(scaled_rows: DataFrame, pca: DataFrame) -> DataFrame:
    """Add ``scores``: the dot products of (scaled - centre) with the k kept axes."""
    p = pca.select("ticker", F.col("center").alias("_center"),
                   F.slice("components", 1, F.col("k")).alias("_axes"))
    joined = scaled_rows.join(p, "ticker")
    centred = F.zip_with(F.col("scaled"), F.col("_center"), lambda a, b: a - b)
    scores = F.transform(F.col("_axes"), lambda axis: dot(centred, axis))
    return joined.withColumn("scores", scores).drop("_center", "_axes")


def fused_map(scaler: DataFrame, pca: DataFrame) -> DataFrame:
    """Per ticker, the scaler and PCA folded into one affine map: scores = b + W x.

    W[j][i] = loading[j][i] / scale[i] and b[j] = -sum_i loading[j][i] *
    (mean[i] / scale[i] + centre[i]); rows beyond k are zero. Computed on one
    row per ticker.
    """
    s = scaler.select("ticker", F.col("mean").alias("_m"), F.col("scale").alias("_s"))
    p = pca.select("ticker", "k", "center", "components")
    j = p.join(s, "ticker")
    idx = F.sequence(F.lit(0), F.lit(N_FEATURES - 1))
    w = F.transform(F.col("components"), lambda axis, r: F.when(
        r < F.col("k"), F.zip_with(axis, F.col("_s"), lambda a, sc: a / sc)).otherwise(
        F.array_repeat(F.lit(0.0), N_FEATURES)))
    offset = F.transform(idx, lambda i: F.col("_m")[i] / F.col("_s")[i] + F.col("center")[i])
    b = F.transform(F.col("components"), lambda axis, r: F.when(
        r < F.col("k"), -dot(axis, offset)).otherwise(F.lit(0.0)))
    return j.select("ticker", "k", w.alias("w"), b.alias("b"))

