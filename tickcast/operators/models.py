"""The six regressors per ticker, fitted and scored as grouped Spark jobs.

Models are tables. Every model row carries the ticker and model name, so a
model set is one partition of one table:

* Ridge: one ``linear`` row (``value`` intercept, ``vec`` coefficients), fitted
  from grouped sums of products and a k x k solve per ticker.
* KNN: its ``point`` rows are the training scores and labels.
* XGBoost, LightGBM, RandomForest: ``node`` rows per tree plus one ``meta`` row
  (``value`` the starting score).
* SVR: ``point`` rows (support vectors with ``value`` as coefficient) plus one
  ``meta`` row (``value`` the intercept, ``threshold`` the kernel gamma).

A model that could not be fitted leaves one ``failed`` row and nothing else; the
ticker's other models and all other tickers are unaffected.

Trees and the kernel machine are fitted in NumPy inside tasks that Spark
groups by ticker (forests also by tree batch); scoring joins query rows to
model rows by ticker, spreading a heavily queried ticker over buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast import schema
from tickcast.functions import kernels, trees

MAX_K = len(schema.FEATURES)
RIDGE_ALPHA = 1.0
FOREST_TREES = 100
FOREST_BATCH = 10
KNN_NEIGHBOURS = 5

MODEL_ROW = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("point_date", T.DateType()),
])
MODEL_COLUMNS = [f.name for f in MODEL_ROW.fields]


def _dtype(t: T.DataType) -> str:
    if isinstance(t, T.DoubleType):
        return "float64"
    if isinstance(t, (T.IntegerType, T.LongType)):
        return "int64"
    return "object"


def empty_frame(struct: T.StructType) -> pd.DataFrame:
    """A typed empty frame; grouped Python tasks must not return untyped empty columns."""
    return pd.DataFrame({f.name: pd.Series([], dtype=_dtype(f.dataType)) for f in struct.fields})


def _frame(rows: dict, n: int, **const) -> pd.DataFrame:
    data = {c: rows.get(c, [None] * n) for c in MODEL_COLUMNS if c not in const}
    df = pd.DataFrame(data)
    for c, v in const.items():
        df[c] = v
    return df[MODEL_COLUMNS]


def spread(df: DataFrame, *keys: str, groups: int = 0) -> DataFrame:
    """Hash-partition by ``keys`` into at least the session's shuffle partition count.

    Grouped Python stages are CPU-bound while their input is small in bytes;
    an explicit partition count keeps adaptive execution from coalescing them
    into a handful of tasks, and the grouping reuses this partitioning. With
    ``groups`` known, twice that many partitions keep hash collisions from
    stacking several heavy groups into one task.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * groups)
    return df.repartition(n, *keys)


def _matrix(pdf: pd.DataFrame, col: str = "scores") -> np.ndarray:
    vals = pdf[col].tolist()
    if not vals:
        return np.zeros((0, 0))
    return np.array([np.asarray(v, dtype=float) for v in vals])


# --- Ridge ---------------------------------------------------------------------

def fit_ridge(train: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge from grouped sums: (Zc'Zc + alpha I) w = Zc'yc, intercept unpenalised."""
    z = F.col("scores")
    pairs = [(i, j) for i in range(MAX_K) for j in range(i, MAX_K)]
    aggs = ([F.count(F.lit(1)).alias("n"), F.max(F.size(z)).alias("k"), F.sum("target").alias("sy")]
            + [F.sum(F.get(z, i)).alias(f"sz{i}") for i in range(MAX_K)]
            + [F.sum(F.get(z, i) * F.col("target")).alias(f"szy{i}") for i in range(MAX_K)]
            + [F.sum(F.get(z, i) * F.get(z, j)).alias(f"szz{i}_{j}") for i, j in pairs])
    sums = train.groupBy("ticker").agg(*aggs).select(
        "ticker", "n", "k", "sy",
        F.array(*[F.col(f"sz{i}") for i in range(MAX_K)]).alias("sz"),
        F.array(*[F.col(f"szy{i}") for i in range(MAX_K)]).alias("szy"),
        F.array(*[F.col(f"szz{i}_{j}") for i, j in pairs]).alias("szz"))

    def solve(pdf_iter):
        for pdf in pdf_iter:
            out = []
            for r in pdf.itertuples(index=False):
                k, n = int(r.k), float(r.n)
                a = np.zeros((k, k))
                pos = 0
                for i in range(MAX_K):
                    for j in range(i, MAX_K):
                        if i < k and j < k:
                            a[i, j] = a[j, i] = r.szz[pos]
                        pos += 1
                zbar = np.array(r.sz[:k], dtype=float) / n
                ybar = r.sy / n
                a_c = a - n * np.outer(zbar, zbar) + alpha * np.eye(k)
                b_c = np.array(r.szy[:k], dtype=float) - n * zbar * ybar
                w = np.linalg.solve(a_c, b_c) if k else np.zeros(0)
                out.append({"ticker": r.ticker, "intercept": float(ybar - zbar @ w),
                            "coef": w.tolist()})
            yield pd.DataFrame(out, columns=["ticker", "intercept", "coef"])

    return sums.mapInPandas(solve, "ticker string, intercept double, coef array<double>")


def ridge_rows(ridge: DataFrame) -> DataFrame:
    return ridge.select(
        "ticker", F.lit("Ridge").alias("model"), F.lit("linear").alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in MODEL_ROW.fields[3:9]],
        F.col("intercept").alias("value"), F.col("coef").alias("vec"),
        F.lit(None).cast("date").alias("point_date"))


def knn_rows(train: DataFrame) -> DataFrame:
    return train.select(
        "ticker", F.lit("KNN").alias("model"), F.lit("point").alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in MODEL_ROW.fields[3:9]],
        F.col("target").alias("value"), F.col("scores").alias("vec"),
        F.col("trade_date").alias("point_date"))


# --- boosted trees and kernel machine: one task per ticker ---------------------

def _boosted_rows(fit, z: np.ndarray, y: np.ndarray, **names) -> list[pd.DataFrame]:
    base, fitted = fit(z, y)
    rows = trees.tree_rows(fitted)
    return [_frame(rows, len(rows["tree"]), kind="node", **names), _frame({"value": [base]}, 1, kind="meta", **names)]


def _kernel_rows(fit, z: np.ndarray, y: np.ndarray, **names) -> list[pd.DataFrame]:
    beta, gamma, intercept = fit(z, y)
    sv = np.nonzero(beta)[0]
    return [_frame({"value": beta[sv].tolist(), "vec": [z[i].tolist() for i in sv]}, sv.size, kind="point", **names),
            _frame({"value": [intercept], "threshold": [gamma]}, 1, kind="meta", **names)]


def fit_or_mark(rows_of, fit, z: np.ndarray, y: np.ndarray, **names) -> list[pd.DataFrame]:
    """The model's rows, or its ``failed`` row when these training rows have no numerical solution."""
    try:
        return rows_of(fit, z, y, **names)
    except (ArithmeticError, np.linalg.LinAlgError):
        return [_frame({}, 1, kind="failed", **names)]


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    ticker = pdf["ticker"].iloc[0]
    pdf = pdf.sort_values("trade_date")
    z, y = _matrix(pdf), pdf["target"].to_numpy(dtype=float)
    return pd.concat(fit_or_mark(_boosted_rows, trees.fit_xgb_like, z, y, ticker=ticker, model="XGBoost")
                     + fit_or_mark(_boosted_rows, trees.fit_lgbm_like, z, y, ticker=ticker, model="LightGBM")
                     + fit_or_mark(_kernel_rows, kernels.fit_svr, z, y, ticker=ticker, model="SVR"), ignore_index=True)


def _fit_forest_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    ticker = pdf["ticker"].iloc[0]
    batch = int(pdf["tree_batch"].iloc[0])
    pdf = pdf.sort_values("trade_date")
    z, y = _matrix(pdf), pdf["target"].to_numpy(dtype=float)
    ids = list(range(batch * FOREST_BATCH, min((batch + 1) * FOREST_BATCH, FOREST_TREES)))
    rows = trees.tree_rows(trees.fit_forest_trees(z, y, ids), first_tree=ids[0])
    out = [_frame(rows, len(rows["tree"]), ticker=ticker, model="RandomForest", kind="node")]
    if batch == 0:
        out.append(_frame({"value": [0.0]}, 1, ticker=ticker, model="RandomForest", kind="meta"))
    return pd.concat(out, ignore_index=True)


def fit_python_models(train: DataFrame) -> DataFrame:
    """Boosted trees, the kernel machine and the forest, as model rows."""
    cols = train.select("ticker", "trade_date", "scores", "target")
    boosted = spread(cols, "ticker").groupBy("ticker").applyInPandas(_fit_group, MODEL_ROW)
    n_batches = (FOREST_TREES + FOREST_BATCH - 1) // FOREST_BATCH
    batches = cols.withColumn("tree_batch", F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1))))
    forest = (spread(batches, "ticker", "tree_batch").groupBy("ticker", "tree_batch")
              .applyInPandas(_fit_forest_batch, MODEL_ROW))
    return boosted.unionByName(forest)


# --- scoring ---------------------------------------------------------------------

PACKED_FIELDS = ["tree", "node", "feature", "threshold", "left", "right", "value", "vec", "point_date"]


def pack(model_rows: DataFrame) -> DataFrame:
    """One row per ticker, model and row kind, each field collected into an array.

    Scoring repeats a ticker's model set once per query bucket; packed, that
    is a handful of rows instead of one row per tree node or neighbour point.
    All lists come from one aggregation, so their orders agree; nulls are
    replaced by fillers first (``collect_list`` would skip them and shift the
    lists), and no model kind reads a field it does not set.
    """
    fill = {"tree": F.lit(-1), "node": F.lit(-1), "feature": F.lit(-1), "left": F.lit(-1),
            "right": F.lit(-1), "threshold": F.lit(float("nan")), "value": F.lit(float("nan")),
            "vec": F.array().cast("array<double>"), "point_date": F.lit("1970-01-01").cast("date")}
    filled = model_rows.select("ticker", "model", "kind",
                               *[F.coalesce(F.col(c), fill[c]).alias(c) for c in PACKED_FIELDS])
    return filled.groupBy("ticker", "model", "kind").agg(
        *[F.collect_list(F.col(c)).alias(c) for c in PACKED_FIELDS])


def _unpack(packed: pd.DataFrame) -> pd.DataFrame:
    """The long model-row frame of one ticker from its packed rows."""
    parts = []
    for r in packed.itertuples(index=False):
        n = len(r.value)
        cols = {"model": [r.model] * n, "kind": [r.kind] * n}
        for c in PACKED_FIELDS:
            v = getattr(r, c)
            cols[c] = list(v) if c in ("vec", "point_date") else np.asarray(v)
        parts.append(pd.DataFrame(cols))
    if not parts:
        return pd.DataFrame({c: [] for c in ["model", "kind", *PACKED_FIELDS]})
    return pd.concat(parts, ignore_index=True)


def _inputs(queries: pd.DataFrame, models: pd.DataFrame, vector: str) -> np.ndarray:
    """Component scores of the query rows: given, or from raw features by the ticker's affine map."""
    x = _matrix(queries, vector)
    if vector == "scores":
        return x
    aff = models[models["kind"] == "affine"]
    k = int(aff["value"].iloc[0])
    flat = np.asarray(aff["vec"].iloc[0], dtype=float)
    w = flat[:k * x.shape[1]].reshape(k, x.shape[1])
    return x @ w.T + flat[k * x.shape[1]:]


def _score_group(id_cols, vector, queries: pd.DataFrame, models: pd.DataFrame, out_schema) -> pd.DataFrame:
    """Predict every query row with every model of one ticker."""
    empty = empty_frame(out_schema)
    if queries.empty or models.empty:
        return empty
    models = _unpack(models)
    if vector != "scores" and not (models["kind"] == "affine").any():
        return empty
    x = _inputs(queries, models, vector)
    ids = {c: queries[c].to_numpy() for c in id_cols}
    out = []
    for name, part in models.groupby("model"):
        meta = part[part["kind"] == "meta"]
        if name == "Ridge":
            lin = part[part["kind"] == "linear"]
            pred = float(lin["value"].iloc[0]) + x @ np.asarray(lin["vec"].iloc[0], dtype=float)
        elif name in ("XGBoost", "LightGBM", "RandomForest"):
            nodes = part[part["kind"] == "node"]
            if nodes.empty or meta.empty:
                continue
            fitted = trees.trees_from_rows(nodes)
            total = np.zeros(x.shape[0])
            cols = trees.column_major(x)
            for t in fitted:
                total += trees.predict_tree(t, x, cols)
            if name == "RandomForest":
                pred = total / len(fitted)
            else:
                pred = float(meta["value"].iloc[0]) + total
        elif name == "SVR":
            if meta.empty:
                continue
            pts = part[part["kind"] == "point"]
            sv = _matrix(pts, "vec") if len(pts) else np.zeros((0, x.shape[1]))
            pred = kernels.predict_svr(sv, pts["value"].to_numpy(dtype=float),
                                       float(meta["threshold"].iloc[0]), float(meta["value"].iloc[0]), x)
        elif name == "KNN":
            pts = part[part["kind"] == "point"]
            if len(pts) < KNN_NEIGHBOURS:
                continue
            pred = knn_predict(_matrix(pts, "vec"), pts["value"].to_numpy(dtype=float),
                               pts["point_date"].to_numpy(), x)
        else:
            continue
        out.append(pd.DataFrame({**ids, "model": name, "prediction": pred}))
    return pd.concat(out, ignore_index=True) if out else empty


def knn_predict(points: np.ndarray, labels: np.ndarray, dates: np.ndarray, x: np.ndarray,
                k: int = KNN_NEIGHBOURS, block: int = 512) -> np.ndarray:
    """Mean label of the k nearest points (Euclidean); equal distances prefer earlier dates.

    The k-th smallest distance is found by partial selection; only rows with
    a tie across that boundary fall back to a full stable sort.
    """
    order = np.argsort(dates, kind="stable")
    points, labels = points[order], labels[order]
    out = np.empty(x.shape[0])
    for s in range(0, x.shape[0], block):
        q = x[s:s + block]
        d2 = np.zeros((q.shape[0], points.shape[0]))
        for j in range(points.shape[1]):
            diff = q[:, j:j + 1] - points[None, :, j]
            d2 += diff * diff
        kth = np.partition(d2, k - 1, axis=1)[:, k - 1:k]
        mask = d2 <= kth
        counts = mask.sum(axis=1)
        res = np.where(mask, labels[None, :], 0.0).sum(axis=1) / k
        for r in np.nonzero(counts != k)[0]:
            res[r] = labels[np.argsort(d2[r], kind="stable")[:k]].mean()
        out[s:s + block] = res
    return out


def affine_rows(fused: DataFrame) -> DataFrame:
    """One model row per ticker carrying its scaler-and-PCA map: vec = W (k x 18, row-major) then b."""
    flat = F.concat(F.flatten(F.slice("w", 1, F.col("k"))), F.slice("b", 1, F.col("k")))
    return fused.select(
        "ticker", F.lit("_affine").alias("model"), F.lit("affine").alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in MODEL_ROW.fields[3:9]],
        F.col("k").cast("double").alias("value"), flat.alias("vec"),
        F.lit(None).cast("date").alias("point_date"))


def score(queries: DataFrame, model_rows: DataFrame, id_cols=("qid",), vector: str = "scores",
          rows_per_bucket: int = 20000) -> DataFrame:
    """(id columns, model, prediction) for every query row and stored model of its ticker.

    ``queries`` holds the id columns, ticker and ``vector``: component
    ``scores``, or raw ``features`` when ``model_rows`` include the ticker's
    affine map (see ``affine_rows``). A ticker with many query rows is split
    into buckets of about ``rows_per_bucket`` rows; its model rows are
    repeated once per bucket, so the work of a heavily queried ticker spreads
    over tasks and no task receives more than one bucket.
    """
    id_cols = list(id_cols)
    per_ticker = queries.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n")).select(
        "ticker", (F.floor((F.col("_n") - 1) / rows_per_bucket) + 1).cast("int").alias("_buckets"))
    per_ticker = per_ticker.checkpoint(eager=True)
    groups = int(per_ticker.agg(F.sum("_buckets")).first()[0] or 0)
    q = (queries.join(per_ticker, "ticker")
         .withColumn("bucket", F.pmod(F.xxhash64(*id_cols), F.col("_buckets")).cast("int"))
         .select("ticker", "bucket", *[c for c in id_cols if c != "ticker"], vector))
    m = (pack(model_rows).join(per_ticker, "ticker")
         .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
         .drop("_buckets"))
    out_schema = T.StructType([queries.schema[c] for c in id_cols] + [
        T.StructField("model", T.StringType()), T.StructField("prediction", T.DoubleType())])

    def run(qp: pd.DataFrame, mp: pd.DataFrame) -> pd.DataFrame:
        return _score_group(id_cols, vector, qp, mp, out_schema)

    return (spread(q, "ticker", "bucket", groups=groups).groupBy("ticker", "bucket")
            .cogroup(spread(m, "ticker", "bucket", groups=groups).groupBy("ticker", "bucket"))
            .applyInPandas(run, out_schema))
