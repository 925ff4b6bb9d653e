"""Which stored model sets can be used, over a small store made up for the test."""

from tickcast.sources import model_store


def test_availability_of_partial_sets(spark, tmp_path):
    store = str(tmp_path)
    every = ["whole", "no scaler", "no pca", "no model", "one model"]
    tables = {"scaler": [t for t in every if t != "no scaler"], "pca": [t for t in every if t != "no pca"]}
    for name, tickers in tables.items():
        model_store.save(spark.createDataFrame([(t, "2024-01-02") for t in tickers], "ticker string, trained_through string"), store, name)
    models = [(t, m) for t in ("whole", "no scaler", "no pca") for m in ("Ridge", "KNN", "XGBoost")] + [("one model", "SVR")]
    model_store.save(spark.createDataFrame(models, "ticker string, model string"), store, "models")
    asked = spark.createDataFrame([(t,) for t in [*every, "never trained", "WHOLE"]], "ticker string")
    got = {r.ticker: (r.status, r.models) for r in model_store.availability(spark, store, asked).collect()}
    missing = ("missing", [])
    assert got == {"whole": ("ok", ["XGBoost", "KNN", "Ridge"]), "one model": ("ok", ["SVR"]), "no scaler": missing,
                   "no pca": missing, "no model": missing, "never trained": missing, "WHOLE": missing}
