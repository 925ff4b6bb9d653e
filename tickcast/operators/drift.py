"""How far later feature rows lie from the training rows that stored models were fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast import schema

#: A value counts as outside when it passes the training range by more than this share of the scale.
TOLERANCE = 1e-9


def feature_drift(later: DataFrame, profile: DataFrame) -> DataFrame:
    """Per ticker and feature: the shift of the mean in training deviations, and the share of rows beyond the training range.

    ``later`` holds feature rows, ``profile`` the stored scaler with its smallest and largest values. One aggregation
    serves all features; it is spread to one row per feature only afterwards.
    """
    def outside(i: int, feature: str):
        slack = F.col("scale")[i] * TOLERANCE
        return F.avg(((F.col(feature) < F.col("lowest")[i] - slack) | (F.col(feature) > F.col("highest")[i] + slack)).cast("double"))

    rows = later.join(profile.select("ticker", "mean", "scale", F.col("low").alias("lowest"), F.col("high").alias("highest")), "ticker")
    shift = [F.avg((F.col(f) - F.col("mean")[i]) / F.col("scale")[i]) for i, f in enumerate(schema.FEATURES)]
    found = F.array(*[F.struct(F.lit(f).alias("feature"), shift[i].alias("mean_shift"), outside(i, f).alias("outside_share"))
                      for i, f in enumerate(schema.FEATURES)])
    per_ticker = rows.groupBy("ticker").agg(F.count("*").alias("n_rows"), found.alias("found"))
    return per_ticker.select("ticker", "n_rows", F.inline("found")).select("ticker", "feature", "n_rows", "mean_shift", "outside_share")
