"""The feature table: 18 ordered features and the next-close label per bar.

A bar is kept only when none of its bar columns nor derived columns is
null, which drops each series' 49 warm-up bars and its last (unlabelled)
bar. The split into training and hold-out rows is chronological: the last
fifth of each series' feature rows is the hold-out, never a random sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import schema
from tickcast.operators import clean as clean_ops
from tickcast.operators import quality
from tickcast.operators.indicators import add_indicators

FEATURE_TABLE_COLUMNS = ["ticker", "trade_date", *schema.FEATURES, "target"]


def complete_rows(enriched: DataFrame) -> DataFrame:
    """Drop every enriched bar with a null in any bar or derived column."""
    return enriched.na.drop("any", subset=[*schema.BAR_VALUE_COLUMNS, *schema.DERIVED])


def to_feature_columns(rows: DataFrame, keys=("ticker",)) -> DataFrame:
    return rows.select(*keys, "trade_date",
                       *[F.col(c).cast("double").alias(c) for c in schema.FEATURES], "target")


def feature_table(clean: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Feature rows of every series that passes the quality gate over the range."""
    in_range = clean_ops.filter_range(clean, tickers, start, end)
    usable = quality.keep_valid_series(in_range)
    return to_feature_columns(complete_rows(add_indicators(usable)))


def dated_feature_table(clean: DataFrame, start=None, end=None) -> DataFrame:
    """The feature table with ``target_date``, the date of the bar whose close is the label."""
    usable = quality.keep_valid_series(clean_ops.filter_range(clean, None, start, end))
    w = Window.partitionBy("ticker").orderBy("trade_date")
    rows = complete_rows(add_indicators(usable.withColumn("target_date", F.lead("trade_date").over(w))))
    return to_feature_columns(rows, ("ticker", "target_date"))


def feature_vectors(features: DataFrame, keys=("ticker",)) -> DataFrame:
    """The 18 features as one ordered array plus the label."""
    return features.select(*keys, "trade_date",
                           F.array(*[F.col(c) for c in schema.FEATURES]).alias("features"),
                           "target")


def with_split(features: DataFrame, keys=("ticker",)) -> DataFrame:
    """Add ``row_no`` (1..n by date), ``n_rows`` and ``is_holdout`` (last ceil(n/5) rows)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("trade_date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = features.withColumns({"row_no": F.row_number().over(w), "n_rows": n})
    return out.withColumn(
        "is_holdout", F.col("row_no") > F.col("n_rows") - F.expr("(n_rows + 4) div 5"))


def min_history(features: DataFrame, usable_tickers: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per usable ticker: feature row count and whether it reaches ``min_rows``."""
    counts = features.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    return (usable_tickers.join(counts, "ticker", "left")
            .select("ticker", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_feature_rows"))
            .withColumn("accepted", F.col("n_feature_rows") >= min_rows))


def next_close(clean: DataFrame, keys=("ticker",)) -> DataFrame:
    """Label table: the next bar's date and close per bar."""
    w = Window.partitionBy(*keys).orderBy("trade_date")
    return clean.select(*keys, "trade_date",
                        F.lead("trade_date").over(w).alias("target_date"),
                        F.lead("close").over(w).alias("target"))
