"""Which trading days a series lacks although its exchange was open.

No calendar is given: an exchange was open on the days on which any of its tickers has a bar. Each exchange has one
sorted list of such days, which grows with the years and not with the tickers, so a series' missing days are a
difference of two lists and no ticker is ever paired with every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_days(clean: DataFrame, tickers: DataFrame) -> DataFrame:
    """exchange and open_days, in ascending order."""
    days = clean.select("ticker", "trade_date").join(tickers.select("ticker", "exchange"), "ticker").select("exchange", "trade_date").distinct()
    return days.groupBy("exchange").agg(F.array_sort(F.collect_list("trade_date")).alias("open_days"))


def series_completeness(clean: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per ticker, the open days from its listing to its delisting, and those without a bar.

    A bar with missing or invalid values counts as present. A ticker without bars lacks every day.
    """
    present = clean.groupBy("ticker").agg(F.collect_set("trade_date").alias("present"))
    listed = lambda day: (F.coalesce(day >= F.col("listed_on"), F.lit(True)) & F.coalesce(day <= F.col("delisted_on"), F.lit(True)))
    none = F.array().cast("array<date>")
    expected = F.coalesce(F.filter("open_days", listed), none)
    return (tickers.join(open_days(clean, tickers), "exchange", "left").join(present, "ticker", "left")
            .withColumn("expected", expected).withColumn("missing_dates", F.array_except("expected", F.coalesce("present", none)))
            .select("ticker", F.size("expected").cast("long").alias("n_expected"), F.size("missing_dates").cast("long").alias("n_missing"), "missing_dates"))
