"""Clean bars: one row per ticker and trade date, the first arrival wins.

A provider redelivers some dates later, sometimes with revised values; the
series keeps the earliest delivery (smallest ``ingest_seq``) and never lets
a later one replace it, even when the later one looks better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast import schema

CLEAN_COLUMNS = ["ticker", "trade_date", *schema.BAR_VALUE_COLUMNS, "ingest_seq"]


def keep_first(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the smallest-``ingest_seq`` row for each ticker and trade date.

    Written as an aggregate (``min_by``) rather than a ranking window so that
    repeated deliveries of one date are combined map-side before the shuffle.
    """
    carried = [*schema.BAR_VALUE_COLUMNS, "ingest_seq", *extra]
    first = F.min_by(F.struct(*[F.col(c) for c in carried]), F.col("ingest_seq")).alias("first")
    return (rows.groupBy("ticker", "trade_date").agg(first)
            .select("ticker", "trade_date", *[F.col(f"first.{c}").alias(c) for c in carried]))


def filter_range(bars: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Tickers (exact match) and ``start <= trade_date < end``; apply before any window."""
    cond = F.lit(True)
    if tickers is not None:
        cond = cond & F.col("ticker").isin(list(tickers))
    if start is not None:
        cond = cond & (F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("trade_date") < F.lit(end).cast("date"))
    return bars.where(cond)


def series_profile(clean: DataFrame) -> DataFrame:
    """Per ticker: number of clean bars, first and last trade date."""
    return clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def current_price(clean: DataFrame) -> DataFrame:
    """Close of each ticker's last clean bar, even when null or invalid."""
    last = F.max_by(F.struct("trade_date", "close"), F.col("trade_date")).alias("last")
    return (clean.groupBy("ticker").agg(last)
            .select("ticker", F.col("last.trade_date").alias("last_date"),
                    F.col("last.close").alias("current_price")))


def new_dates_since(rows: DataFrame, cutoff_seq: int, start=None, end=None) -> DataFrame:
    """Tickers whose clean bars gained trade dates after deliveries up to ``cutoff_seq``.

    Since the first arrival wins, an already-seen date never changes; a date
    is new exactly when its first delivery came after the cutoff. So one
    aggregate (the smallest ``ingest_seq`` per date) answers it without
    building both versions of the table.
    """
    in_range = filter_range(rows, None, start, end)
    first_seq = in_range.groupBy("ticker", "trade_date").agg(F.min("ingest_seq").alias("first_seq"))
    return (first_seq.where(F.col("first_seq") > F.lit(cutoff_seq))
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_new_bars"), F.min("trade_date").alias("first_new_date")))
