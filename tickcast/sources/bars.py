"""Typing of raw bar deliveries.

A provider writes each bar's time as exchange-local midnight with its UTC
offset, e.g. ``2022-01-03 00:00:00-05:00``. The trade date is the date part
as written: converting to UTC would move Tokyo and Sydney bars to the
previous day. Rows whose time cannot be read go to a quarantine table with
their reason instead of the bars table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast import schema

BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"

TYPED_SCHEMA = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
    *[f for f in schema.RAW_BARS.fields if f.name not in ("ticker", "bar_time")],
    T.StructField("ticker", T.StringType()),
])

TYPED_BAR_COLUMNS = [
    "ticker", "trade_date", "utc_offset_minutes", "open", "high", "low", "close", "volume",
    "dividends", "stock_splits", "ingest_seq", "fetched_at",
]


def nan_to_null(col: str) -> Column:
    """NaN compares as larger than any number in Spark; treat it as missing instead."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col)).alias(col)


def with_parse(raw: DataFrame) -> DataFrame:
    """Add ``trade_date``, ``utc_offset_minutes`` and ``parse_error`` (null when parseable)."""
    bt = F.col("bar_time")
    well_formed = F.coalesce(bt.rlike(BAR_TIME_PATTERN), F.lit(False))
    day = F.when(well_formed, F.try_to_date(F.substring(bt, 1, 10), "yyyy-MM-dd"))
    sign = F.when(F.substring(bt, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (
        F.substring(bt, 21, 2).cast("int") * 60 + F.substring(bt, 24, 2).cast("int"))
    error = (
        F.when(bt.isNull() | (F.trim(bt) == ""), F.lit("empty_bar_time"))
        .when(~well_formed, F.lit("bad_bar_time_format"))
        .when(day.isNull(), F.lit("impossible_date"))
    )
    return (raw.withColumn("trade_date", day)
            .withColumn("utc_offset_minutes", F.when(day.isNotNull(), offset).cast("int"))
            .withColumn("parse_error", error))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Parseable rows with typed columns; repeated deliveries still present."""
    parsed = with_parse(raw).where(F.col("parse_error").isNull())
    cols = [F.col(c) if c not in schema.DOUBLE_BAR_COLUMNS else nan_to_null(c)
            for c in TYPED_BAR_COLUMNS]
    return parsed.select(*cols)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows whose ``bar_time`` cannot be read, with the reason."""
    return (with_parse(raw).where(F.col("parse_error").isNotNull())
            .select("ticker", "bar_time", "ingest_seq", "fetched_at",
                    F.col("parse_error").alias("reason")))


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per distinct ``ingest_seq`` of a parseable row.

    Rows that share an ``ingest_seq`` are the same delivery loaded twice, so
    any copy represents it; the aggregation combines copies map-side before
    the shuffle, which keeps a heavily repeated delivery cheap.
    """
    return typed_rows(raw).dropDuplicates(["ingest_seq"])


def write_ingested(raw: DataFrame, bars_path: str, quarantine_path: str) -> None:
    """Write the typed bars partitioned by ticker and the quarantine table."""
    (deliveries(raw).repartition("ticker")
     .write.mode("overwrite").partitionBy("ticker").parquet(bars_path))
    quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_path)
