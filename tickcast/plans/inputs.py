"""Shared starting points of the jobs: deliveries, clean bars and usable series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.operators import clean as clean_ops
from tickcast.operators import quality
from tickcast.sources import bars as bar_source
from tickcast.sources import tables

# The training window of the batch job: [start, end).
TRAIN_START = "2021-01-01"
TRAIN_END = "2025-01-01"


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parseable bar rows with typed columns (repeated deliveries included)."""
    return bar_source.typed_rows(tables.read_raw_bars(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct delivery (``ingest_seq``) of a parseable bar."""
    return bar_source.deliveries(tables.read_raw_bars(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker and trade date: the first-arrived delivery."""
    return clean_ops.keep_first(typed_rows(spark, data_dir))


def usable_bars(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None) -> DataFrame:
    """Clean bars in range of tickers whose series passes the quality gate there."""
    in_range = clean_ops.filter_range(clean_bars(spark, data_dir), tickers, start, end)
    return quality.keep_valid_series(in_range)
