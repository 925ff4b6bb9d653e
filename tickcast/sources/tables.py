"""Readers for the three input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast import schema
from tickcast.sources import paths


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """The same table as a stream of its files, be it a folder of part files or single files beside others.

    ``options`` are those of Spark's file stream, such as the limit of a micro-batch.
    """
    stream = spark.readStream.schema(schema.TABLE_SCHEMAS[name]).options(**options)
    folder = f"{data_dir}/{name}.parquet"
    if paths.is_folder(spark, folder):
        return stream.parquet(folder)
    return stream.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickers")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")
