"""Per-ticker quality counts kept current while bar deliveries stream in.

Each micro-batch is typed and written to its own folder of the deliveries
table, keyed by batch id, so a batch replayed after a restart overwrites
itself instead of adding rows. The counts of the tickers with new deliveries
are then taken from all their deliveries so far (a delivery repeated across
batches counts once), as a late delivery may change any earlier date.

A count reads what earlier batches stored. It therefore follows a batch only
when the batches have doubled since the last count, and the end of a run:
all counts of a run together read a small multiple of its deliveries, however
many batches there are, and a finished run leaves no delivery uncounted.
Every count writes a new version of the quality table, named after the last
batch that it covers; readers take the latest complete one. The stream's
checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import clean as clean_ops
from tickcast.operators import quality
from tickcast.sources import bars as bar_source
from tickcast.sources import paths, tables

BATCH_BYTES = 256 << 20

QUALITY_SCHEMA = ("ticker string, n_bars bigint, n_duplicates bigint, n_missing bigint, n_invalid_prices bigint, "
                  "n_invalid_volume bigint, n_invalid_hl bigint, is_valid boolean")


def bar_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The deliveries in micro-batches of about ``batch_bytes`` of files, at least one file each."""
    return tables.stream_table(spark, data_dir, "daily_bars", maxBytesPerTrigger=batch_bytes)


def _version(state: str, through: int) -> str:
    return f"{state}/quality_versions/through={through:010d}"


def _last(names: list[str]) -> int:
    """The highest number among folders named ``key=number``; -1 without any."""
    return max((int(name.split("=")[1]) for name in names if "=" in name), default=-1)


def counted_through(spark: SparkSession, state: str) -> int:
    """The last micro-batch that the quality table covers; -1 before the first count."""
    return _last([name for name in paths.children(spark, f"{state}/quality_versions")
                  if paths.is_complete(spark, f"{state}/quality_versions/{name}")])


def quality_table(spark: SparkSession, state: str) -> DataFrame:
    """The latest counts, one row per ticker; empty before the first count."""
    through = counted_through(spark, state)
    if through < 0:
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return spark.read.schema(QUALITY_SCHEMA).parquet(_version(state, through))


def count_deliveries(spark: SparkSession, state: str, through: int) -> None:
    """Write the quality table as of micro-batch ``through``; tickers without new deliveries keep their counts."""
    stored = spark.read.parquet(f"{state}/deliveries")
    touched = stored.where(F.col("batch_id") > counted_through(spark, state)).select("ticker").distinct()
    deliv = stored.drop("batch_id").dropDuplicates(["ingest_seq"]).join(touched, "ticker", "left_semi")
    counts = quality.quality_counts(deliv, clean_ops.keep_first(deliv))
    kept = quality_table(spark, state).join(touched, "ticker", "left_anti")
    counts.unionByName(kept).write.mode("overwrite").parquet(_version(state, through))


def update_quality(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    bar_source.deliveries(batch).write.mode("overwrite").parquet(f"{state}/deliveries/batch_id={batch_id:08d}")
    if batch_id + 1 >= 2 * (counted_through(spark, state) + 1):
        count_deliveries(spark, state, batch_id)


def run(spark: SparkSession, data_dir: str, state: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Consume every available delivery, then return the per-ticker quality table."""
    query = (bar_stream(spark, data_dir, batch_bytes).writeStream
             .foreachBatch(lambda df, i: update_quality(spark, df, i, state))
             .option("checkpointLocation", f"{state}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = _last(paths.children(spark, f"{state}/deliveries"))
    if last > counted_through(spark, state):
        count_deliveries(spark, state, last)
    return quality_table(spark, state)
