"""Jobs over the bar deliveries: typing, cleaning, quality and indicators.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import schema
from tickcast.operators import clean as clean_ops
from tickcast.operators import completeness, quality
from tickcast.operators import features as feat
from tickcast.operators.indicators import AVERAGES, add_indicators
from tickcast.plans import inputs
from tickcast.session import job_dir
from tickcast.sources import bars as bar_source
from tickcast.sources import merge, tables

INDICATOR_COLUMNS = {
    "returns": ["close", "returns"],
    "moving_averages": ["ma5", "ma20", "ma50"],
    "gain_loss": ["gain", "loss"],
    "rsi": ["rsi"],
    "ema": ["ema12", "ema26"],
    "macd": ["macd"],
    "macd_signal": ["signal_line"],
    "rolling_std": ["bb_std"],
    "bollinger_bands": ["bb_middle", "bb_upper", "bb_lower"],
    "volume_averages": ["volume_ma5", "volume_ma20"],
    "volatility": ["volatility"],
    "next_close_target": ["target"],
}


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars: one row per distinct delivery of a parseable row.

    Writes the typed table partitioned by ticker and the quarantine table of
    unreadable rows with their reason, then returns the typed table read back.
    """
    out = job_dir(spark, data_dir, "ingest")
    bar_source.write_ingested(tables.read_raw_bars(spark, data_dir), f"{out}/bars", f"{out}/quarantine")
    typed = spark.read.schema(bar_source.TYPED_SCHEMA).parquet(f"{out}/bars")
    return typed.select(*bar_source.TYPED_BAR_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows (unreadable bar time) with their reason."""
    return bar_source.quarantine_rows(tables.read_raw_bars(spark, data_dir))


def merge_bar_deliveries(spark: SparkSession, data_dir: str, boundaries: list[int] | None = None) -> DataFrame:
    """The bars table after applying all deliveries in ingest order, batch by batch."""
    rows = inputs.deliveries(spark, data_dir)
    edges = boundaries or merge.default_boundaries(rows)
    return merge.merge_batches(spark, rows, job_dir(spark, data_dir, "merged_bars", "bars"), edges)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.clean_bars(spark, data_dir).select(*clean_ops.CLEAN_COLUMNS)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.series_profile(inputs.clean_bars(spark, data_dir))


def current_price(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None) -> DataFrame:
    clean = clean_ops.filter_range(inputs.clean_bars(spark, data_dir), tickers, start, end)
    return clean_ops.current_price(clean)


def filter_ticker_range(spark: SparkSession, data_dir: str, tickers=None,
                        start=inputs.TRAIN_START, end=inputs.TRAIN_END) -> DataFrame:
    """Clean bars of the chosen tickers (default: all) in [start, end)."""
    clean = inputs.clean_bars(spark, data_dir)
    return clean_ops.filter_range(clean, tickers, start, end).select(*clean_ops.CLEAN_COLUMNS)


def changed_tickers_since(spark: SparkSession, data_dir: str, cutoff_seq: int | None = None,
                          start=inputs.TRAIN_START, end=inputs.TRAIN_END) -> DataFrame:
    """Tickers to retrain: trade dates in range first delivered after ``cutoff_seq``.

    The default cutoff is the median ``ingest_seq``, a stand-in for the
    previous run's high-water mark.
    """
    rows = inputs.typed_rows(spark, data_dir)
    if cutoff_seq is None:
        cutoff_seq = rows.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    return clean_ops.new_dates_since(rows, cutoff_seq, start, end)


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading days that each series lacks although its exchange was open, to be requested again."""
    return completeness.series_completeness(inputs.clean_bars(spark, data_dir), tables.read_tickers(spark, data_dir))


# --- quality -----------------------------------------------------------------

def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(inputs.deliveries(spark, data_dir))


def _value_issue(issue_type: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.value_issue_rows(inputs.clean_bars(spark, data_dir), issue_type)
    job.__name__ = f"dq_{issue_type.lower()}"
    job.__doc__ = f"Clean bars reported as {issue_type}."
    return job


dq_missing = _value_issue("Missing")
dq_invalid_prices = _value_issue("Invalid_Prices")
dq_invalid_volume = _value_issue("Invalid_Volume")
dq_invalid_high_low = _value_issue("Invalid_HL")


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.summary(inputs.deliveries(spark, data_dir), inputs.clean_bars(spark, data_dir))


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gate(inputs.clean_bars(spark, data_dir))


def quality_counts(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None) -> DataFrame:
    deliv = clean_ops.filter_range(inputs.deliveries(spark, data_dir), tickers, start, end)
    clean = clean_ops.filter_range(inputs.clean_bars(spark, data_dir), tickers, start, end)
    return quality.quality_counts(deliv, clean)


# --- indicators --------------------------------------------------------------

def enriched_usable(spark: SparkSession, data_dir: str, averages: bool = True) -> DataFrame:
    return add_indicators(inputs.usable_bars(spark, data_dir), averages=averages)


def _indicator(name: str):
    cols = INDICATOR_COLUMNS[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        enriched = enriched_usable(spark, data_dir, averages=not set(AVERAGES).isdisjoint(cols))
        return enriched.select("ticker", "trade_date", *cols)
    job.__name__ = name
    job.__doc__ = f"Per usable series and bar: {', '.join(cols)}."
    return job


returns = _indicator("returns")
moving_averages = _indicator("moving_averages")
gain_loss = _indicator("gain_loss")
rsi = _indicator("rsi")
ema = _indicator("ema")
macd = _indicator("macd")
macd_signal = _indicator("macd_signal")
rolling_std = _indicator("rolling_std")
bollinger_bands = _indicator("bollinger_bands")
volume_averages = _indicator("volume_averages")
volatility = _indicator("volatility")
next_close_target = _indicator("next_close_target")


def price_change_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable bar but the first: its close as the forecast, the previous close as current."""
    from pyspark.sql import Window
    w = Window.partitionBy("ticker").orderBy("trade_date")
    bars = inputs.usable_bars(spark, data_dir)
    return (bars.select("ticker", "trade_date", F.col("close").alias("forecast"),
                        F.lag("close").over(w).alias("current"))
            .where(F.col("current").isNotNull()))


# --- feature table -----------------------------------------------------------

def feature_table(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None) -> DataFrame:
    return feat.feature_table(inputs.clean_bars(spark, data_dir), tickers, start, end)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched bars of all series, ungated, without any null; counts derived columns."""
    enriched = add_indicators(inputs.clean_bars(spark, data_dir))
    kept = feat.complete_rows(enriched)
    n_derived = sum(F.col(c).isNotNull().cast("int") for c in schema.DERIVED)
    return kept.select("ticker", "trade_date", "close", n_derived.cast("int").alias("n_derived"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_vectors(feature_table(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str,
                        start=inputs.TRAIN_START, end=inputs.TRAIN_END) -> DataFrame:
    split = feat.with_split(feature_table(spark, data_dir, start=start, end=end))
    return split.select("ticker", "trade_date", F.col("row_no").cast("int"), "is_holdout")


def min_history_gate(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None,
                     min_rows: int = 30) -> DataFrame:
    clean = clean_ops.filter_range(inputs.clean_bars(spark, data_dir), tickers, start, end)
    usable = quality.gate(clean).where("is_valid").select("ticker")
    features = feat.feature_table(clean)
    return feat.min_history(features, usable, min_rows)


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows joined to separately computed labels by ticker and date."""
    features = feature_table(spark, data_dir).drop("target")
    labels = feat.next_close(inputs.usable_bars(spark, data_dir))
    return features.join(labels, ["ticker", "trade_date"]).select(
        "ticker", "trade_date", "target_date", "target")
