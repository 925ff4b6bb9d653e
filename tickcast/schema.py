"""Column names, declared schemas and fixed orders shared by every job.

The feature order, the model order and the issue order are contracts: stored
scalers, PCA axes and models rely on the feature order, rankings break ties
by the model order, and reports list issue types in the issue order.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "ticker"
DATE = "trade_date"
SEQ = "ingest_seq"

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
DOUBLE_BAR_COLUMNS = ["open", "high", "low", "close", "dividends", "stock_splits"]

# The 18 model inputs, in the order every fitted artifact expects them.
FEATURES = [
    "open", "high", "low", "close", "volume", "returns", "ma5", "ma20", "ma50", "rsi",
    "macd", "signal_line", "bb_middle", "bb_upper", "bb_lower", "volume_ma5",
    "volume_ma20", "volatility",
]

# Columns derived from the bars; bb_std is derived but is not a feature.
DERIVED = [
    "returns", "ma5", "ma20", "ma50", "rsi", "macd", "signal_line", "bb_middle", "bb_std",
    "bb_upper", "bb_lower", "volume_ma5", "volume_ma20", "volatility", "target",
]

# The six regressors, in the order that breaks ties between equal errors.
MODELS = ["XGBoost", "LightGBM", "KNN", "RandomForest", "SVR", "Ridge"]
MODEL_ORDER = {name: i + 1 for i, name in enumerate(MODELS)}

# Quality issue types, in report order.
ISSUES = ["Duplicates", "Missing", "Invalid_Prices", "Invalid_Volume", "Invalid_HL"]
ISSUE_ORDER = {name: i + 1 for i, name in enumerate(ISSUES)}
BLOCKING_ISSUES = ISSUES[1:]

RAW_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("supported", T.BooleanType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

# Clean bars as written to CSV and read back.
CSV_BARS = T.StructType(
    [T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in BAR_VALUE_COLUMNS]
)

CSV_FEATURES = T.StructType(
    [T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("target", T.DoubleType())]
)

CSV_ISSUES = T.StructType(
    [T.StructField("trade_date", T.DateType()), T.StructField("ingest_seq", T.LongType())]
    + [T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in BAR_VALUE_COLUMNS]
)

TABLE_SCHEMAS = {"daily_bars": RAW_BARS, "tickers": TICKERS, "forecast_requests": REQUESTS}
