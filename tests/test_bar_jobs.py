"""Bar jobs against their DuckDB statements, on a scale folder and on the odd tables."""

import pytest

from tickcast.operators import completeness
from tickcast.plans import bar_jobs as jobs
from tickcast.plans import bar_jobs_sql as sql
from tests.helpers import assert_same, duck

CASES = [
    ("ingest_daily_bars", ["ingest_seq"]),
    ("dedup_keep_first", ["ticker", "trade_date"]),
    ("series_profile", ["ticker"]),
    ("current_price", ["ticker"]),
    ("series_completeness", ["ticker"]),
    ("dq_duplicates", ["ingest_seq"]),
    ("dq_missing", ["ticker", "trade_date"]),
    ("dq_invalid_prices", ["ticker", "trade_date"]),
    ("dq_invalid_volume", ["ticker", "trade_date"]),
    ("dq_invalid_high_low", ["ticker", "trade_date"]),
    ("dq_summary", ["ticker", "issue_type"]),
    ("dq_gate", ["ticker"]),
    ("returns", ["ticker", "trade_date"]),
    ("moving_averages", ["ticker", "trade_date"]),
    ("gain_loss", ["ticker", "trade_date"]),
    ("rsi", ["ticker", "trade_date"]),
    ("ema", ["ticker", "trade_date"]),
    ("macd", ["ticker", "trade_date"]),
    ("macd_signal", ["ticker", "trade_date"]),
    ("rolling_std", ["ticker", "trade_date"]),
    ("bollinger_bands", ["ticker", "trade_date"]),
    ("volume_averages", ["ticker", "trade_date"]),
    ("volatility", ["ticker", "trade_date"]),
    ("next_close_target", ["ticker", "trade_date"]),
    ("feature_table", ["ticker", "trade_date"]),
    ("drop_incomplete", ["ticker", "trade_date"]),
    ("select_features", ["ticker", "trade_date"]),
    ("align_labels", ["ticker", "trade_date"]),
    ("chronological_split", ["ticker", "trade_date"]),
    ("min_history_gate", ["ticker"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, keys):
    result = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir, getattr(sql, f"{name.upper()}_SQL"))
    assert_same(result, expected, keys, rtol=1e-9, atol=1e-7)


def test_filter_ticker_range(spark, data_dir):
    result = jobs.filter_ticker_range(spark, data_dir)
    assert_same(result, duck(data_dir, sql.FILTER_TICKER_RANGE_SQL), ["ticker", "trade_date"])


def test_quality_counts(spark, data_dir):
    result = jobs.quality_counts(spark, data_dir)
    assert_same(result, duck(data_dir, sql.QUALITY_CHECK_RUN_SQL), ["ticker"])


def test_days_of_absent_and_delisted_tickers(spark):
    day = lambda n: f"2024-01-{n:02d}"
    bars = spark.createDataFrame([("A", day(2), 1.0), ("A", day(3), None), ("A", day(5), 1.0), ("B", day(4), 1.0), ("C", day(8), 1.0)],
                                 "ticker string, d string, close double").selectExpr("ticker", "date(d) as trade_date", "close")
    tickers = spark.createDataFrame([("A", "X", day(1), None), ("B", "X", day(3), day(4)), ("C", "Y", day(1), None), ("N", "X", day(4), None),
                                     ("O", "Z", day(1), None)], "ticker string, exchange string, a string, b string").selectExpr(
                                         "ticker", "exchange", "date(a) as listed_on", "date(b) as delisted_on")
    got = {r.ticker: (r.n_expected, [d.day for d in r.missing_dates]) for r in completeness.series_completeness(bars, tickers).collect()}
    assert got == {"A": (4, [4]), "B": (2, [3]), "C": (1, []), "N": (2, [4, 5]), "O": (0, [])}
