"""Reference SQL (DuckDB dialect) for the bar jobs, used by the tests as an
independent statement of what each job returns. Tables are views named
``daily_bars``, ``tickers`` and ``forecast_requests``.
"""

from __future__ import annotations

# Parseable rows, typed; NaN as NULL. The NaN test goes through text because
# DuckDB may fold isnan() to false from Parquet statistics that record no NaN.
TYPED_CTE = r"""
typed AS (
  SELECT ticker,
         CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) AS trade_date,
         (CASE WHEN substr(bar_time, 20, 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(substr(bar_time, 21, 2) AS INTEGER) * 60 + CAST(substr(bar_time, 24, 2) AS INTEGER))
           AS utc_offset_minutes,
         CASE WHEN isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE)) THEN NULL ELSE close END AS close,
         volume,
         CASE WHEN isnan(CAST(CAST(dividends AS VARCHAR) AS DOUBLE)) THEN NULL ELSE dividends END AS dividends,
         CASE WHEN isnan(CAST(CAST(stock_splits AS VARCHAR) AS DOUBLE)) THEN NULL ELSE stock_splits END AS stock_splits,
         ingest_seq, fetched_at
  FROM daily_bars
  WHERE regexp_full_match(bar_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
    AND try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') IS NOT NULL
),
deliv AS (SELECT DISTINCT * FROM typed),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingest_seq) AS rn FROM deliv)
  WHERE rn = 1
),
flagged AS (
  SELECT *,
    (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
       OR dividends IS NULL OR stock_splits IS NULL) AS is_missing,
    coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
       OR coalesce(close <= 0, false) AS is_invalid_prices,
    coalesce(volume <= 0, false) AS is_invalid_volume,
    coalesce(high < low, false) AS is_invalid_hl
  FROM clean
),
gate AS (
  SELECT ticker,
         count(*) FILTER (WHERE is_missing OR is_invalid_prices OR is_invalid_volume OR is_invalid_hl)
           AS n_blocking
  FROM flagged GROUP BY ticker
),
usable AS (SELECT c.* FROM clean c JOIN gate g USING (ticker) WHERE g.n_blocking = 0)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join([TYPED_CTE.strip(), *[c.strip() for c in ctes]]) + "\n"


# Indicator CTE over a bar set named by ``src``; EMAs null after a null close.
def _enriched_cte(src: str, name: str = "enriched") -> str:
    return f"""
{name}_a AS (
  SELECT *,
    close / nullif(lag(close) OVER w, 0) - 1 AS returns,
    CASE WHEN count(close) OVER (w ROWS 4 PRECEDING) = 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma5,
    CASE WHEN count(close) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
    CASE WHEN count(close) OVER (w ROWS 49 PRECEDING) = 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma50,
    greatest(coalesce(close - lag(close) OVER w, 0), 0) AS gain,
    greatest(coalesce(lag(close) OVER w - close, 0), 0) AS loss,
    CASE WHEN count(close) OVER (w ROWS 19 PRECEDING) = 20 THEN stddev_samp(close) OVER (w ROWS 19 PRECEDING) END AS bb_std,
    CASE WHEN count(volume) OVER (w ROWS 4 PRECEDING) = 5 THEN avg(volume) OVER (w ROWS 4 PRECEDING) END AS volume_ma5,
    CASE WHEN count(volume) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS volume_ma20,
    lead(close) OVER w AS target,
    max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS seen_null,
    list_reduce(list(close) OVER (w ROWS 235 PRECEDING), lambda acc, x: acc * (11.0 / 13.0) + x * (2.0 / 13.0)) AS e12,
    list_reduce(list(close) OVER (w ROWS 509 PRECEDING), lambda acc, x: acc * (25.0 / 27.0) + x * (2.0 / 27.0)) AS e26
  FROM {src}
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
{name}_b AS (
  SELECT *,
    count(*) OVER (w ROWS 13 PRECEDING) AS n14,
    CASE WHEN seen_null = 0 THEN e12 END AS ema12,
    CASE WHEN seen_null = 0 THEN e26 END AS ema26,
    CASE WHEN seen_null = 0 THEN e12 - e26 END AS macd
  FROM {name}_a
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
{name} AS (
  SELECT *,
    CASE WHEN n14 = 14 THEN
      100 * avg(gain) OVER (w ROWS 13 PRECEDING)
      / nullif(avg(gain) OVER (w ROWS 13 PRECEDING) + avg(loss) OVER (w ROWS 13 PRECEDING), 0) END AS rsi,
    CASE WHEN seen_null = 0 THEN
      list_reduce(list(macd) OVER (w ROWS 176 PRECEDING), lambda acc, x: acc * 0.8 + x * 0.2) END AS signal_line,
    ma20 AS bb_middle, ma20 + 2 * bb_std AS bb_upper, ma20 - 2 * bb_std AS bb_lower,
    bb_std / nullif(ma20, 0) AS volatility
  FROM {name}_b
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
"""


FEATURE_COLS = ("open, high, low, close, CAST(volume AS DOUBLE) AS volume, returns, ma5, ma20, ma50, rsi, "
                "macd, signal_line, bb_middle, bb_upper, bb_lower, volume_ma5, volume_ma20, volatility")
NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in (
    "open high low close volume dividends stock_splits returns ma5 ma20 ma50 rsi macd signal_line "
    "bb_middle bb_std bb_upper bb_lower volume_ma5 volume_ma20 volatility target").split())

ISSUE_SELECT = ("ticker, trade_date, ingest_seq, open, high, low, close, volume, dividends, "
                "stock_splits")

INGEST_DAILY_BARS_SQL = _with() + "SELECT * FROM deliv"

DEDUP_KEEP_FIRST_SQL = _with() + (
    "SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits, ingest_seq "
    "FROM clean")

SERIES_PROFILE_SQL = _with() + (
    "SELECT ticker, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date "
    "FROM clean GROUP BY ticker")

CURRENT_PRICE_SQL = _with() + (
    "SELECT ticker, max(trade_date) AS last_date, arg_max(close, trade_date) AS current_price "
    "FROM clean GROUP BY ticker")

FILTER_TICKER_RANGE_SQL = _with() + (
    "SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits, ingest_seq "
    "FROM clean WHERE trade_date >= DATE '2021-01-01' AND trade_date < DATE '2025-01-01'")

DQ_DUPLICATES_SQL = _with() + f"""
SELECT {ISSUE_SELECT}, 'Duplicates' AS issue_type FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS n FROM deliv) WHERE n > 1"""

DQ_MISSING_SQL = _with() + f"SELECT {ISSUE_SELECT}, 'Missing' AS issue_type FROM flagged WHERE is_missing"
DQ_INVALID_PRICES_SQL = _with() + (
    f"SELECT {ISSUE_SELECT}, 'Invalid_Prices' AS issue_type FROM flagged WHERE is_invalid_prices")
DQ_INVALID_VOLUME_SQL = _with() + (
    f"SELECT {ISSUE_SELECT}, 'Invalid_Volume' AS issue_type FROM flagged WHERE is_invalid_volume")
DQ_INVALID_HIGH_LOW_SQL = _with() + (
    f"SELECT {ISSUE_SELECT}, 'Invalid_HL' AS issue_type FROM flagged WHERE is_invalid_hl")

QUALITY_COUNTS_CTE = """
dup AS (
  SELECT ticker, sum(n) AS n_duplicates FROM (
    SELECT ticker, trade_date, count(*) AS n FROM deliv GROUP BY ALL) WHERE n > 1 GROUP BY ticker
),
counts AS (
  SELECT f.ticker, count(*) AS n_bars, coalesce(any_value(d.n_duplicates), 0) AS n_duplicates,
         count(*) FILTER (WHERE is_missing) AS n_missing,
         count(*) FILTER (WHERE is_invalid_prices) AS n_invalid_prices,
         count(*) FILTER (WHERE is_invalid_volume) AS n_invalid_volume,
         count(*) FILTER (WHERE is_invalid_hl) AS n_invalid_hl
  FROM flagged f LEFT JOIN dup d USING (ticker) GROUP BY f.ticker
)
"""

DQ_SUMMARY_SQL = _with(QUALITY_COUNTS_CTE) + """
SELECT * FROM (
  SELECT ticker, 'Duplicates' AS issue_type, 1 AS issue_order, n_duplicates AS n_rows FROM counts
  UNION ALL SELECT ticker, 'Missing', 2, n_missing FROM counts
  UNION ALL SELECT ticker, 'Invalid_Prices', 3, n_invalid_prices FROM counts
  UNION ALL SELECT ticker, 'Invalid_Volume', 4, n_invalid_volume FROM counts
  UNION ALL SELECT ticker, 'Invalid_HL', 5, n_invalid_hl FROM counts
) WHERE n_rows > 0"""

DQ_GATE_SQL = _with() + "SELECT ticker, n_blocking = 0 AS is_valid, n_blocking FROM gate"

QUALITY_CHECK_RUN_SQL = _with(QUALITY_COUNTS_CTE) + """
SELECT ticker, n_bars, n_duplicates, n_missing, n_invalid_prices, n_invalid_volume, n_invalid_hl,
       (n_missing + n_invalid_prices + n_invalid_volume + n_invalid_hl) = 0 AS is_valid
FROM counts"""

_USABLE_ENRICHED = _with(_enriched_cte("usable"))

RETURNS_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, close, returns FROM enriched"
MOVING_AVERAGES_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, ma5, ma20, ma50 FROM enriched"
GAIN_LOSS_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, gain, loss FROM enriched"
RSI_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, rsi FROM enriched"
EMA_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, ema12, ema26 FROM enriched"
MACD_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, macd FROM enriched"
MACD_SIGNAL_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, signal_line FROM enriched"
ROLLING_STD_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, bb_std FROM enriched"
BOLLINGER_BANDS_SQL = _USABLE_ENRICHED + (
    "SELECT ticker, trade_date, bb_middle, bb_upper, bb_lower FROM enriched")
VOLUME_AVERAGES_SQL = _USABLE_ENRICHED + (
    "SELECT ticker, trade_date, volume_ma5, volume_ma20 FROM enriched")
VOLATILITY_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, volatility FROM enriched"
NEXT_CLOSE_TARGET_SQL = _USABLE_ENRICHED + "SELECT ticker, trade_date, target FROM enriched"

FEATURE_TABLE_SQL = _USABLE_ENRICHED + (
    f"SELECT ticker, trade_date, {FEATURE_COLS}, target FROM enriched WHERE {NOT_NULL}")

DROP_INCOMPLETE_SQL = _with(_enriched_cte("clean")) + (
    f"SELECT ticker, trade_date, close, 15 AS n_derived FROM enriched WHERE {NOT_NULL}")

SELECT_FEATURES_SQL = _USABLE_ENRICHED + f"""
SELECT ticker, trade_date,
  [open, high, low, close, CAST(volume AS DOUBLE), returns, ma5, ma20, ma50, rsi, macd, signal_line,
   bb_middle, bb_upper, bb_lower, volume_ma5, volume_ma20, volatility] AS features, target
FROM enriched WHERE {NOT_NULL}"""

ALIGN_LABELS_SQL = _USABLE_ENRICHED + f"""
SELECT ticker, trade_date, target_date, target FROM (
  SELECT *, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS target_date FROM enriched)
WHERE {NOT_NULL}"""

_TRAIN_RANGE = _with("""
ranged AS (SELECT * FROM clean WHERE trade_date >= DATE '2021-01-01' AND trade_date < DATE '2025-01-01'),
rgate AS (
  SELECT ticker, bool_or(is_missing OR is_invalid_prices OR is_invalid_volume OR is_invalid_hl) AS bad
  FROM flagged WHERE trade_date >= DATE '2021-01-01' AND trade_date < DATE '2025-01-01' GROUP BY ticker
),
rusable AS (SELECT r.* FROM ranged r JOIN rgate g USING (ticker) WHERE NOT g.bad)
""", _enriched_cte("rusable", "renriched"), f"""
rfeatures AS (SELECT ticker, trade_date, {FEATURE_COLS}, target FROM renriched WHERE {NOT_NULL}),
rsplit AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no,
         count(*) OVER (PARTITION BY ticker) AS n_rows FROM rfeatures
)
""")

CHRONOLOGICAL_SPLIT_SQL = _TRAIN_RANGE + (
    "SELECT ticker, trade_date, CAST(row_no AS INTEGER) AS row_no, "
    "row_no > n_rows - CAST(ceil(n_rows / 5.0) AS BIGINT) AS is_holdout FROM rsplit")

MIN_HISTORY_GATE_SQL = _USABLE_ENRICHED + f"""
SELECT g.ticker, coalesce(n, 0) AS n_feature_rows, coalesce(n, 0) >= 30 AS accepted
FROM gate g LEFT JOIN (
  SELECT ticker, count(*) AS n FROM enriched WHERE {NOT_NULL} GROUP BY ticker) USING (ticker)
WHERE g.n_blocking = 0"""

SINK_RAW_CSV_SQL = _with() + (
    "SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits FROM usable")

SINK_ISSUES_CSV_SQL = _with() + f"""
SELECT ticker, issue_type, trade_date, ingest_seq, open, high, low, close, volume, dividends, stock_splits
FROM (
  SELECT {ISSUE_SELECT}, 'Duplicates' AS issue_type FROM (
    SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS n FROM deliv) WHERE n > 1
  UNION ALL SELECT {ISSUE_SELECT}, 'Missing' FROM flagged WHERE is_missing
  UNION ALL SELECT {ISSUE_SELECT}, 'Invalid_Prices' FROM flagged WHERE is_invalid_prices
  UNION ALL SELECT {ISSUE_SELECT}, 'Invalid_Volume' FROM flagged WHERE is_invalid_volume
  UNION ALL SELECT {ISSUE_SELECT}, 'Invalid_HL' FROM flagged WHERE is_invalid_hl
)"""

MERGE_BAR_DELIVERIES_SQL = _with() + (
    "SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits, ingest_seq, "
    "fetched_at FROM clean")

SERIES_COMPLETENESS_SQL = _with() + """, open_days AS (
  SELECT DISTINCT t.exchange, c.trade_date FROM clean c JOIN tickers t USING (ticker)
),
expected AS (
  SELECT t.ticker, o.trade_date, c.ticker IS NULL AS is_missing
  FROM tickers t JOIN open_days o ON o.exchange = t.exchange AND o.trade_date >= t.listed_on
    AND (t.delisted_on IS NULL OR o.trade_date <= t.delisted_on)
  LEFT JOIN clean c ON c.ticker = t.ticker AND c.trade_date = o.trade_date
)
SELECT t.ticker, count(e.trade_date) AS n_expected, count(e.trade_date) FILTER (WHERE is_missing) AS n_missing,
       coalesce(list(e.trade_date ORDER BY e.trade_date) FILTER (WHERE is_missing), []) AS missing_dates
FROM tickers t LEFT JOIN expected e USING (ticker) GROUP BY t.ticker"""
