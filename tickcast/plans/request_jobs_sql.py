"""Reference SQL (DuckDB dialect) for the request jobs; see ``bar_jobs_sql``."""

from __future__ import annotations

from tickcast.operators.requests import WHITESPACE_CLASS
from tickcast.plans.bar_jobs_sql import TYPED_CTE

_TRIM = "regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.format(c=c, ws=WHITESPACE_CLASS)


def _date(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') AND substr({t}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


VALIDATED_CTE = f"""
req AS (
  SELECT DISTINCT request_id, submitted_at, {_trim('ticker')} AS ticker,
         {_date('start_date')} AS start_date, {_date('end_date')} AS end_date
  FROM forecast_requests
),
chk AS (
  SELECT r.*, (r.ticker IS NULL OR r.ticker = '') AS missing,
         r.ticker IN (SELECT ticker FROM tickers WHERE supported) AS supported,
         r.start_date IS NOT NULL AND r.end_date IS NOT NULL AS dates_ok
  FROM req r
),
validated AS (
  SELECT request_id, submitted_at, ticker, start_date, end_date,
    list_filter([
      CASE WHEN missing THEN 'ticker_missing' END,
      CASE WHEN NOT missing AND NOT coalesce(supported, false) THEN 'ticker_unsupported' END,
      CASE WHEN NOT dates_ok THEN 'bad_date_format' END,
      CASE WHEN dates_ok AND start_date >= end_date THEN 'start_not_before_end' END,
      CASE WHEN dates_ok AND CAST(end_date AS TIMESTAMPTZ) > submitted_at THEN 'end_in_future' END,
      CASE WHEN dates_ok AND end_date - start_date < 30 THEN 'span_under_30_days' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM chk
)
"""

VALIDATE_REQUESTS_SQL = "WITH " + VALIDATED_CTE.strip() + """
SELECT request_id, ticker, start_date, end_date, errors, len(errors) = 0 AS valid FROM validated"""

DEFAULT_DATE_RANGE_SQL = f"""
WITH req AS (
  SELECT DISTINCT request_id, submitted_at, start_date, end_date,
    CAST(timezone('UTC', submitted_at) AS DATE) AS d,
    start_date IS NULL OR {_trim('start_date')} = '' AS sf,
    end_date IS NULL OR {_trim('end_date')} = '' AS ef
  FROM forecast_requests
)
SELECT request_id,
  CASE WHEN sf THEN strftime(make_date(year(d) - 1, month(d), 1) + CAST(day(d) - 1 AS INTEGER), '%Y-%m-%d')
       ELSE start_date END AS start_date,
  CASE WHEN ef THEN strftime(d, '%Y-%m-%d') ELSE end_date END AS end_date,
  sf AS start_filled, ef AS end_filled
FROM req"""

REQUEST_ERROR_SUMMARY_SQL = "WITH " + VALIDATED_CTE.strip() + """,
days AS (SELECT *, CAST(timezone('UTC', submitted_at) AS DATE) AS submit_date FROM validated)
SELECT e.submit_date, e.error, count(*) AS n_requests, any_value(t.n_total) AS n_total
FROM (SELECT submit_date, unnest(errors) AS error FROM days) e
JOIN (SELECT submit_date, count(*) AS n_total FROM days GROUP BY 1) t USING (submit_date)
GROUP BY e.submit_date, e.error"""

_VALID_AND_CLEAN = "WITH " + TYPED_CTE.strip() + ",\n" + VALIDATED_CTE.strip() + """,
valid AS (SELECT * FROM validated WHERE len(errors) = 0)
"""

REQUEST_BARS_SQL = _VALID_AND_CLEAN + """
SELECT v.request_id, v.ticker, c.trade_date, c.open, c.high, c.low, c.close, c.volume,
       c.dividends, c.stock_splits
FROM valid v JOIN clean c ON c.ticker = v.ticker AND c.trade_date >= v.start_date
  AND c.trade_date < v.end_date"""

TICKERS_WITHOUT_DATA_SQL = _VALID_AND_CLEAN + """
SELECT v.request_id, v.ticker FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.ticker = v.ticker
                  AND c.trade_date >= v.start_date AND c.trade_date < v.end_date)"""
