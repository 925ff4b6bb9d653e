"""Outputs built on serving: JSON records, overlap flags, changed tickers."""

import json
import os

import pytest

from tickcast.plans import bar_jobs
from tickcast.plans import bar_jobs_sql as sql
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("cutoff", [0, 1500])
def test_changed_tickers_match_two_builds(spark, small_dir, cutoff):
    got = bar_jobs.changed_tickers_since(spark, small_dir, cutoff_seq=cutoff)
    expected = duck(small_dir, sql._with() + f"""
, old AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingest_seq) AS rn
    FROM deliv WHERE ingest_seq <= {cutoff}) WHERE rn = 1),
ranged_new AS (SELECT * FROM clean WHERE trade_date >= DATE '2021-01-01' AND trade_date < DATE '2025-01-01'),
ranged_old AS (SELECT * FROM old WHERE trade_date >= DATE '2021-01-01' AND trade_date < DATE '2025-01-01')
SELECT n.ticker, count(*) AS n_new_bars, min(n.trade_date) AS first_new_date
FROM ranged_new n ANTI JOIN ranged_old o USING (ticker, trade_date)
GROUP BY n.ticker""")
    assert_same(got, expected, ["ticker"])
