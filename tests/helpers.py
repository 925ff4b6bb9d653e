"""Comparison of a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_bars", "tickers", "forecast_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rtol, atol) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        a = a.date() if hasattr(a, "hour") and a.hour == 0 and a.minute == 0 else a
        b = b.date() if hasattr(b, "hour") and b.hour == 0 and b.minute == 0 else b
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9, columns=None):
    """Rows of ``spark_df`` equal ``expected`` on ``columns`` (default: all of spark_df's)."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    rows_got = [tuple(_norm(v) for v in r) for r in got[columns].itertuples(index=False)]
    rows_exp = [tuple(_norm(v) for v in r) for r in expected[columns].itertuples(index=False)]
    key_idx = [columns.index(k) for k in keys]

    def key(r):
        return tuple(str(r[i]) for i in key_idx)

    got_map = {key(r): r for r in rows_got}
    exp_map = {key(r): r for r in rows_exp}
    assert len(got_map) == len(rows_got), "duplicate keys in the Spark result"
    assert len(exp_map) == len(rows_exp), "duplicate keys in the expected result"
    only_got = set(got_map) - set(exp_map)
    only_exp = set(exp_map) - set(got_map)
    assert not only_got and not only_exp, (
        f"{len(only_got)} rows only in Spark (e.g. {sorted(only_got)[:3]}), "
        f"{len(only_exp)} only expected (e.g. {sorted(only_exp)[:3]})")
    bad = []
    for k, r in got_map.items():
        e = exp_map[k]
        for c, a, b in zip(columns, r, e):
            if not _close(a, b, rtol, atol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(rows_got)
