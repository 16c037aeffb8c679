"""Row-by-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("seasonal_stats", "rosters", "contracts_raw")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key, columns=None, ordered=False):
    """Assert the Spark result equals the reference frame on ``columns``."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks {missing}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    key = [key] if isinstance(key, str) else list(key)
    if not ordered:
        got = got.sort_values(key, na_position="first").reset_index(drop=True)
        expected = expected.sort_values(key, na_position="first").reset_index(drop=True)
    else:
        expected = expected.reset_index(drop=True)
    bad = []
    for c in columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            if not _close(a, b):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, spark, reference): {bad[:10]}"
