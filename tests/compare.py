"""Compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_log", "txn_resend", "store_ref"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date) and isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows: list[dict], duck: pd.DataFrame, keys: list[str], rel: float = 1e-6) -> None:
    cols = list(duck.columns)
    duck_rows = [{c: _norm(r[c]) for c in cols} for r in duck.to_dict("records")]
    spark_rows = [{c: _norm(r[c]) for c in cols} for r in spark_rows]
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"

    def key(r):
        return tuple((r[k] is None, str(r[k]) if r[k] is not None else "") for k in keys)

    spark_rows.sort(key=key)
    duck_rows.sort(key=key)
    bad = []
    for s, d in zip(spark_rows, duck_rows):
        for c in cols:
            if not _close(s[c], d[c], rel):
                bad.append((c, s, d))
                break
        if len(bad) >= 3:
            break
    assert not bad, f"mismatches: {bad}"
