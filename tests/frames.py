"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("raw_telemetry", "raw_machines", "raw_error_codes", "raw_sites", "incidents", "raw_telemetry_archive",
              "maintenance_intervals")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the raw tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        v = float(v)
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, digits: int = 10) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def spark_rows(sdf, digits: int = 10) -> list[tuple]:
    return rows_of(sdf.toPandas(), digits)


def duck_rows(con, sql: str, digits: int = 10) -> list[tuple]:
    return rows_of(con.sql(sql).df(), digits)


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.4e}"))
        else:
            key.append((2, repr(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_multiset(got: list[tuple], want: list[tuple], label: str = "") -> None:
    """Equal as multisets, doubles compared with a relative tolerance."""
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return
    exact_g, exact_w = Counter(g), Counter(w)
    missing = list((exact_w - exact_g).elements())[:5]
    extra = list((exact_g - exact_w).elements())[:5]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n missing: {missing}\n extra: {extra}")
