"""Helpers shared by the tests: data location, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["adsb_feed", "delivery_log", "adsb_archive", "sector_catalogue", "sector_capacity", "price_ticks", "text_lines",
                  "count_archive"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rounded(v, digits: int):
    if isinstance(v, float):
        if v == 0 or not math.isfinite(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return [_rounded(x, digits) for x in v]
    if isinstance(v, dict):
        return {k: _rounded(x, digits) for k, x in v.items()}
    return v


def rows_of(columns: list[str], records, digits: int = 9) -> list[str]:
    """Canonical JSON text of each row, floats rounded to ``digits`` significant digits, sorted."""
    out = []
    for rec in records:
        row = {c: _rounded(_plain(v), digits) for c, v in zip(columns, rec)}
        out.append(json.dumps(row, sort_keys=True, default=str))
    return sorted(out)


def compare(sdf, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Compare a Spark result with a DuckDB statement as multisets of rows."""
    ours_cols = list(sdf.columns)
    ours = [tuple(r) for r in sdf.collect()]
    res = con.execute(sql)
    theirs_cols = [d[0] for d in res.description]
    theirs = res.fetchall()
    if ours_cols != theirs_cols:
        return False, f"columns differ: {ours_cols} vs {theirs_cols}"
    a, b = rows_of(ours_cols, ours, digits), rows_of(theirs_cols, theirs, digits)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb)[:3]
    only_b = sorted(sb - sa)[:3]
    return False, f"{len(a)} vs {len(b)} rows; ours only: {only_a}; sql only: {only_b}"
