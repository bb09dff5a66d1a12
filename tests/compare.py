"""Helpers to compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["landing_files", "video_snapshots", "monitor_metrics", "table_files", "job_runs"]


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((str(type(x)), "" if x is None else str(x)) for x in row)


def same_rows(left, right, rel=1e-9):
    """True when both are the same multiset of rows (floats within ``rel``)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if p == q:
                continue
            if p[0] == "f" and q[0] == "f" and isinstance(p[1], float) and isinstance(q[1], float) \
                    and math.isclose(p[1], q[1], rel_tol=max(rel, 1e-8), abs_tol=1e-9):
                continue
            return False, f"first difference: {x} vs {y}"
    return True, ""
