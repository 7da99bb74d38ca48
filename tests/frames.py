"""Helpers to compare Spark results with DuckDB statements row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED = ("securities", "quotes", "checkpoint_pages", "labor_payloads", "labor_series",
          "search_interest", "earnings_events", "regime_snapshots")


def duck(landed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(landed_dir, name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    """Order by everything but floats first, as those may differ in the last digits."""
    row = sorted(row, key=lambda x: isinstance(x, float))
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def close_rows(a, b, tol=1e-6):
    """Row lists equal, floats within a relative tolerance."""
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
