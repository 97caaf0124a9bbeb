"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ("reviews", "businesses", "business_lines", "lexicons")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    return tuple(_norm(v) for v in row)


def rows_match(spark_rows, duck_rows, rel_tol: float = 1e-6) -> tuple[bool, str]:
    """True when both hold the same rows, numbers compared to ``rel_tol``."""
    a = sorted((_key(r) for r in spark_rows), key=repr)
    b = sorted((_key(r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x == y:
            continue
        if len(x) != len(y) or not all(_close(p, q, rel_tol) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def _close(p, q, tol):
    if p == q:
        return True
    if p[0] == "num" and q[0] == "num":
        return math.isclose(p[1], q[1], rel_tol=tol, abs_tol=1e-6)
    return False
