"""Comparison of a Spark result with a DuckDB result: same columns, same multiset of rows, doubles
equal within a relative tolerance (NaN equals NaN, NULL equals NULL)."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["dataset_files", "cases", "runs", "step_log", "val_steps", "epoch_metrics", "checkpoint_log", "checkpoint_loads",
          "model_state", "predictions"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, repr(v)))
    return tuple(out)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_rows, spark_cols, duck_cols, duck_rows, tol: float = 1e-9) -> str | None:
    """None when equal, else a short description of the first difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            return f"row differs: {x} vs {y}"
    return None
