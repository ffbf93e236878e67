"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLES = [
    "members", "access_log", "text_lines", "matrix_cells", "link_lines", "vectors", "examples",
    "pair_lines", "gateway_log", "labelled_points", "customer", "orders", "lineitem", "events", "documents", "embeddings",
]


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(df, sql: str, base: str, rel: float = 1e-9, abs_tol: float = 1e-9,
            ordered: bool | None = None) -> str | None:
    """Return ``None`` when ``df`` equals the SQL result, else a short description of the first difference."""
    cols, expected = duckdb_rows(sql, base)
    got_rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    if len(got_rows) != len(expected):
        return f"row count {len(got_rows)} vs {len(expected)}"
    if ordered is None:
        ordered = re.search(r"ORDER\s+BY", sql.rsplit(")", 1)[-1], re.I) is not None
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, b) in enumerate(zip(got_rows, expected)):
        if not _close(a, b, rel, abs_tol):
            return f"row {i}: {a} vs {b}"
    return None
