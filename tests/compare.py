"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["points", "point_lines", "vectors", "sources"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((1, v) if isinstance(v, (int, float)) else (3, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-12) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _column_scales(rows) -> list[float]:
    """Largest finite magnitude per column: a float is compared to within 1e-9 of its column's
    scale, so values that are rounding noise around zero (a spread of equal points) match."""
    scales = []
    for col in zip(*rows) if rows else []:
        mags = [abs(v) for v in col if isinstance(v, float) and math.isfinite(v)]
        scales.append(max(mags) if mags else 0.0)
    return scales


def mismatches(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    scales = _column_scales(b)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, abs_tol=max(1e-12, 1e-9 * sc)) for x, y, sc in zip(ra, rb, scales or [0.0] * len(ra))):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems


def compare_query(spark_df, data_dir: str, sql: str) -> list[str]:
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cols, duck = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return [f"columns {spark_df.columns} != {cols}"]
    return mismatches(spark_rows, duck)
