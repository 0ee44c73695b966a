"""Row-set comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("customers_raw", "products_raw", "orders_raw")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, float_cols=()) -> int:
    """The Spark rows equal DuckDB's as multisets (floats to 1e-9 relative)."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    norm_got = sorted(([_norm(v) for v in r] for r in got), key=_key)
    norm_exp = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    for g, e in zip(norm_got, norm_exp):
        assert len(g) == len(e)
        for name, a, b in zip(cols, g, e):
            assert _close(a, b), (name, g, e)
    return len(got)
