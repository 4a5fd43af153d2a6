"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("landing_objects", "raw_impressions", "ad_data", "processed_files")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, float):
            return (2, f"{v:.6e}")
        if isinstance(v, (int,)):
            return (3, f"{v:030d}" if v >= 0 else f"-{-v:029d}")
        if isinstance(v, (dt.datetime, dt.date)):
            return (4, v.isoformat())
        return (5, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, ref_rows, rel: float = 1e-9) -> None:
    """Multisets of rows equal, floats within a relative tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, rel), f"row {i}: {g} != {w}"
