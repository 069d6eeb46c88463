"""Comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("ticker_listing", "price_payloads", "ticker_values", "ticker_metadata", "daily_bars", "stock_splits", "orders")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12)
    return a == b


def assert_same(df, data_dir: str, sql: str, rel: float = 0.0, check_names: bool = True) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert list(df.columns) == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
