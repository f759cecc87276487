"""Comparing Spark results with expected rows (order-insensitive, floats to 1e-9)."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

FEEDS = ["matchups", "rosters", "league_users", "players", "leagues", "drafts", "draft_picks",
         "league_transactions", "playoff_brackets", "player_trends"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every feed of ``tables_dir`` as a view named after it."""
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def same(a, b, rel: float = 1e-9) -> bool:
    a, b = norm(a), norm(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel) for k in a)
    return a == b


def rows(pdf: pd.DataFrame) -> list[list]:
    return [[norm(v) for v in r] for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return [(x is None, repr(x)) for x in row]


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None) -> None:
    """Same columns, same number of rows, and row by row equal values after sorting."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    if keys:
        g = sorted(rows(got[keys + [c for c in got.columns if c not in keys]]), key=_sort_key)
        e = sorted(rows(expected[keys + [c for c in expected.columns if c not in keys]]), key=_sort_key)
    else:
        g = sorted(rows(got), key=_sort_key)
        e = sorted(rows(expected), key=_sort_key)
    bad = [(x, y) for x, y in zip(g, e) if not same(x, y)]
    assert not bad, bad[:3]
