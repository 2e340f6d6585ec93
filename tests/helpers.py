"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

LANDING = ("race_results", "event_schedule", "session_loads", "session_laps", "weather_samples", "circuits")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return norm(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.itertuples(index=False)), key=_key)


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(left.columns) == list(right.columns)
    a, b = rows(left), rows(right)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert abs(u - v) <= rel * max(1.0, abs(v)) + 1e-12, (x, y)
            else:
                assert u == v, (x, y)
