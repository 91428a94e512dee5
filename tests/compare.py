"""Comparing a DataFrame with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "profile_cells",
    "view_feed",
    "cell_batches",
    "category_lines",
    "score_lines",
    "conversion_labels",
    "advertiser_params",
)


def _norm(x):
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 6)
    if isinstance(x, (list, tuple)):
        return tuple(_norm(v) for v in x)
    if isinstance(x, dict):
        return tuple(sorted((k, _norm(v)) for k, v in x.items()))
    if hasattr(x, "asDict"):
        return tuple(_norm(v) for v in x)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    return x


def _key(row):
    return repr(row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x!r} != {y!r}"
