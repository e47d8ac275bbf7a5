"""Comparing a Spark result with its plain-SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "product_feed",
    "legacy_feed",
    "feed_deltas",
    "mart_brand_prev",
    "mart_country_prev",
    "mart_category_prev",
    "product_history_prev",
]


def duckdb_result(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_arrow(table) -> list[tuple]:
    names = table.column_names
    return [tuple(_norm(r[n]) for n in names) for r in table.to_pylist()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, table, ordered: bool = False) -> None:
    assert list(spark_df.columns) == list(table.column_names), (spark_df.columns, table.column_names)
    got = rows_of_spark(spark_df)
    want = rows_of_arrow(table)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"


def assert_same_frames(got_df, want_df) -> None:
    """Two Spark results hold the same rows (any order, NaN equal to NaN)."""
    assert list(got_df.columns) == list(want_df.columns)
    got = sorted(rows_of_spark(got_df), key=_key)
    want = sorted(rows_of_spark(want_df), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
