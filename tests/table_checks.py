"""Comparing jobs with DuckDB statements over the same tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

PROJECT_TABLES = (
    "book_catalog",
    "orderbook_snapshots",
    "staged_spreads",
    "lake_spreads",
    "deposits",
    "withdrawals",
    "user_events",
    "user_ids",
    "stored_active_users",
    "stored_system_activity",
    "stored_dim_users",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, float):
        return value
    return value


def _row_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) or not math.isnan(v) else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_row_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Multiset equality of two row lists, floats compared with a tight tolerance."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"{label}: row {i} width {len(ra)} vs {len(re)}"
        assert all(_close(x, y) for x, y in zip(ra, re)), f"{label}: row {i}: {ra} != {re}"


def compare_with_sql(df, sql: str, folder: str, label: str = "") -> None:
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, label)
