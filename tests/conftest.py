"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from almacen.session import local_session
from almacen.sources.schemas import RAW_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    import tempfile

    scratch = tempfile.mkdtemp(prefix="almacen-tests-")
    session = local_session(
        "almacen-tests", cores=4, shuffle_partitions=4, extra={"spark.sql.warehouse.dir": os.path.join(scratch, "wh")}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in (*RAW_TABLES, "web_session"):
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(folder: str, sql: str) -> Counter:
    con = duck(folder)
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, folder: str, sql: str):
    """The Spark result equals the SQL result as a multiset of rows."""
    got, want = rows_of(df), sql_rows(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
