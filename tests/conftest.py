"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 test tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from wardstar.schemas import SOURCE_SCHEMAS
from wardstar.session import build_session, ensure_checkpoint_dir


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="wardstar-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table registered as a view."""
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(folder: str, sql: str, fact: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    if fact:
        con.execute(f"CREATE VIEW fact_encounters AS SELECT * FROM read_parquet('{fact}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    return cols, rows


def assert_same(df, folder: str, sql: str, fact: str | None = None):
    """The DataFrame equals the SQL result as a multiset, columns in order."""
    cols, expected = sql_rows(folder, sql, fact)
    assert df.columns == cols
    actual = rows_of(df)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
