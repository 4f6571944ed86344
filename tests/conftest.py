"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sectorscope.session import get_session

RAW_TABLES = ("stock_prices", "constituents", "economic_indicators", "constituent_pages",
              "run_logs", "watchlists", "landed_files")


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[8]", shuffle_partitions=8, app_name="sectorscope-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def _same(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9,
                     ordered: bool = False):
    """Multiset (or ordered) equality with a float tolerance."""
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    a = actual if ordered else sorted(actual, key=key)
    b = expected if ordered else sorted(expected, key=key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb) and all(_same(x, y, tol) for x, y in zip(ra, rb)), (ra, rb)


def assert_matches_sql(df, sql: str, data_dir: str, tol: float = 1e-9, ordered: bool = False,
                       drop: tuple[str, ...] = ()):
    """Compare a Spark result with a DuckDB statement over the same raw tables."""
    if drop:
        df = df.drop(*drop)
    expected = [tuple(_norm(v) for v in row) for row in duck(data_dir).execute(sql).fetchall()]
    assert_same_rows(rows_of(df), expected, tol=tol, ordered=ordered)
