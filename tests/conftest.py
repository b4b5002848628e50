"""Shared fixtures: one local Spark session and DuckDB views over a data folder."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pytest

from stockledger.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, partitions=8, app="stockledger-tests")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm_value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, context: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{context}: {len(a)} Spark rows vs {len(b)} SQL rows; "
            f"only Spark {sorted(sa - sb, key=str)[:3]}; only SQL {sorted(sb - sa, key=str)[:3]}"
        )
