"""Shared fixtures: one local Spark session and DuckDB views over the source tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from churnmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    if folder not in _DUCK:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[folder] = con
    return _DUCK[folder]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The DataFrame holds exactly the rows (as a multiset) of the DuckDB query over ``folder``."""
    got = rows_of(df.collect())
    expected = rows_of(duck(folder).execute(sql).fetchall())
    if got != expected:
        gs, es = set(got), set(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in Spark: {sorted(gs - es, key=str)[:3]}; "
            f"only expected: {sorted(es - gs, key=str)[:3]}"
        )
