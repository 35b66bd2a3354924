"""Shared fixtures: one local Spark session, the test-data folders, and result comparison helpers."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from gamemart.session import build_session

DELIVERED_TABLES = (
    "publishers", "developers", "genres", "platforms", "countries", "games", "game_genres",
    "game_sales", "app_details_raw", "review_summaries_raw",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="gamemart-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gamemart-test-ckpt-"))
    yield session
    session.stop()


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each delivered table under `base` registered as a view."""
    con = duckdb.connect()
    for t in DELIVERED_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 6) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows: list[tuple], ordered: bool = False):
    got = rows_of(spark_df)
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"
