"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB oracle."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from riskloom.session import local_session

TABLES = ("loan_applications", "account_txns", "score_log", "customer_info", "field_dictionary")


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=4, app_name="riskloom-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def oracle(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")

    def run(sql: str) -> list[dict]:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return [dict(zip(names, row)) for row in cur.fetchall()]

    return run


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, oracle_rows, key: list[str], columns: list[str] | None = None):
    """Compare Spark rows and oracle rows by key, with a float tolerance."""
    left = {tuple(_norm(r[k]) for k in key): r.asDict() if hasattr(r, "asDict") else r for r in spark_rows}
    right = {tuple(_norm(r[k]) for k in key): r for r in oracle_rows}
    assert len(left) == len(spark_rows), "duplicate keys in Spark result"
    assert len(right) == len(oracle_rows), "duplicate keys in oracle result"
    assert set(left) == set(right), f"key sets differ: {list(set(left) ^ set(right))[:5]}"
    cols = columns or list(next(iter(right.values())).keys()) if right else []
    bad = []
    for k, row in right.items():
        for c in cols:
            if not _close(left[k][c], row[c]):
                bad.append((k, c, left[k][c], row[c]))
    assert not bad, f"{len(bad)} differing cells, e.g. {bad[:5]}"


def assert_same_multiset(spark_rows, oracle_rows, columns: list[str]):
    """Compare row multisets (no key) after sorting on all columns."""
    def prep(rows):
        out = []
        for r in rows:
            d = r.asDict() if hasattr(r, "asDict") else r
            out.append(tuple(_norm(d[c]) for c in columns))
        return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
    a, b = prep(spark_rows), prep(oracle_rows)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)
