"""Spark jobs against their DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from panelbeam.plans import jobs
from panelbeam.plans.sql import oracle_queries

TABLES = ["indicator_wide", "indicator_long", "country_meta", "series_meta", "orders", "customer", "nation"]


@pytest.fixture(scope="module")
def duck(mid_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(mid_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, "inf" if math.isinf(v) else f"{v:.6e}"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_expected_sql(spark, duck, mid_dir, name):
    sql = oracle_queries()[name]
    want_rel = duck.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in want_rel.fetchall()]
    got_df = getattr(jobs, name)(spark, mid_dir)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in want_rel.columns]
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
