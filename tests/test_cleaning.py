"""Cleaning and ranking jobs against the row-by-row brute force."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from panelbeam.plans import jobs


def _rows(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(table_dir, f"{name}.parquet")).to_pylist()


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _by_key(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_clean_wide_panel_matches_brute_force(spark, table_dir):
    want = bf.clean(bf.typed_wide(_rows(table_dir, "indicator_wide")))
    got = [r.asDict() for r in jobs.clean_wide_panel(spark, table_dir).collect()]
    keys = ["country_name", "indicator_code", "year"]
    w, g = _by_key(want, keys), _by_key(got, keys)
    assert len(got) == len(g), "keys are unique"
    assert set(g) == set(w)
    for k, row in w.items():
        assert _close(g[k]["value"], row["value"]), k
        assert g[k]["country_code"] == row["country_code"]
        assert g[k]["indicator_name"] == row["indicator_name"]


def test_literal_nulls_keep_nameless_rows(spark, table_dir):
    want = bf.clean(bf.typed_wide(_rows(table_dir, "indicator_wide"), null_text="nan"))
    got = jobs.clean_wide_panel_literal_nulls(spark, table_dir).collect()
    keys = ["country_name", "indicator_code", "year"]
    w = _by_key(want, keys)
    g = {tuple(r[k] for k in keys): r.value for r in got}
    assert set(g) == set(w)
    assert all(_close(g[k], w[k]["value"]) for k in w)


def test_growth_ranking_matches_brute_force(spark, table_dir):
    clean = bf.clean(bf.typed_wide(_rows(table_dir, "indicator_wide")))
    want = [r for r in bf.growth([r for r in clean if r["indicator_code"] in bf.CATALOGUE])]
    got = [r.asDict() for r in jobs.growth_ranking(spark, table_dir).collect()]
    keys = ["country_name", "indicator_code"]
    w, g = _by_key(want, keys), _by_key(got, keys)
    assert set(g) == set(w)
    for k, row in w.items():
        for c in ("first_period", "last_period", "growth_rank"):
            assert g[k][c] == row[c], (k, c)
        for c in ("first_value", "last_value", "abs_growth", "pct_growth"):
            assert _close(g[k][c], row[c]), (k, c)
        assert g[k]["indicator_label"] == bf.CATALOGUE[k[1]]
    order = [(r["indicator_code"], r["growth_rank"] is None, r["growth_rank"] or 0, r["country_name"]) for r in got]
    assert order == sorted(order)


def test_clean_long_panel_keeps_first_in_file_order(spark, table_dir):
    raw = _rows(table_dir, "indicator_long")
    typed = []
    for pos, r in enumerate(raw):
        y = bf.parse_number(r["year_text"])
        year = None if y is None or math.isinf(y) or abs(y) >= 2**31 else int(y)
        row = {c: bf.clean_id(r[c]) for c in bf.IDS}
        row.update(year=year, value=bf.parse_number(r["value_text"]), pos=pos, source=r["source"], loaded_at=r["loaded_at"])
        if row["country_name"] is not None and row["indicator_code"] is not None and year is not None:
            typed.append(row)
    want = _by_key(bf.clean(typed), ["country_name", "indicator_code", "year"])
    got = _by_key([r.asDict() for r in jobs.clean_long_panel(spark, table_dir).collect()], ["country_name", "indicator_code", "year"])
    assert set(got) == set(want)
    for k, row in want.items():
        assert _close(got[k]["value"], row["value"])
        assert got[k]["source"] == row["source"]


def test_dedup_keep_first_keeps_null_first_rows(spark, table_dir):
    raw = _rows(table_dir, "indicator_long")
    want = {}
    for r in raw:
        y = bf.parse_number(r["year_text"])
        year = None if y is None or math.isinf(y) or abs(y) >= 2**31 else int(y)
        name, code = bf.clean_id(r["country_name"]), bf.clean_id(r["indicator_code"])
        if name is None or code is None or year is None:
            continue
        want.setdefault((name, code, year), (bf.parse_number(r["value_text"]), r["source"]))
    got = {
        (r.country_name, r.indicator_code, r.year): (r.value, r.source)
        for r in jobs.dedup_keep_first(spark, table_dir).collect()
    }
    assert got == want
