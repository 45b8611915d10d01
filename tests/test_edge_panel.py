"""A hand-computed panel covering the fill, dedup and ranking rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelbeam.operators.growth import growth_summary
from panelbeam.plans.cleaning import clean_wide_panel
from panelbeam.spec import EDUCATION

# entity, indicator, 2000, 2001, 2002, in file order.
EDGE = [
    ("A", "X", "10", None, "20"),
    ("B", "X", "5", "7", "10"),
    ("C", "X", "0", "1", "4"),
    ("D", "X", None, None, None),
    ("E", "X", None, "8", None),
    ("F", "X", "-10", None, "-5"),
    ("G", "X", None, "2", "4"),
    ("G", "X", "100", "6", "8"),
    ("A", "Y", None, None, None),
]

EXPECTED = [
    ("A", 10.0, 20.0, 10.0, 100.0, 1),
    ("B", 5.0, 10.0, 5.0, 100.0, 1),
    ("D", 6.0, 8.0, 2.0, 33.333333, 3),
    ("E", 8.0, 8.0, 0.0, 0.0, 4),
    ("G", 6.0, 4.0, -2.0, -33.333333, 5),
    ("F", -10.0, -5.0, 5.0, -50.0, 6),
    ("C", 0.0, 4.0, 4.0, None, None),
]


def _wide(spark, rows):
    data = [(e, e.lower() if e else None, f"name {i}", i, a, b, c, pos) for pos, (e, i, a, b, c) in enumerate(rows)]
    schema = (
        "country_name string, country_code string, indicator_name string, indicator_code string, "
        "y2000 string, y2001 string, y2002 string, _ord long"
    )
    return spark.createDataFrame(data, schema)


def _summary(spark, rows, null_text=None):
    clean = clean_wide_panel(_wide(spark, rows), null_text)
    return clean, growth_summary(clean, EDUCATION, catalogue=None).collect()


def _check(got, expected):
    assert [r.country_name for r in got] == [e[0] for e in expected]
    for r, (_, first, last, absg, pct, rank) in zip(got, expected):
        assert (r.first_period, r.last_period) == (2000, 2002)
        assert (r.first_value, r.last_value, r.abs_growth) == (first, last, absg)
        assert (r.pct_growth is None and pct is None) or r.pct_growth == pytest.approx(pct, abs=1e-6)
        assert r.growth_rank == rank


def test_edge_panel_summary(spark):
    clean, got = _summary(spark, EDGE)
    _check(got, EXPECTED)
    values = {(r.country_name, r.year): r.value for r in clean.where(F.col("indicator_code") == "X").collect()}
    assert values[("A", 2001)] == 15.0 and values[("F", 2001)] == -7.5
    assert [values[("D", y)] for y in (2000, 2001, 2002)] == [6.0, 6.0, 8.0]
    assert [values[("G", y)] for y in (2000, 2001, 2002)] == [6.0, 2.0, 4.0]
    assert clean.where(F.col("indicator_code") == "Y").count() == 0


def test_null_key_row_is_dropped_by_default(spark):
    _, got = _summary(spark, EDGE + [(None, "X", "1", "1", "1")])
    _check(got, EXPECTED)


def test_null_key_row_kept_as_nan_entity(spark):
    _, got = _summary(spark, EDGE + [(None, "X", "1", "1", "1")], null_text="nan")
    ranks = {r.country_name: r.growth_rank for r in got}
    assert ranks == {"A": 1, "B": 1, "D": 3, "E": 4, "nan": 4, "G": 6, "F": 7, "C": None}
    d = next(r for r in got if r.country_name == "D")
    assert (d.first_value, d.last_value) == (5.5, 6.0)
    assert d.pct_growth == pytest.approx(9.090909, abs=1e-6)
