"""Properties on generated panels: agreement with the row-by-row model, partitioning, laws."""

from __future__ import annotations

import random

import pytest
import brute_force as bf
from panelbeam.operators.growth import growth_summary
from panelbeam.operators.impute import fill_gaps
from panelbeam.operators.clean import typed_wide_panel
from panelbeam.plans.cleaning import clean_wide_panel
from panelbeam.spec import EDUCATION

YEARS = ["y2000", "y2001", "y2002", "y2003"]
# Made-up cell texts: numbers, junk, null tokens, padding and infinities.
CELLS = [None, None, None, "1", "2.5", " 3 ", "-4", "0", "1e1", "inf", "NA", "..", "1,5", "", "7.0\t", "2"]
NAMES = ["A", " A", "B", "C\t", None, "NA", "  "]
CODES = ["X", "Y", " X", None]


def _panel(seed: int) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for _ in range(rnd.randint(5, 40)):
        row = {"country_name": rnd.choice(NAMES), "country_code": rnd.choice(["c1", None]),
               "indicator_name": "n", "indicator_code": rnd.choice(CODES)}
        row.update({y: rnd.choice(CELLS) for y in YEARS})
        rows.append(row)
        if rnd.random() < 0.2:
            rows.append(dict(row))
    return rows


def _df(spark, rows, parts=1):
    schema = "country_name string, country_code string, indicator_name string, indicator_code string, " + ", ".join(
        f"{y} string" for y in YEARS
    ) + ", _ord long"
    data = [tuple(r[c] for c in ("country_name", "country_code", "indicator_name", "indicator_code", *YEARS)) + (i,)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema).repartition(parts)


@pytest.mark.parametrize("seed", range(6))
def test_generated_panels_match_model(spark, seed):
    rows = _panel(seed)
    want = {(r["country_name"], r["indicator_code"], r["year"]): r["value"] for r in bf.clean(bf.typed_wide(rows))}
    one = clean_wide_panel(_df(spark, rows, 1))
    many = clean_wide_panel(_df(spark, rows, 4))
    got = {(r.country_name, r.indicator_code, r.year): r.value for r in one.collect()}
    assert got == want
    assert sorted(one.collect(), key=repr) == sorted(many.collect(), key=repr)
    summary = {(r.country_name, r.indicator_code): r.growth_rank for r in growth_summary(one, EDUCATION, None).collect()}
    ref = {(r["country_name"], r["indicator_code"]): r["growth_rank"] for r in bf.growth(list(bf.clean(bf.typed_wide(rows))))}
    assert summary == ref


@pytest.mark.parametrize("seed", range(3))
def test_fill_never_changes_observed_values(spark, seed):
    typed = typed_wide_panel(_df(spark, _panel(100 + seed))).select("_ord", *EDUCATION.series, "year", "value")
    filled = fill_gaps(typed)
    before = {(r._ord, r.year): r.value for r in typed.collect()}
    after = {(r._ord, r.year): r.value for r in filled.collect()}
    assert all(after[i] == v for i, v in before.items() if v is not None)
    assert set(after) <= set(before)
