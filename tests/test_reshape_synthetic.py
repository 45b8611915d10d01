"""Reshaping round trips and the seeded generator."""

from __future__ import annotations

import hashlib
from panelbeam.operators.synthetic import synthetic_panel
from panelbeam.plans import jobs
from panelbeam.sources.tables import read_table


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, "" if x is None else str(x)) for x in r))


def test_unpivot_keeps_every_cell(spark, small_dir):
    raw = read_table(spark, small_dir, "indicator_wide")
    assert jobs.unpivot_periods(spark, small_dir).count() == raw.count() * 48


def _draw(seed, code, ind, year):
    return int(hashlib.md5(f"{seed}|{code}|{ind}|{year}".encode()).hexdigest()[:8], 16) / 2**32


def test_synthetic_values_follow_the_rule(spark, small_dir):
    meta = read_table(spark, small_dir, "country_meta")
    income = {r.country_code: r.income_group for r in meta.collect()}
    rows = jobs.synthetic_panel(spark, small_dir).collect()
    assert len(rows) == meta.where("region is not null").count() * 3 * 6
    for r in rows:
        u = _draw(42, r.country_code, r.indicator_code, r.year)
        if r.indicator_code == "SE.ADT.LITR.ZS":
            base = 70.0 if income[r.country_code] == "Low income" else 90.0
            want = min(100.0, base + (0.5 + u) * (r.year - 2010))
        else:
            base = 4.0 if income[r.country_code] == "High income: member" else 5.0
            want = base - 0.2 + 0.6 * u
        assert r.value == want


def test_synthetic_ignores_partitioning(spark, small_dir):
    meta = read_table(spark, small_dir, "country_meta")
    series = read_table(spark, small_dir, "series_meta")
    one = synthetic_panel(meta.repartition(1), series)
    many = synthetic_panel(meta.repartition(7), series.repartition(3))
    assert _sorted(one.collect()) == _sorted(many.collect())


def test_mask_blanks_only_chosen_years(spark, small_dir):
    base = {(r.country_code, r.indicator_code, r.year): r.value for r in jobs.synthetic_panel(spark, small_dir).collect()}
    for r in jobs.mask_periods(spark, small_dir).collect():
        key = (r.country_code, r.indicator_code, r.year)
        assert r.value == (None if r.year == 2012 else base[key])
