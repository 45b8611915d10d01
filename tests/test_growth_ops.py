"""Job-level checks of the growth operators, reports and row filters."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

import brute_force as bf
from panelbeam.plans import jobs


def test_endpoints_bounds_and_alignment_agree(spark, small_dir):
    ends = {(r.country_name, r.indicator_code): r for r in jobs.series_endpoints(spark, small_dir).collect()}
    aligned = {(r.country_name, r.indicator_code): r for r in jobs.align_on_keys(spark, small_dir).collect()}
    assert aligned == ends
    bounds = jobs.period_bounds(spark, small_dir).collect()
    for r in bounds:
        e = ends[(r.country_name, r.indicator_code)]
        assert (r.first_period, r.last_period) == (e.first_period, e.last_period)
    rows = jobs.endpoint_rows(spark, small_dir).collect()
    for r in rows:
        e = ends[(r.country_name, r.indicator_code)]
        assert r.is_first == (r.year == e.first_period) and r.is_last == (r.year == e.last_period)
        assert r.is_first or r.is_last
    assert len(rows) == sum(1 if e.first_period == e.last_period else 2 for e in ends.values())


def test_sort_rows_order(spark, small_dir):
    rows = jobs.sort_rows(spark, small_dir).collect()
    keys = [(r.indicator_code.encode(), r.country_name.encode(), r.year) for r in rows]
    assert keys == sorted(keys)


def test_top_growers_and_preview(spark, small_dir):
    summary = jobs.growth_ranking(spark, small_dir).collect()
    top = jobs.top_growers(spark, small_dir).collect()
    assert top == [r for r in summary if r.growth_rank is not None and r.growth_rank <= 10]
    assert jobs.summary_preview(spark, small_dir).collect() == summary[:10]


def test_growth_classes_and_counts(spark, small_dir):
    classes = jobs.growth_classes(spark, small_dir).collect()
    counts = {(r.indicator_code, r.growth_class): r.n_series for r in jobs.growth_class_counts(spark, small_dir).collect()}
    assert counts == dict(Counter((r.indicator_code, r.growth_class) for r in classes))
    for r in classes:
        p = r.pct_growth
        want = None if p is None else "declining" if p < -1 else "stagnant" if p <= 1 else "accelerated" if p >= 5 else "growing"
        assert r.growth_class == want


def test_labels_from_series_meta(spark, small_dir):
    meta = {r["series_code"]: r for r in pq.read_table(os.path.join(small_dir, "series_meta.parquet")).to_pylist()}
    for r in jobs.label_from_series_meta(spark, small_dir).collect():
        m = meta.get(r.indicator_code)
        assert r.series_name == (m["indicator_name"].strip() if m else None)
        assert r.topic == (m["topic"] if m else None)


def test_drop_empty_rows(spark, small_dir):
    raw = pq.read_table(os.path.join(small_dir, "indicator_wide.parquet")).to_pylist()
    want = sum(any(bf.token_null(v) is not None for v in r.values()) for r in raw)
    assert jobs.drop_empty_rows(spark, small_dir).count() == want


def test_console_block_shape(spark, small_dir):
    row = jobs.console_preview_block(spark, small_dir).collect()[0]
    lines = row.context.split("\n")
    assert row.n_rows == 10 and len(lines) == 11
    assert len({len(line) for line in lines}) == 1
    assert lines[0].split()[:2] == ["country_name", "indicator_code"]


def test_row_level_imputation_matches_model(spark, small_dir):
    raw = pq.read_table(os.path.join(small_dir, "indicator_wide.parquet")).to_pylist()
    filled, med_a, _ = bf.fill_two_step(bf.typed_wide(raw))
    after_a = Counter()
    for r in bf.typed_wide(raw):
        v = r["value"] if r["value"] is not None else med_a.get((r["country_name"], r["indicator_code"]))
        after_a[(r["country_name"], r["indicator_code"], r["year"], v)] += 1
    got_a = Counter((r.country_name, r.indicator_code, r.year, r.value) for r in jobs.impute_series_median(spark, small_dir).collect())
    assert got_a == after_a
    want = Counter((r["country_name"], r["indicator_code"], r["year"], r["value"]) for r in filled if r["value"] is not None)
    got = Counter((r.country_name, r.indicator_code, r.year, r.value) for r in jobs.fill_gaps(spark, small_dir).collect())
    assert got == want


def test_region_growth_summary(spark, small_dir):
    import statistics

    meta = pq.read_table(os.path.join(small_dir, "country_meta.parquet")).to_pylist()
    region = {m["table_name"]: m["region"] for m in meta if m["region"] is not None}
    groups: dict = {}
    for r in jobs.growth_ranking(spark, small_dir).collect():
        if r.country_name in region:
            groups.setdefault((region[r.country_name], r.indicator_code), []).append(r.pct_growth)
    got = {(r.region, r.indicator_code): r for r in jobs.region_growth_summary(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        known = [v for v in vals if v is not None]
        assert got[k].n_series == len(vals) and got[k].n_with_growth == len(known)
        want = statistics.median(known) if known else None
        assert (want is None and got[k].median_pct_growth is None) or abs(got[k].median_pct_growth - want) <= 1e-9 * max(1, abs(want))


def test_reports_equal_the_rankings(spark, small_dir):
    from panelbeam.plans.cleaning import clean_long_panel as clean_feed
    from panelbeam.plans.report import growth_ranking as rank_catalogue
    from panelbeam.sources.tables import read_table

    assert [tuple(r) for r in jobs.education_growth_report(spark, small_dir).collect()] == [
        tuple(r) for r in jobs.growth_ranking(spark, small_dir).collect()
    ]
    feed = read_table(spark, small_dir, "indicator_long", with_order=True)
    assert [tuple(r) for r in jobs.long_growth_report(spark, small_dir).collect()] == [
        tuple(r) for r in rank_catalogue(clean_feed(feed)).collect()
    ]
